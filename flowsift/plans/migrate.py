"""Migration of the legacy archive layout to the date-partitioned layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.sinks import writers
from flowsift.sources import stored


def migrate_legacy_archive(spark: SparkSession, legacy_root: str, archive_root: str) -> DataFrame:
    """Rewrite an archive kept under unpadded text day keys (``2026-2-9``) by ``flow_date``.

    The legacy layout is read with an explicit schema, so its keys stay text
    and are parsed as dates (the default partition becomes a NULL day); the
    rows are written partitioned by ``flow_date``.  Returns the archive.
    """
    writers.write_archive(stored.scan_legacy_archive(spark, legacy_root), archive_root, "legacy")
    return stored.scan_archive(spark, archive_root)
