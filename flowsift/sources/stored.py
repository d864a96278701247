"""Readers for data this package writes: archives, staging, exports, histograms.

Each reader passes an explicit schema, so an empty dataset still has its
columns, partition values are never type-inferred (``2026-2-9`` stays text),
and no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from flowsift.schema import (
    ARCHIVE_COLUMNS,
    ARCHIVE_SCHEMA,
    CALENDAR_ARCHIVE_SCHEMA,
    FLOW_FIELDS,
    FLOW_SCHEMA,
    HISTOGRAM_SCHEMA,
    LEGACY_ARCHIVE_SCHEMA,
    LEGACY_DAY_KEY,
    LEGACY_HISTOGRAM_SCHEMA,
    STAGED_SCHEMA,
)
from flowsift.sinks import loads
from flowsift.sinks.writers import VERBATIM_CSV_READ

# Name Spark gives the partition of rows whose partition value is NULL.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    """The day-partitioned archive; filters on ``flow_date`` prune day folders."""
    return loads.live_parts(spark, root).select(*ARCHIVE_COLUMNS)


def scan_loads(spark: SparkSession, root: str) -> DataFrame:
    """The archive with each row's capture file (``source_file``, NULL if unknown) and ``load``."""
    return loads.live_parts(spark, root).select(*ARCHIVE_COLUMNS, "source_file", "load")


def scan_staged(spark: SparkSession, root: str) -> DataFrame:
    """All staged datasets as one table (``source_file`` from the folder name)."""
    return spark.read.schema(STAGED_SCHEMA).parquet(root)


def scan_calendar_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CALENDAR_ARCHIVE_SCHEMA).parquet(root)


def scan_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`scan_archive`, from the layout by year, month and day; filters on ``flow_date`` prune its folders."""
    days = [StructField(c, IntegerType()) for c in ("year", "month", "day")]
    df = spark.read.schema(StructType([*FLOW_SCHEMA.fields, *days])).parquet(root)
    return df.select(*FLOW_FIELDS, F.make_date("year", "month", "day").alias("flow_date"))


def scan_legacy_archive(spark: SparkSession, root: str) -> DataFrame:
    """Legacy layout under text day keys, with ``flow_date`` read from the key.

    The key is unpadded (``2026-2-9``), so it is parsed as a date rather than
    compared as text; the default (NULL) partition gives a NULL day.
    """
    df = spark.read.schema(LEGACY_ARCHIVE_SCHEMA).parquet(root)
    return df.select(
        *FLOW_FIELDS,
        F.try_to_date(F.col(LEGACY_DAY_KEY), "yyyy-M-d").alias("flow_date"),
    )


def scan_export(spark: SparkSession, path: str, schema: StructType | None = None, header: bool = False) -> DataFrame:
    """A CSV export written by :func:`flowsift.sinks.writers.export_csv`."""
    return (
        spark.read.schema(schema or ARCHIVE_SCHEMA)
        .options(**VERBATIM_CSV_READ)
        .option("header", str(header).lower())
        .option("mode", "FAILFAST")
        .csv(path)
    )


def scan_export_text_columns(spark: SparkSession, path: str, columns: list[str], header: bool = False) -> DataFrame:
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return scan_export(spark, path, schema, header)


def scan_histogram(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """An exported hourly histogram as a timestamped series (hour, n_flows).

    Files with a leading year column are read as such; the legacy four-column
    shape takes ``year`` as a parameter.  Rows that form no valid time are
    dropped.
    """
    if year is None:
        df = spark.read.schema(HISTOGRAM_SCHEMA).csv(path)
        y = F.col("year")
    else:
        df = spark.read.schema(LEGACY_HISTOGRAM_SCHEMA).csv(path)
        y = F.lit(year)
    hour = F.try_make_timestamp_ntz(y, F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return df.select(hour.alias("hour"), F.col("n_flows").cast("long").alias("n_flows")).where(F.col("hour").isNotNull())
