"""Loads of the archive, and the log that decides which of their parts readers see.

Every write stores its rows under ``flow_date=D/load=NAME~VERSION``, where nothing else
is stored, and then adds one file to the archive's log.  The log names the parts
(``load`` folder and day) that the write added and those that it replaced.  Readers
see a versioned part from the moment it is logged until it is replaced, so they see
all of a load or nothing, and a stopped write leaves only parts that nobody sees.

Rows of one part can come from several loads (compaction merges them, and a
replacement keeps what others stored beside the replaced rows); ``origin`` then
holds each row's own load.  Replaced parts stay on disk for readers that still use
them; :func:`unused_parts` names the folders that may be removed later.

One write at a time may replace a load.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowsift.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA

LOG = "_load_log"
LOG_SCHEMA = "part string, part_day date, live boolean"
MERGED = "merged"
MAX_RECORDS_PER_FILE = 5_000_000
# A Bloom filter of each address column, sized by its distinct addresses, lets a search skip
# the row groups that cannot hold an address.  Sorting by one end would not help the other.
ADDRESS_FILTERS = {
    "parquet.bloom.filter.enabled#SrcAddr": "true",
    "parquet.bloom.filter.enabled#DstAddr": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
# Sealed payloads are base64 of random bytes, which only an entropy coder makes smaller.
ARCHIVE_FORMAT = {"compression": "zstd", **ADDRESS_FILTERS}
PART_SCHEMA = StructType([*ARCHIVE_SCHEMA.fields, *[StructField(c, StringType()) for c in ("source_file", "origin", "load")]])
STORED_COLUMNS = [*ARCHIVE_COLUMNS, "source_file", "origin", "load"]
_VERSION = r"~\w{12}$"


def new_version(load: str) -> str:
    """The folder name of a new version of ``load``."""
    return f"{load}~{uuid.uuid4().hex[:12]}"


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged part: whether it is live.  A part that was replaced never returns."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}")
    except AnalysisException:
        log = spark.createDataFrame([], LOG_SCHEMA)
    return log.groupBy("part", "part_day").agg(F.min("live").alias("live"))


def read_parts(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows, whether readers see them or not, with their ``load`` folder and ``origin``."""
    return spark.read.schema(PART_SCHEMA).parquet(root).select(*STORED_COLUMNS)


def _part_key(part: str, day: dt.date | None) -> str:
    return f"{part}/{day or ''}"


def _is_live(log: pa.Table) -> Column:
    """A condition on the two folder columns, so that hidden folders are never opened."""
    days: dict[str, dict[str, bool]] = {}
    for row in log.to_pylist():
        days.setdefault(row["part"], {})[_part_key(row["part"], row["part_day"])] = row["live"]
    whole = [part for part, keys in days.items() if all(keys.values())]
    single = [k for part, keys in days.items() if not all(keys.values()) for k, live in keys.items() if live]
    gone = [k for keys in days.values() for k, live in keys.items() if not live and "~" not in k]
    key = F.concat("load", F.lit("/"), F.coalesce(F.col("flow_date").cast("string"), F.lit("")))
    foreign = ~F.col("load").rlike(_VERSION)
    live = F.col("load").isin(whole) | (foreign & ~key.isin(gone) if gone else foreign)
    return F.coalesce(live | key.isin(single) if single else live, F.lit(True))


def live_parts(spark: SparkSession, root: str) -> DataFrame:
    """The rows that readers see; ``part`` is the folder of each, ``load`` the load it came from."""
    # The log comes first: what it calls live is still listed after it.  It has a row for
    # each folder, no more than the listing that every reader holds.
    log = read_log(spark, root).toArrow()
    own = F.coalesce("origin", F.regexp_replace("load", _VERSION, ""))
    return read_parts(spark, root).where(_is_live(log)).select(*ARCHIVE_COLUMNS, "source_file", own.alias("load"), F.col("load").alias("part"))


def live_files(spark: SparkSession, root: str) -> DataFrame:
    """(flow_date, part, file, n_bytes) of every data file that readers use."""
    log = read_log(spark, root).toArrow()
    rows = spark.read.schema(PART_SCHEMA).parquet(root).where(_is_live(log))
    return rows.select("flow_date", F.col("load").alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("n_bytes")).distinct()


def store(rows: DataFrame, root: str, version: str) -> None:
    """Write archive rows under a new version, unseen until it is committed."""
    columns = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ("source_file", "origin")]
    (
        rows.select(*ARCHIVE_COLUMNS, *columns, F.lit(version).alias("load"))
        .write.mode("append")
        .options(**ARCHIVE_FORMAT)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("flow_date", "load")
        .parquet(root)
    )


def _days(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The parts of one version, found from the folder names."""
    try:
        rows = spark.read.schema(PART_SCHEMA).option("basePath", root).parquet(f"{root}/flow_date=*/load={version}")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)
    return rows.select(F.lit(version).alias("part"), F.col("flow_date").alias("part_day"), F.lit(True).alias("live")).distinct()


def commit(spark: SparkSession, root: str, versions: list[str], replaced: DataFrame | None = None) -> None:
    """Show the parts of ``versions`` and hide the ``replaced`` ones (part, part_day), in one step.

    A version is logged even if it holds no rows.
    """
    log = spark.createDataFrame([(v, None, True) for v in versions], LOG_SCHEMA)
    for version in versions:
        log = log.unionByName(_days(spark, root, version))
    if replaced is not None:
        log = log.unionByName(replaced.select("part", "part_day", F.lit(False).alias("live")))
    # One file, so that it appears whole.
    log.coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")


def replace(spark: SparkSession, root: str, version: str, gone: Column) -> None:
    """Commit ``version`` in place of the live rows for which ``gone`` holds.

    ``gone`` is a condition on archive columns, ``source_file``, ``load`` or ``part``.  Parts
    that hold such rows are replaced; the other rows of these parts are stored again.
    """
    try:
        live = live_parts(spark, root).where(F.coalesce(F.col("part") != version, F.lit(True)))
    except AnalysisException:  # nothing has been stored yet
        return commit(spark, root, [version])
    hit = live.where(gone).select("part", F.col("flow_date").alias("part_day")).distinct().toArrow()
    if not hit.num_rows:
        return commit(spark, root, [version])
    # As many rows as folders that change.
    replaced = spark.createDataFrame(hit)
    inside = (F.col("part") == F.col("hit_part")) & F.col("flow_date").eqNullSafe(F.col("part_day"))
    kept = live.where(~F.coalesce(gone, F.lit(False))).join(F.broadcast(replaced.withColumnRenamed("part", "hit_part")), inside, "left_semi")
    rest = new_version(MERGED)
    store(kept.withColumnRenamed("load", "origin"), root, rest)
    commit(spark, root, [version, rest], replaced)


def unused_parts(spark: SparkSession, root: str) -> DataFrame:
    """(part, part_day) of replaced parts: no reader that starts now uses their folders."""
    return read_log(spark, root).where(~F.col("live")).select("part", "part_day")
