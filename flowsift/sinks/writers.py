"""Writers for the archive, staging, quarantine and exports.

Every job that stores flows writes them as one named load (see
:mod:`flowsift.sinks.loads`), so all writers can share an archive.

Partitioned writes add no shuffle: each write task sorts its rows by the
partition column and writes one file per partition value it holds.  Capture
input arrives by hour, so a task's rows span one or two days and the file
count stays near the task count; ``maxRecordsPerFile`` bounds file size.  A
``repartition(day)`` would instead send a whole day to one task and shuffle
the entire ingest volume.  Exports keep values verbatim: whitespace is not trimmed, quotes are
escaped by doubling, and empty text stays distinguishable from NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.sinks import loads
from flowsift.sinks.loads import ARCHIVE_FORMAT, MAX_RECORDS_PER_FILE

# CSV options that keep every value exactly as stored: NULL is an empty field,
# empty text a quoted empty field, and whitespace is never trimmed.
VERBATIM_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# The matching read options.  The reader maps a field equal to ``nullValue`` to
# NULL after substituting it for unquoted empty fields, so a sentinel that never
# occurs in data keeps quoted empty fields as empty text.
VERBATIM_CSV_READ = {**VERBATIM_CSV, "emptyValue": "", "nullValue": "\u0001"}


def write_archive(flows: DataFrame, root: str, load: str) -> None:
    """Store flows in the archive as the load named ``load``, in place of all that it held before.

    Other loads stay, and readers see the old rows until all new ones are stored.
    Rows keep their capture file where ``flows`` has a ``source_file``.
    """
    version = loads.new_version(load)
    loads.store(flows, root, version)
    loads.replace(flows.sparkSession, root, version, F.col("load") == load)


def replace_loads(rows: DataFrame, root: str) -> None:
    """Overwrite stored parts: ``rows`` name their ``load`` folder, and each day of it that they hold is replaced."""
    write_loads(rows, root, "dynamic")


def write_loads(rows: DataFrame, root: str, overwrite: str = "static") -> None:
    """Store archive rows that name their ``load`` as all that ``root`` holds (``static``)."""
    (
        rows.write.mode("overwrite")
        .options(**ARCHIVE_FORMAT)
        .option("partitionOverwriteMode", overwrite)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("flow_date", "load")
        .parquet(root)
    )


def _on_file_system(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished."""
    fs, marker = _on_file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a working copy that the calling run wrote itself, its completion marker first."""
    fs, marker = _on_file_system(spark, f"{path}/_SUCCESS")
    fs.delete(marker, False)
    fs.delete(marker.getParent(), True)


def write_calendar_archive(flows: DataFrame, root: str, mode: str = "append") -> None:
    """Append to the legacy archive partitioned by year, month and day."""
    (
        flows
        .write.mode(mode)
        .options(**ARCHIVE_FORMAT)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("year", "month", "day")
        .parquet(root)
    )


def write_legacy_archive(flows: DataFrame, root: str, mode: str = "append") -> None:
    """Write the 18 fields under the unpadded text day key ``_yyyymd``."""
    flows.write.mode(mode).partitionBy("_yyyymd").parquet(root)


def write_staged(flows: DataFrame, root: str) -> None:
    """One staged dataset per capture file; a file staged again replaces its own."""
    (
        flows
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("source_file")
        .parquet(root)
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def make_folder(df: DataFrame, path: str) -> None:
    """Create an (empty) folder on whatever file system ``path`` names."""
    fs, jpath = _on_file_system(df.sparkSession, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    fs.mkdirs(jpath)


def export_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Unsorted CSV export to a new folder (an existing path is refused).

    An empty result leaves just the folder: Spark would otherwise write one
    empty part file (or one holding only the header line).
    """
    if df.isEmpty():
        make_folder(df, path)
        return
    df.write.options(**VERBATIM_CSV).option("header", str(header).lower()).csv(path)


def export_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text column as plain lines, unchanged."""
    df.select(column).write.text(path)


def export_single_file(df: DataFrame, path: str, order_by: Sequence[str], header: bool = False) -> None:
    """A small (already aggregated) result as one sorted CSV file."""
    df.repartition(1).sortWithinPartitions(*order_by).write.options(**VERBATIM_CSV).option("header", str(header).lower()).csv(path)


def write_reports(rows: DataFrame, path: str) -> None:
    """One CSV file per ``report``, sorted by hour; a report written again replaces itself."""
    (
        rows.repartition("report").sortWithinPartitions("report", "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report")
        .csv(path)
    )


def export_joined_lines(df: DataFrame, path: str) -> None:
    """Write rows as unquoted comma-joined text lines, NULL written as empty.

    ``concat_ws`` skips NULLs, which would shift later fields left, so each
    value is coalesced to empty text first.
    """
    joined = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(joined.alias("line")).write.text(path)
