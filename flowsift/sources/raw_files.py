"""Readers for raw capture files as the sensors write them.

Capture files are plain text named ``<sensor>/<yyyy.MM.dd.HH>.binetflow``
(hourly) or ``<yyyy.MM.dd>.binetflow`` (daily).  Range scans filter on the
file name from ``_metadata``, which Spark uses to skip files before reading
them, so a range never needs a driver-side list of paths, and hours or days
without a file are simply absent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.schema import FLOW_SCHEMA


DAILY_FILE_PATTERN = r"^\d{4}\.\d{2}\.\d{2}\.binetflow$"


def _source_file(path: Column) -> Column:
    """``sensor/name`` of a capture file's full path."""
    return F.substring_index(path, "/", -2)


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text lines ended by a line feed only, so carriage returns stay in the line."""
    return spark.read.option("lineSep", "\n").text(paths)


def scan_capture_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of one file, a list of files or a glob: ``source_file``, ``line``.

    ``source_file`` is the path relative to the last two components
    (``sensor/name``), matching the capture-line table.  Line numbers are
    not available from text files; jobs keyed by line use the table form.
    """
    return _read_lines(spark, paths).select(
        _source_file(F.col("_metadata.file_path")).alias("source_file"), F.col("value").alias("line")
    )


def capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly file below ``root``, from the folder listing: name, path, time of change and size (no file is read)."""
    files = spark.read.format("binaryFile").load(f"{root}/*/*.binetflow")
    return files.select(_source_file(F.col("path")).alias("source_file"), "path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("n_bytes"))


def scan_hourly_range(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Lines of the hourly files from ``start`` to ``end``, both hours included.

    Reads ``root/*/*.binetflow`` and keeps files whose name lies in the range
    (names sort like their hours); a reversed range is an error.
    """
    if start > end:
        raise ValueError(f"reversed hour range: {start} > {end}")
    lo, hi = (t.strftime("%Y.%m.%d.%H") + ".binetflow" for t in (start, end))
    name = F.col("_metadata.file_name")
    kept = _read_lines(spark, f"{root}/*/*.binetflow").where(name.between(lo, hi) & (F.length(name) == len(lo)))
    return kept.select(_source_file(F.col("_metadata.file_path")).alias("source_file"), F.col("value").alias("line"))


def scan_daily_range(spark: SparkSession, root: str, first: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Lines of the daily files from ``first`` (included) to ``end`` (excluded); open where None."""
    if first and end and first > end:
        raise ValueError(f"reversed day range: {first} > {end}")
    name = F.col("_metadata.file_name")
    kept = _read_lines(spark, f"{root}/*.binetflow").where(name.rlike(DAILY_FILE_PATTERN))
    if first:
        kept = kept.where(name >= first.strftime("%Y.%m.%d"))
    if end:
        kept = kept.where(name < end.strftime("%Y.%m.%d"))
    return kept.select(name.alias("source_file"), F.col("value").alias("line"))


def scan_flows_csv(spark: SparkSession, paths: str | list[str], infer_schema: bool = False) -> DataFrame:
    """Capture files read as CSV with their header line.

    By default every field is text (the flow schema), with no inference pass;
    ``infer_schema=True`` lets Spark type the columns.  Empty fields are kept
    as empty text.  Damaged lines are better read with :func:`scan_capture_text`,
    because the CSV reader pads short rows and cuts long ones.
    """
    reader = spark.read.option("header", "true")
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if infer_schema:
        return reader.option("inferSchema", "true").csv(paths)
    # Raw files cannot express NULL; the reader turns empty fields into NULL, so restore them.
    df = reader.schema(FLOW_SCHEMA).csv(paths)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])
