"""Readers for the tables a deployment keeps as Parquet.

Each table lives at ``<tables_dir>/<name>.parquet``.  Readers return lazy
DataFrames; Catalyst prunes the columns and pushes the filters of whatever job
consumes them down into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CAPTURE_LINES = "flow_lines"
FILE_ARRIVALS = "file_arrivals"
FLOW_ARCHIVE = "flow_archive"
WATCHLIST_LINES = "watchlist_lines"
SEARCH_REQUESTS = "search_requests"
INGEST_RUNS = "ingest_runs"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw capture lines: ``source_file``, ``line_no`` (1-based), ``line``."""
    return read_table(spark, tables_dir, CAPTURE_LINES)


def file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing log: ``source_file``, ``sensor``, ``arrived_at``, ``delivery``."""
    return read_table(spark, tables_dir, FILE_ARRIVALS)


def flow_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-partitioned archive: the 18 flow fields and ``flow_date``."""
    return read_table(spark, tables_dir, FLOW_ARCHIVE)


def watchlist_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WATCHLIST_LINES)


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SEARCH_REQUESTS)


def ingest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest runs: ``run_id``, ``started_at``, ``sensor``, ``first_hour``, ``last_hour``."""
    return read_table(spark, tables_dir, INGEST_RUNS)
