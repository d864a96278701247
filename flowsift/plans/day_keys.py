"""An archive whose payloads have a key for each day, so that single days can be shared.

Each day's payloads are encrypted under a random key of that day's own.  The day keys are
stored beside the archive (``_day_keys``), themselves encrypted under a master key and
bound to their day.  Whoever is given some day keys reads those days' payloads and no others.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.payload import decrypt_payload, encrypt_payload
from flowsift.schema import ARCHIVE_COLUMNS, PAYLOAD_FIELDS
from flowsift.session import payload_key, run_folder
from flowsift.sinks import writers
from flowsift.sources import stored
from flowsift.sources.tables import flow_archive

DAY_KEYS = "_day_keys"
WRAPPED_SCHEMA = "key_day string, wrapped_key binary"
INCIDENT = tuple(dt.date(2026, 2, day) for day in (12, 13, 14))


def _day(date: Column) -> Column:
    """The name of a day's key; rows without a valid day share one of their own."""
    return F.coalesce(date.cast("string"), F.lit("none"))


def _wrapped_keys(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(WRAPPED_SCHEMA).parquet(f"{root}/{DAY_KEYS}")
    except AnalysisException:
        return spark.createDataFrame([], WRAPPED_SCHEMA)


def open_day_keys(spark: SparkSession, root: str, master_key: str, days: Iterable[dt.date] | None = None) -> dict[str, str]:
    """The keys of the given days (all when None), in clear: what is handed to somebody who may read them.

    A wrong master key fails the job.  A day that the archive does not hold has no key.
    """
    wrapped = _wrapped_keys(spark, root)
    if days is not None:
        wrapped = wrapped.where(F.col("key_day").isin([d.isoformat() for d in days]))
    clear = F.aes_decrypt("wrapped_key", F.lit(master_key), F.lit("GCM"), F.lit("DEFAULT"), F.col("key_day")).cast("string")
    # One row for each day.
    return {r["key_day"]: r["day_key"] for r in wrapped.select("key_day", clear.alias("day_key")).collect()}


def _with_keys(rows: DataFrame, day_keys: dict[str, str]) -> DataFrame:
    table = rows.sparkSession.createDataFrame(list(day_keys.items()), "key_day string, day_key string")
    return rows.withColumn("key_day", _day(F.col("flow_date"))).join(F.broadcast(table), "key_day", "left")


def store_with_day_keys(flows: DataFrame, root: str, master_key: str, load: str) -> None:
    """Store archive rows (payloads in clear) as a load, each day under its own key.

    Days that the archive holds already keep their key.
    """
    spark = flows.sparkSession
    day_keys = open_day_keys(spark, root, master_key)
    days = {r[0] for r in flows.select(_day(F.col("flow_date"))).distinct().collect()}
    new = {day: secrets.token_hex(16) for day in sorted(days - day_keys.keys())}
    if new:
        sealed = F.aes_encrypt("day_key", F.lit(master_key), F.lit("GCM"), F.lit("DEFAULT"), F.lit("").cast("binary"), F.col("key_day"))
        table = spark.createDataFrame(list(new.items()), "key_day string, day_key string").coalesce(1)
        writers.write_table(table.select("key_day", sealed.alias("wrapped_key")), f"{root}/{DAY_KEYS}", mode="append")
    keyed = _with_keys(flows, day_keys | new)
    writers.write_archive(keyed.withColumns({c: encrypt_payload(F.col(c), F.col("day_key")) for c in PAYLOAD_FIELDS}), root, load)


def read_shared_days(spark: SparkSession, root: str, day_keys: dict[str, str]) -> DataFrame:
    """The archive as the holder of ``day_keys`` reads it: payloads of all other days are NULL."""
    keyed = _with_keys(stored.scan_archive(spark, root), day_keys)
    return keyed.withColumns({c: F.when(F.col("day_key").isNotNull(), decrypt_payload(F.col(c), F.col("day_key"))) for c in PAYLOAD_FIELDS}).select(*ARCHIVE_COLUMNS)


def share_incident_days(
    spark: SparkSession, tables_dir: str, days: Iterable[dt.date] = INCIDENT, master_key: str | None = None, archive_root: str | None = None
) -> DataFrame:
    """Store the archive with a key for each day, and read it with the keys of ``days`` alone."""
    master_key = payload_key(spark, master_key, lasting=archive_root is not None)
    root = archive_root or run_folder(spark, "archive-day-keys")
    store_with_day_keys(flow_archive(spark, tables_dir).select(*ARCHIVE_COLUMNS), root, master_key, "archive")
    return read_shared_days(spark, root, open_day_keys(spark, root, master_key, days))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------
_SHARED = "flow_date BETWEEN DATE '2026-02-12' AND DATE '2026-02-14'"
SHARED_DAYS_SQL = f"""
SELECT * REPLACE (CASE WHEN {_SHARED} THEN srcUdata END AS srcUdata, CASE WHEN {_SHARED} THEN dstUdata END AS dstUdata)
FROM (SELECT {", ".join(ARCHIVE_COLUMNS)} FROM flow_archive)
"""
