"""Compaction: merge the small files that ingest runs leave in each archive day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.session import stored_once
from flowsift.sinks import loads

TARGET_BYTES = 128 << 20


def compact_archive(spark: SparkSession, archive_root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge each day's files into as few as ``target_bytes`` for each allows; the rows and their loads stay.

    A day that is smaller ends as one file.  Payloads are copied as they are stored,
    encrypted.  Days that are compact already are not touched, so a second run changes
    nothing.  The merged files replace the old ones in one step: readers, and runs
    after a stop, find every row exactly once.  No other job may replace loads meanwhile.

    Returns per ``flow_date``: ``n_rows``, the ``n_loads`` that they come from, and the
    number of files before and after.
    """
    before = stored_once(loads.live_files(spark, archive_root), "archive-files")
    parts = F.count_distinct("part")
    wanted = F.greatest(F.lit(1), F.ceil(F.sum("n_bytes") / target_bytes)).cast("int")
    days = before.groupBy("flow_date").agg(F.count(F.lit(1)).alias("n_files"), parts.alias("n_parts"), F.first("part").startswith(loads.MERGED).alias("merged"), wanted.alias("wanted"))
    # A merged part can be smaller than its sources were; merging it again would not end.
    loose = stored_once(days.where((F.col("n_files") > F.col("wanted")) & ~(F.col("merged") & (F.col("n_parts") == 1))), "loose-days")
    if not loose.isEmpty():
        # One row for each day of the archive.
        plan = F.broadcast(loose.select(F.col("flow_date").alias("day"), "wanted"))
        rows = loads.live_parts(spark, archive_root).join(plan, F.col("flow_date").eqNullSafe(F.col("day")))
        # A day goes to as many tasks as it needs files.
        dealt = rows.withColumn("slot", F.pmod(F.xxhash64("StartTime", "SrcAddr", "DstAddr", "Sport"), F.col("wanted"))).repartition("flow_date", "slot")
        version = loads.new_version(loads.MERGED)
        loads.store(dealt.withColumnRenamed("load", "origin"), archive_root, version)
        replaced = before.join(plan, F.col("flow_date").eqNullSafe(F.col("day"))).select("part", F.col("flow_date").alias("part_day")).distinct()
        loads.commit(spark, archive_root, [version], replaced)
    rows = loads.live_parts(spark, archive_root).groupBy("flow_date").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("load").alias("n_loads"))
    files = [df.groupBy("flow_date").agg(F.count(F.lit(1)).alias(name)) for df, name in ((before, "files_before"), (loads.live_files(spark, archive_root), "files_after"))]
    counted = rows.unionByName(files[0], allowMissingColumns=True).unionByName(files[1], allowMissingColumns=True)
    return counted.groupBy("flow_date").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_loads", "files_before", "files_after")])
