"""How regularly pairs of hosts talk: quartiles of the gaps between contacts.

One pair may hold a large part of all flows, so no step gathers a pair in one
task: gaps are found day by day and between neighbouring days, and quartiles
by ranking gaps within ranges of similar length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions.times import parse_start_time

CONTACT = ["src_addr", "dst_addr", "proto", "dport"]
DAY_MICROS = 86_400_000_000


def contact_times(flows: DataFrame, home: str) -> DataFrame:
    """Distinct start times (``at``, microseconds) of each contact from a home host to an outside service."""
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    at = F.timestamp_diff("MICROSECOND", epoch, parse_start_time(F.col("StartTime")))
    return (
        flows.where(F.col("SrcAddr").startswith(home) & ~F.col("DstAddr").startswith(home))
        .select(
            F.col("SrcAddr").alias("src_addr"),
            F.col("DstAddr").alias("dst_addr"),
            F.col("Proto").alias("proto"),
            F.coalesce("Dport", F.lit("")).alias("dport"),
            at.alias("at"),
        )
        .where(F.col("at").isNotNull())
        .distinct()
    )


def contact_gaps(times: DataFrame) -> DataFrame:
    """``gap`` in microseconds between each contact's neighbouring times."""
    times = times.withColumn("day", F.floor(F.col("at") / DAY_MICROS))
    in_day = F.col("at") - F.lag("at").over(Window.partitionBy(*CONTACT, "day").orderBy("at"))
    days = times.groupBy(*CONTACT, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between_days = F.col("first") - F.lag("last").over(Window.partitionBy(*CONTACT).orderBy("day"))
    gaps = times.select(*CONTACT, in_day.alias("gap")).unionByName(days.select(*CONTACT, between_days.alias("gap")))
    return gaps.where(F.col("gap").isNotNull())


def gap_quartiles(gaps: DataFrame) -> DataFrame:
    """Per contact the number of gaps and the least gaps that 25, 50 and 75 % of them don't exceed."""
    # Ranges are an eighth of a doubling wide and keep the order of gaps.
    values = gaps.groupBy(*CONTACT, "gap").agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor(F.log2("gap") * 8))
    by_range = Window.partitionBy(*CONTACT).orderBy("range")
    ranges = (
        values.groupBy(*CONTACT, "range")
        .agg(F.sum("n").alias("n_range"))
        .select(
            *CONTACT,
            "range",
            (F.sum("n_range").over(by_range) - F.col("n_range")).alias("before"),
            F.sum("n_range").over(Window.partitionBy(*CONTACT)).alias("total"),
        )
    )
    in_range = Window.partitionBy(*CONTACT, "range").orderBy("gap")
    ranked = values.withColumn("up_to", F.sum("n").over(in_range)).join(ranges, [*CONTACT, "range"])
    up_to = F.col("before") + F.col("up_to")
    return ranked.groupBy(*CONTACT).agg(
        F.max("total").alias("n_gaps"),
        *[F.min(F.when(up_to * 4 >= F.col("total") * q, F.col("gap"))).alias(f"gap_p{25 * q}") for q in (1, 2, 3)],
    )
