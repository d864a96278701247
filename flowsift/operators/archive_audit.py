"""Audits and profiles of the archive.

Row-level duplicate detection groups on all 19 columns: ``groupBy`` treats
NULLs as equal keys, which is exactly "rows are equal when every column is
equal, NULL equal to NULL", and the hash of all columns spreads even a day
appended twice evenly over the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions import states
from flowsift.functions.times import day_key, hour_label, parse_start_second, parse_start_time, start_hour
from flowsift.operators.matching import address_roles
from flowsift.schema import ARCHIVE_COLUMNS


def row_copies(flows: DataFrame) -> DataFrame:
    """Each distinct archive row with ``n_copies``, its number of occurrences."""
    return flows.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_rows(flows: DataFrame) -> DataFrame:
    return row_copies(flows).where(F.col("n_copies") >= 2)


def daily_counts(flows: DataFrame) -> DataFrame:
    """Per ``flow_date`` (NULL included): rows stored and distinct rows."""
    return row_copies(flows).groupBy("flow_date").agg(
        F.sum("n_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )


def outcome_counts(flows: DataFrame) -> DataFrame:
    """Flows per distinct State, with its outcome class."""
    counts = flows.groupBy(F.col("State").alias("state")).agg(F.count(F.lit(1)).alias("n_flows"))
    s = F.col("state")
    return counts.select(
        "state",
        states.outcome(s).alias("outcome"),
        F.coalesce(states.is_literal_failed(s), F.lit(False)).alias("literal_failed"),
        "n_flows",
    )


def time_keys(flows: DataFrame) -> DataFrame:
    ts = parse_start_time(F.col("StartTime"))
    return flows.select(
        "StartTime",
        "flow_date",
        ts.alias("start_time"),
        parse_start_second(F.col("StartTime")).alias("start_second"),
        day_key(ts).alias("day_key"),
        hour_label(ts).alias("hour_label"),
    )


def port_scan_suspects(flows: DataFrame, prefix: str = "10.32.", min_ports: int = 10) -> DataFrame:
    """(source, destination) pairs in the monitored network hit on many distinct ports."""
    df = flows.where(F.col("DstAddr").startswith(prefix)).select(
        F.col("SrcAddr").alias("src_addr"),
        F.col("DstAddr").alias("dst_addr"),
        F.coalesce(F.col("Dport"), F.lit("")).alias("port"),
        F.coalesce(states.is_failed(F.col("State")), F.lit(False)).alias("failed"),
    )
    # One distinct aggregate plus plain counts: Spark de-duplicates (pair, port)
    # map-side and shuffles once, by pair.
    return (
        df.groupBy("src_addr", "dst_addr")
        .agg(
            F.count_distinct("port").alias("n_ports"),
            F.count(F.lit(1)).alias("n_flows"),
            F.count_if(F.col("failed")).alias("n_failed"),
        )
        .where(F.col("n_ports") >= min_ports)
    )


def smb_sweep_fanout(flows: DataFrame, home: str = "10.") -> DataFrame:
    """Per home source and hour: distinct targets of failed SMB attempts, and attempts."""
    df = flows.where(
        F.col("SrcAddr").startswith(home) & (F.col("Dport") == "445") & states.is_failed(F.col("State"))
    ).select(
        F.col("SrcAddr").alias("src_addr"),
        start_hour(F.col("StartTime")).alias("hour"),
        "DstAddr",
    ).where(F.col("hour").isNotNull())
    return df.groupBy("src_addr", "hour").agg(
        F.count_distinct("DstAddr").alias("n_targets"), F.count(F.lit(1)).alias("n_flows")
    )


def approx_daily_distinct_addresses(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        flows.where(F.col("flow_date").isNotNull())
        .groupBy("flow_date")
        .agg(
            F.approx_count_distinct("SrcAddr", rsd).cast("double").alias("n_src_est"),
            F.approx_count_distinct("DstAddr", rsd).cast("double").alias("n_dst_est"),
        )
    )


def address_hourly_activity(flows: DataFrame, addresses: Sequence[str]) -> DataFrame:
    """Per (ip, role, hour): rows where the address is the source or the destination.

    The scan skips flows without a listed address, so only theirs are split into ends.
    """
    ends = F.array(
        F.struct(F.col("SrcAddr").alias("ip"), F.lit("src").alias("role")),
        F.struct(F.col("DstAddr").alias("ip"), F.lit("dst").alias("role")),
    )
    return (
        flows.where(F.col("SrcAddr").isin(*addresses) | F.col("DstAddr").isin(*addresses))
        .select(F.inline(ends), start_hour(F.col("StartTime")).alias("hour"))
        .where(F.col("ip").isin(*addresses) & F.col("hour").isNotNull())
        .groupBy("ip", "role", "hour")
        .agg(F.count(F.lit(1)).alias("n_flows"))
    )


def address_hits(flows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per listed address: rows as source, as destination, either, first and last seen."""
    ips = addresses.select("ip").where(F.col("ip").isNotNull()).distinct()
    roles = address_roles(flows.select("SrcAddr", "DstAddr", "StartTime"), ips).select(
        "ip", "role", (F.col("SrcAddr") == F.col("DstAddr")).alias("self"),
        parse_start_time(F.col("StartTime")).alias("ts"),
    )
    agg = roles.groupBy("ip").agg(
        F.count_if(F.col("role") == "src").alias("n_src"),
        F.count_if(F.col("role") == "dst").alias("n_dst"),
        F.count_if((F.col("role") == "dst") & F.col("self")).alias("n_both"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return ips.join(agg, "ip", "left").select(
        "ip",
        F.coalesce("n_src", F.lit(0)).cast("long").alias("n_src"),
        F.coalesce("n_dst", F.lit(0)).cast("long").alias("n_dst"),
        F.coalesce(F.col("n_src") + F.col("n_dst") - F.col("n_both"), F.lit(0)).cast("long").alias("n_flows"),
        "first_seen",
        "last_seen",
    )
