"""Counts computed straight from raw capture lines, by field position.

These jobs read lines before ingest, so they must tolerate any damage: fields
are taken with ``get`` (NULL past the end) and compared as text.  Every
aggregate is a two-phase (partial, then final) ``groupBy``; distinct counts
are first reduced to distinct keys so a hot source (a scanner can be a third
of all lines) is spread over its many destinations and ports before the final
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.lines import field, with_fields
from flowsift.functions.times import start_hour
from flowsift.operators.records import usable_lines

SMB_RDP_PORTS = ("445", "3389")
HOME_PREFIX = "10."
MONITORED_PREFIX = "10.32."


def hourly_flow_counts(lines: DataFrame) -> DataFrame:
    """Usable lines per hour of their own start time (late lines count in their hour)."""
    hour = start_hour(field(F.col("parts"), 0))
    return (
        usable_lines(lines)
        .select(hour.alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n_flows"))
    )


def _directions(src, dst, home: str):
    """Direction labels of one flow; an internal flow is 'from', 'to' and 'both'."""
    s, d = src.startswith(home), dst.startswith(home)
    return F.array_compact(
        F.array(
            F.when(s, F.lit("from")),
            F.when(d, F.lit("to")),
            F.when(s & d, F.lit("both")),
        )
    )


def smb_rdp_hourly_series(lines: DataFrame, home: str = HOME_PREFIX, ports: Sequence[str] = SMB_RDP_PORTS) -> DataFrame:
    """All six (port x direction) hourly series from one scan of the lines."""
    df = with_fields(lines)
    port = field(F.col("parts"), 7)
    hour = start_hour(field(F.col("parts"), 0))
    return (
        df.where((F.col("n_fields") >= 8) & port.isin(*ports))
        .select(
            port.alias("port"),
            hour.alias("hour"),
            _directions(field(F.col("parts"), 3), field(F.col("parts"), 6), home).alias("dirs"),
        )
        .where(F.col("hour").isNotNull())
        .select("port", F.explode("dirs").alias("direction"), "hour")
        .groupBy("port", "direction", "hour")
        .agg(F.count(F.lit(1)).alias("n_flows"))
    )


def approx_hourly_distinct_sources(
    lines: DataFrame, ports: Sequence[str] = SMB_RDP_PORTS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct sources per (port, hour)."""
    df = with_fields(lines)
    port = field(F.col("parts"), 7)
    hour = start_hour(field(F.col("parts"), 0))
    return (
        df.where((F.col("n_fields") >= 8) & port.isin(*ports))
        .select(port.alias("port"), hour.alias("hour"), field(F.col("parts"), 3).alias("src"))
        .where(F.col("hour").isNotNull())
        .groupBy("port", "hour")
        .agg(F.approx_count_distinct("src", rsd).cast("double").alias("n_sources_est"))
    )


def monitored_contacts(lines: DataFrame, prefix: str = MONITORED_PREFIX) -> DataFrame:
    """(src_addr, dst_addr, dst_port) of every line with over 7 fields into the monitored network."""
    df = with_fields(lines)
    dst = field(F.col("parts"), 6)
    return df.where((F.col("n_fields") > 7) & dst.startswith(prefix)).select(
        field(F.col("parts"), 3).alias("src_addr"),
        dst.alias("dst_addr"),
        field(F.col("parts"), 7).alias("dst_port"),
    )


def distinct_contacts(lines: DataFrame, prefix: str = MONITORED_PREFIX) -> DataFrame:
    return monitored_contacts(lines, prefix).distinct()


def port_spread(lines: DataFrame, prefix: str = MONITORED_PREFIX) -> DataFrame:
    """Exact distinct destination ports per (source, destination) pair.

    A single distinct aggregate: rows are de-duplicated per (pair, port) on
    the map side and shuffled once, by pair; a pair can carry at most as many
    rows as there are distinct ports, so a hot scanner does not skew it.
    """
    return monitored_contacts(lines, prefix).groupBy("src_addr", "dst_addr").agg(
        F.count_distinct("dst_port").alias("n_ports")
    )


def approx_port_spread(lines: DataFrame, prefix: str = MONITORED_PREFIX, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`port_spread`; one shuffle, fixed-size state per pair."""
    return (
        monitored_contacts(lines, prefix)
        .groupBy("src_addr", "dst_addr")
        .agg(F.approx_count_distinct("dst_port", rsd).cast("double").alias("n_ports_est"))
    )


def contact_counts_per_source(lines: DataFrame, prefix: str = MONITORED_PREFIX) -> DataFrame:
    """Per source, the ascending list of its per-(destination, port) line counts.

    The per-triple counts are reduced to (count value, multiplicity) pairs
    before grouping by source, so a scanner with millions of triples ships
    only its few distinct count values through the final shuffle; the full
    array is rebuilt from them with ``array_repeat``.
    """
    per_triple = monitored_contacts(lines, prefix).groupBy("src_addr", "dst_addr", "dst_port").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_value = per_triple.groupBy("src_addr", "n").agg(F.count(F.lit(1)).cast("int").alias("m"))
    return per_value.groupBy("src_addr").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("n", "m"))),
                lambda x: F.array_repeat(x["n"], x["m"]),
            )
        ).alias("contact_counts")
    )


def lines_by_dst_port(lines: DataFrame, ports: Sequence[str] = SMB_RDP_PORTS) -> DataFrame:
    """Lines (minus the trailing CR) whose field 7 is one of ``ports``; other columns stay as they are."""
    df = with_fields(lines)
    return df.where((F.col("n_fields") >= 8) & field(F.col("parts"), 7).isin(*ports)).select(
        *[c for c in lines.columns if c != "line"], F.col("clean").alias("line")
    )
