"""Hourly SMB/RDP connection reports and calendar histograms over archived flows.

A connection report keeps SMB/RDP flows (destination port 445 or 3389),
applies a direction, an outcome and optional packet/byte conditions, and
counts the rows per calendar hour of their start time.  The payload columns
are never read, so the Parquet scan reads only the handful of columns the
conditions name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.times import parse_start_time, start_part
from flowsift.operators import filters

SMB_RDP_PORTS = ("445", "3389")
SMB_PORT = ("445",)
HOME_PREFIX = "10."
LARGE_FLOW_BYTES = 28000


def calendar_histogram(flows: DataFrame, by_year: bool = True) -> DataFrame:
    """Rows per (year,) month, day and hour of StartTime; invalid times left out.

    ``by_year=False`` merges equal month, day and hour of different years (the
    legacy four-column histogram).  The time is parsed once, in the filter;
    the calendar fields are then read from their fixed positions.
    """
    keys = ["year", "month", "day", "hour"] if by_year else ["month", "day", "hour"]
    text = F.col("StartTime")
    return (
        flows.where(parse_start_time(text).isNotNull())
        .select(*[start_part(text, k).alias(k) for k in keys])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_flows"))
    )


@dataclass(frozen=True)
class ReportSpec:
    """Conditions of one connection report."""

    direction: str  # 'from', 'to' or 'both'
    outcome: str  # 'established' or 'failed'
    ports: Sequence[str] = SMB_RDP_PORTS
    src_packets: int | None = None
    over_bytes: int | None = None
    literal_states: bool = False


# The report presets: each is an hourly count of SMB/RDP flows.
REPORTS = {
    "established_from": ReportSpec("from", "established"),
    "established_to": ReportSpec("to", "established"),
    "established_internal": ReportSpec("both", "established"),
    "failed_to": ReportSpec("to", "failed", SMB_PORT, src_packets=1),
    "failed_from": ReportSpec("from", "failed", SMB_PORT, src_packets=1),
    "failed_internal": ReportSpec("both", "failed", SMB_PORT, src_packets=1),
    "failed_two_packets": ReportSpec("to", "failed", SMB_PORT, src_packets=2),
    "failed_any_packets": ReportSpec("to", "failed", SMB_PORT),
    "large_from": ReportSpec("from", "established", over_bytes=LARGE_FLOW_BYTES),
    "large_to": ReportSpec("to", "established", over_bytes=LARGE_FLOW_BYTES),
    "large_internal": ReportSpec("both", "established", over_bytes=LARGE_FLOW_BYTES),
}


def report_condition(spec: ReportSpec, home: str = HOME_PREFIX):
    cond = filters.dst_port_in(spec.ports) & filters.direction(home, spec.direction)
    cond = cond & filters.outcome_is(spec.outcome, spec.literal_states)
    if spec.src_packets is not None:
        cond = cond & filters.src_packets_equal(spec.src_packets)
    if spec.over_bytes is not None:
        cond = cond & filters.total_bytes_over(spec.over_bytes)
    return cond


def connection_report(flows: DataFrame, spec: ReportSpec, home: str = HOME_PREFIX) -> DataFrame:
    """Hourly count (year, month, day, hour, n_flows) of the flows meeting ``spec``."""
    return calendar_histogram(flows.where(report_condition(spec, home)), by_year=True)


def sort_histogram(hist: DataFrame) -> DataFrame:
    keys = [k for k in ("year", "month", "day", "hour") if k in hist.columns]
    return hist.orderBy(*keys)
