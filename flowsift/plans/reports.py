"""The hourly SMB/RDP connection reports, one job per preset.

Each report counts archived SMB/RDP flows per calendar hour under one set of
conditions (see :data:`flowsift.operators.reports.REPORTS`) and writes the
counts as one CSV file sorted by year, month, day and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import reports
from flowsift.plans.reference_sql import established as _est
from flowsift.plans.reference_sql import failed as _failed
from flowsift.plans.reference_sql import start_time as _st
from flowsift.session import run_folder, stored_once
from flowsift.sinks import writers
from flowsift.sources.tables import flow_archive


def run_report(
    spark: SparkSession, tables_dir: str, name: str, home: str = reports.HOME_PREFIX, out_dir: str | None = None
) -> DataFrame:
    result = stored_once(reports.connection_report(flow_archive(spark, tables_dir), reports.REPORTS[name], home), "report")
    out = out_dir or run_folder(spark, f"report-{name.replace('_', '-')}")
    writers.export_single_file(result, out, ["year", "month", "day", "hour"])
    return result


def report_established_from(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Established SMB/RDP connections leaving the home network, per hour."""
    return run_report(spark, tables_dir, "established_from", home)


def report_established_to(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Established SMB/RDP connections reaching the home network, per hour."""
    return run_report(spark, tables_dir, "established_to", home)


def report_established_internal(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Established SMB/RDP connections between two home addresses, per hour."""
    return run_report(spark, tables_dir, "established_internal", home)


def report_failed_to(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Failed single-packet SMB attempts aimed at the home network, per hour."""
    return run_report(spark, tables_dir, "failed_to", home)


def report_failed_from(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Failed single-packet SMB attempts made from the home network, per hour."""
    return run_report(spark, tables_dir, "failed_from", home)


def report_failed_internal(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Failed single-packet SMB attempts between two home addresses, per hour."""
    return run_report(spark, tables_dir, "failed_internal", home)


def report_failed_two_packets(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Failed two-packet SMB attempts aimed at the home network, per hour."""
    return run_report(spark, tables_dir, "failed_two_packets", home)


def report_failed_any_packets(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Failed SMB attempts aimed at the home network, any packet count, per hour."""
    return run_report(spark, tables_dir, "failed_any_packets", home)


def report_large_from(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Established SMB/RDP connections from home carrying over 28,000 bytes, per hour."""
    return run_report(spark, tables_dir, "large_from", home)


def report_large_to(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Established SMB/RDP connections into home carrying over 28,000 bytes, per hour."""
    return run_report(spark, tables_dir, "large_to", home)


def report_large_internal(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    """Established SMB/RDP connections between home addresses over 28,000 bytes, per hour."""
    return run_report(spark, tables_dir, "large_internal", home)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): one statement per report, from its written conditions.
# ---------------------------------------------------------------------------
def _report_sql(condition: str) -> str:
    return f"""
WITH t AS (SELECT {_st("StartTime")} AS ts FROM flow_archive WHERE Dport IN ('445', '3389') AND {condition})
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_flows
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""


_SRC_HOME, _DST_HOME = "starts_with(SrcAddr, '10.')", "starts_with(DstAddr, '10.')"
_ONE_PKT, _TWO_PKT = "TRY_CAST(SrcPkts AS BIGINT) = 1", "TRY_CAST(SrcPkts AS BIGINT) = 2"
_LARGE = "TRY_CAST(TotBytes AS BIGINT) > 28000"
_SMB = "Dport = '445'"

ESTABLISHED_FROM_SQL = _report_sql(f"{_est()} AND {_SRC_HOME}")
ESTABLISHED_TO_SQL = _report_sql(f"{_est()} AND {_DST_HOME}")
ESTABLISHED_INTERNAL_SQL = _report_sql(f"{_est()} AND {_SRC_HOME} AND {_DST_HOME}")
FAILED_TO_SQL = _report_sql(f"{_failed()} AND {_DST_HOME} AND {_SMB} AND {_ONE_PKT}")
FAILED_FROM_SQL = _report_sql(f"{_failed()} AND {_SRC_HOME} AND {_SMB} AND {_ONE_PKT}")
FAILED_INTERNAL_SQL = _report_sql(f"{_failed()} AND {_SRC_HOME} AND {_DST_HOME} AND {_SMB} AND {_ONE_PKT}")
FAILED_TWO_PACKETS_SQL = _report_sql(f"{_failed()} AND {_DST_HOME} AND {_SMB} AND {_TWO_PKT}")
FAILED_ANY_PACKETS_SQL = _report_sql(f"{_failed()} AND {_DST_HOME} AND {_SMB}")
LARGE_FROM_SQL = _report_sql(f"{_est()} AND {_SRC_HOME} AND {_LARGE}")
LARGE_TO_SQL = _report_sql(f"{_est()} AND {_DST_HOME} AND {_LARGE}")
LARGE_INTERNAL_SQL = _report_sql(f"{_est()} AND {_SRC_HOME} AND {_DST_HOME} AND {_LARGE}")
