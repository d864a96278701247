"""Jobs over the day-partitioned flow archive.

The archive is read once per job with only the columns the job names; every
filter is a bare-column predicate that Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.payload import decrypt_payload, encrypt_payload
from flowsift.functions.times import parse_start_second
from flowsift.operators import archive_audit, periodicity, reports
from flowsift.operators.line_metrics import HOME_PREFIX
from flowsift.plans.reference_sql import ARCHIVE_COLS, failed as _failed
from flowsift.plans.reference_sql import start_time as _st
from flowsift.schema import ARCHIVE_COLUMNS, FLOW_FIELDS, PAYLOAD_FIELDS
from flowsift.session import payload_key, run_folder, stored_once
from flowsift.sinks import writers
from flowsift.sources import stored
from flowsift.sources.tables import flow_archive

SMB_RDP_PORTS = ("445", "3389")
# Addresses the default activity and search jobs look at: the monitored network's
# busiest internal hosts and a frequently seen external host.
DEFAULT_ADDRESSES = ("10.32.7.13", "10.32.0.2", "203.0.113.77")


def calendar_histogram(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archived flows per year, month, day and hour; written as one sorted headerless CSV."""
    hist = stored_once(reports.calendar_histogram(flow_archive(spark, tables_dir), by_year=True), "histogram")
    out = out_dir or run_folder(spark, "calendar-histogram")
    writers.export_single_file(hist, out, ["year", "month", "day", "hour"])
    return hist


def calendar_histogram_merged_years(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The legacy four-column histogram (month, day, hour), years merged; one sorted CSV."""
    hist = stored_once(reports.calendar_histogram(flow_archive(spark, tables_dir), by_year=False), "histogram")
    out = out_dir or run_folder(spark, "calendar-histogram-4col")
    writers.export_single_file(hist, out, ["month", "day", "hour"])
    return hist


def histogram_time_series(spark: SparkSession, tables_dir: str, histogram_path: str | None = None) -> DataFrame:
    """An exported hourly histogram read back as a (hour, n_flows) series for charting.

    Without ``histogram_path`` the archive's histogram is exported first.
    """
    if histogram_path is None:
        histogram_path = run_folder(spark, "histogram-export")
        calendar_histogram(spark, tables_dir, out_dir=histogram_path)
    return stored.scan_histogram(spark, histogram_path)


def outcome_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_audit.outcome_counts(flow_archive(spark, tables_dir))


def archive_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_audit.daily_counts(flow_archive(spark, tables_dir))


def archive_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_audit.duplicate_rows(flow_archive(spark, tables_dir))


def flow_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_audit.time_keys(flow_archive(spark, tables_dir))


def port_scan_suspects(spark: SparkSession, tables_dir: str, prefix: str = "10.32.", min_ports: int = 10) -> DataFrame:
    return archive_audit.port_scan_suspects(flow_archive(spark, tables_dir), prefix, min_ports)


def smb_sweep_fanout_hourly(spark: SparkSession, tables_dir: str, home: str = "10.") -> DataFrame:
    return archive_audit.smb_sweep_fanout(flow_archive(spark, tables_dir), home)


def approx_daily_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_audit.approx_daily_distinct_addresses(flow_archive(spark, tables_dir))


def address_hourly_activity(
    spark: SparkSession, tables_dir: str, addresses: Sequence[str] = DEFAULT_ADDRESSES
) -> DataFrame:
    return archive_audit.address_hourly_activity(flow_archive(spark, tables_dir), addresses)


def periodic_contact_profile(spark: SparkSession, tables_dir: str, home: str = HOME_PREFIX) -> DataFrame:
    """How regularly each home host contacts each outside service: quartiles of the gaps, in microseconds."""
    times = periodicity.contact_times(flow_archive(spark, tables_dir), home)
    return periodicity.gap_quartiles(periodicity.contact_gaps(times))


def select_flows_by_dst_ports(
    spark: SparkSession, tables_dir: str, ports: Sequence[str] = SMB_RDP_PORTS
) -> DataFrame:
    return flow_archive(spark, tables_dir).where(F.col("Dport").isin(*ports)).select(*ARCHIVE_COLUMNS)


def archive_calendar_layout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the archive to the legacy layout partitioned by year, month and day.

    ``start_time`` keeps whole seconds; rows with an invalid time go to the
    NULL partitions.  Returns the written layout read back.
    """
    flows = flow_archive(spark, tables_dir)
    st = parse_start_second(F.col("StartTime"))
    df = flows.select(
        *FLOW_FIELDS,
        st.alias("start_time"),
        F.year(st).alias("year"),
        F.month(st).alias("month"),
        F.dayofmonth(st).alias("day"),
    )
    out = out_dir or run_folder(spark, "calendar-archive")
    writers.write_calendar_archive(df, out, mode="append")
    return stored.scan_calendar_archive(spark, out).select(
        *FLOW_FIELDS, "start_time", "year", "month", "day"
    )


def encrypt_payloads(flows: DataFrame, key: str) -> DataFrame:
    """Encrypt both payload columns in place (column order unchanged)."""
    k = F.lit(key)
    return flows.withColumns({c: encrypt_payload(F.col(c), k) for c in PAYLOAD_FIELDS})


def decrypt_payloads(flows: DataFrame, key: str) -> DataFrame:
    k = F.lit(key)
    return flows.withColumns({c: decrypt_payload(F.col(c), k) for c in PAYLOAD_FIELDS})


def payload_encryption_roundtrip(
    spark: SparkSession, tables_dir: str, key: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write an encrypted copy of the archive and return it decrypted.

    The copy is written (not just planned) so that the stored ciphertext, with
    its random IV per value, is what gets decrypted.
    """
    key = payload_key(spark, key, lasting=out_dir is not None)
    out = out_dir or run_folder(spark, "encrypted-copy")
    writers.write_table(encrypt_payloads(flow_archive(spark, tables_dir).select(*ARCHIVE_COLUMNS), key), out)
    return decrypt_payloads(spark.read.parquet(out), key)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------
_TS = _st("StartTime")

CALENDAR_HISTOGRAM_SQL = f"""
WITH t AS (SELECT {_TS} AS ts FROM flow_archive)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_flows
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""

CALENDAR_HISTOGRAM_MERGED_YEARS_SQL = f"""
WITH t AS (SELECT {_TS} AS ts FROM flow_archive)
SELECT CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS n_flows
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""

HISTOGRAM_TIME_SERIES_SQL = f"""
WITH t AS (SELECT {_TS} AS ts FROM flow_archive)
SELECT date_trunc('hour', ts) AS hour, count(*) AS n_flows FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""

OUTCOME_COUNTS_SQL = f"""
SELECT State AS state,
       CASE WHEN State IS NULL OR State = '' THEN 'none' WHEN {_failed()} THEN 'failed' ELSE 'established' END AS outcome,
       coalesce(State IN ('S_', 'S_R'), false) AS literal_failed,
       count(*) AS n_flows
FROM flow_archive GROUP BY State
"""

DAILY_COUNTS_SQL = f"""
WITH r AS (SELECT {ARCHIVE_COLS}, count(*) AS n FROM flow_archive GROUP BY ALL)
SELECT flow_date, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct FROM r GROUP BY flow_date
"""

DUPLICATE_ROWS_SQL = f"""
SELECT {ARCHIVE_COLS}, count(*) AS n_copies FROM flow_archive GROUP BY ALL HAVING count(*) >= 2
"""

TIME_KEYS_SQL = f"""
WITH t AS (SELECT StartTime, flow_date, {_TS} AS ts FROM flow_archive)
SELECT StartTime, flow_date, ts AS start_time, date_trunc('second', ts) AS start_second,
       strftime(ts, '%Y-%-m-%-d') AS day_key, strftime(ts, '%Y-%m-%d %-H') AS hour_label
FROM t
"""

PORT_SCAN_SUSPECTS_SQL = f"""
SELECT SrcAddr AS src_addr, DstAddr AS dst_addr, count(DISTINCT coalesce(Dport, '')) AS n_ports,
       count(*) AS n_flows, count(*) FILTER (WHERE {_failed()}) AS n_failed
FROM flow_archive WHERE starts_with(DstAddr, '10.32.')
GROUP BY ALL HAVING count(DISTINCT coalesce(Dport, '')) >= 10
"""

SMB_SWEEP_FANOUT_SQL = f"""
WITH t AS (SELECT SrcAddr, DstAddr, date_trunc('hour', {_TS}) AS hour FROM flow_archive
           WHERE starts_with(SrcAddr, '10.') AND Dport = '445' AND {_failed()})
SELECT SrcAddr AS src_addr, hour, count(DISTINCT DstAddr) AS n_targets, count(*) AS n_flows
FROM t WHERE hour IS NOT NULL GROUP BY ALL
"""

ADDRESS_HOURLY_ACTIVITY_SQL = f"""
WITH a AS (SELECT unnest(['10.32.7.13', '10.32.0.2', '203.0.113.77']) AS ip),
r AS (SELECT a.ip, 'src' AS role, date_trunc('hour', {_TS}) AS hour FROM flow_archive f JOIN a ON f.SrcAddr = a.ip
      UNION ALL
      SELECT a.ip, 'dst', date_trunc('hour', {_TS}) FROM flow_archive f JOIN a ON f.DstAddr = a.ip)
SELECT ip, role, hour, count(*) AS n_flows FROM r WHERE hour IS NOT NULL GROUP BY ALL
"""

FLOWS_BY_DST_PORTS_SQL = f"""
SELECT {ARCHIVE_COLS} FROM flow_archive WHERE Dport IN ('445', '3389')
"""

CALENDAR_LAYOUT_SQL = f"""
WITH t AS (SELECT *, date_trunc('second', {_TS}) AS start_time FROM flow_archive)
SELECT {", ".join(FLOW_FIELDS)}, start_time, CAST(year(start_time) AS INTEGER) AS year,
       CAST(month(start_time) AS INTEGER) AS month, CAST(day(start_time) AS INTEGER) AS day
FROM t
"""

ENCRYPTION_ROUNDTRIP_SQL = f"""
SELECT {ARCHIVE_COLS} FROM flow_archive
"""

PERIODIC_CONTACTS_SQL = f"""
WITH t AS (SELECT DISTINCT SrcAddr AS src_addr, DstAddr AS dst_addr, Proto AS proto, coalesce(Dport, '') AS dport,
                  epoch_us({_st('StartTime')}) AS us
           FROM flow_archive WHERE starts_with(SrcAddr, '10.') AND NOT starts_with(DstAddr, '10.')),
g AS (SELECT *, us - lag(us) OVER (PARTITION BY src_addr, dst_addr, proto, dport ORDER BY us) AS gap FROM t WHERE us IS NOT NULL),
r AS (SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY src_addr, dst_addr, proto, dport) AS n
      FROM g WHERE gap IS NOT NULL WINDOW w AS (PARTITION BY src_addr, dst_addr, proto, dport ORDER BY gap))
SELECT src_addr, dst_addr, proto, dport, count(*) AS n_gaps, min(gap) FILTER (WHERE 4 * k >= n) AS gap_p25,
       min(gap) FILTER (WHERE 4 * k >= 2 * n) AS gap_p50, min(gap) FILTER (WHERE 4 * k >= 3 * n) AS gap_p75
FROM r GROUP BY src_addr, dst_addr, proto, dport
"""
