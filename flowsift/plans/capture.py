"""Jobs over raw capture lines and the capture landing log.

Each job reads the capture-line table of a deployment (``flow_lines``:
``source_file``, ``line_no``, ``line``) and returns a lazy DataFrame.  Jobs
whose purpose includes a written artefact (a quarantine table, extracted
lines, per-series files) write it under a fresh run folder of the shared
checkpoint location, or under ``out_dir`` when the caller names one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.lines import field, with_fields
from flowsift.functions.times import file_day, file_hour, sensor_of
from flowsift.operators import line_metrics, records
from flowsift.operators.matching import match_address_table
from flowsift.operators.watchlist import parse_watchlist
from flowsift.plans.ingest import ingest_lines
from flowsift.plans.reference_sql import HEADER, LINES_CTE, WATCH_CTE, decoded
from flowsift.plans.reference_sql import file_hour as _fh
from flowsift.plans.reference_sql import start_time as _st
from flowsift.session import payload_key, run_folder, stored_once
from flowsift.sinks import writers
from flowsift.sources import raw_files, tables
from flowsift.sources.tables import capture_lines


def parse_flow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable capture lines as named 18-field flow records with their file and line."""
    return records.parse_flows(capture_lines(spark, tables_dir))


def quarantine_invalid_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, key: str | None = None
) -> DataFrame:
    """Rejected lines (blank, short, long) and usable lines with a bad time, with the reason.

    The quarantine is written as a table (``quarantine/``); usable lines
    continue to the encrypted archive beside it (``archive/``).  The returned
    frame is the quarantine table read back.
    """
    key = payload_key(spark, key, lasting=out_dir is not None)
    out = out_dir or run_folder(spark, "quarantine")
    lines = capture_lines(spark, tables_dir)
    writers.write_table(records.quarantine(lines), f"{out}/quarantine")
    ingest_lines(spark, lines, f"{out}/archive", key)
    return spark.read.parquet(f"{out}/quarantine")


def find_broken_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return records.broken_lines(capture_lines(spark, tables_dir), strict=strict)


def late_flow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.late_lines(capture_lines(spark, tables_dir))


def ingest_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.file_summary(capture_lines(spark, tables_dir))


def decode_flow_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    flows = records.parse_flows(capture_lines(spark, tables_dir))
    return records.decode_payloads(flows).select("source_file", "line_no", "srcUdata", "dstUdata")


def hourly_flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_metrics.hourly_flow_counts(capture_lines(spark, tables_dir))


def smb_rdp_hourly_series(
    spark: SparkSession,
    tables_dir: str,
    home: str = line_metrics.HOME_PREFIX,
    ports: Sequence[str] = line_metrics.SMB_RDP_PORTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Six hourly series (port x from/to/both) from one read, each written as one sorted file.

    A single scan and one aggregation cover all six series, then one file per (port, direction) folder, sorted by hour.
    """
    series = stored_once(line_metrics.smb_rdp_hourly_series(capture_lines(spark, tables_dir), home, ports), "series")
    _export_series(series, out_dir or run_folder(spark, "smb-rdp-series"))
    return series


def _export_series(series: DataFrame, path: str) -> None:
    """One CSV file per (port, direction), sorted by hour."""
    (
        series.repartition(F.col("port"), F.col("direction"))
        .sortWithinPartitions("port", "direction", "hour")
        .write.partitionBy("port", "direction")
        .options(**writers.VERBATIM_CSV)
        .csv(path)
    )


def port_traffic_from_daily_files(
    spark: SparkSession,
    folder: str,
    first_day: dt.date | None = None,
    end_day: dt.date | None = None,
    ports: Sequence[str] = line_metrics.SMB_RDP_PORTS,
    home: str = line_metrics.HOME_PREFIX,
    out_dir: str | None = None,
) -> DataFrame:
    """Copy the lines to the given ports out of raw daily files and count the copies per hour.

    Reads ``<folder>/<yyyy.MM.dd>.binetflow`` for days in [first_day, end_day);
    days without a file are absent and a reversed range is an error.  The
    copies (``lines/``) are plain text without a trailing carriage return; the
    series (``series/``) are one sorted file per port and direction.
    """
    out = out_dir or run_folder(spark, "port-traffic")
    hits = line_metrics.lines_by_dst_port(raw_files.scan_daily_range(spark, folder, first_day, end_day), ports)
    writers.export_lines(hits, f"{out}/lines")
    copies = raw_files.scan_capture_text(spark, f"{out}/lines")
    series = stored_once(line_metrics.smb_rdp_hourly_series(copies, home, ports), "series")
    _export_series(series, f"{out}/series")
    return series


def approx_hourly_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_metrics.approx_hourly_distinct_sources(capture_lines(spark, tables_dir))


def approx_port_spread(spark: SparkSession, tables_dir: str, prefix: str = line_metrics.MONITORED_PREFIX) -> DataFrame:
    return line_metrics.approx_port_spread(capture_lines(spark, tables_dir), prefix)


def port_spread_monitored(spark: SparkSession, tables_dir: str, prefix: str = line_metrics.MONITORED_PREFIX) -> DataFrame:
    return line_metrics.port_spread(capture_lines(spark, tables_dir), prefix)


def distinct_contacts_monitored(
    spark: SparkSession, tables_dir: str, prefix: str = line_metrics.MONITORED_PREFIX
) -> DataFrame:
    return line_metrics.distinct_contacts(capture_lines(spark, tables_dir), prefix)


def contact_counts_per_source(
    spark: SparkSession, tables_dir: str, prefix: str = line_metrics.MONITORED_PREFIX
) -> DataFrame:
    return line_metrics.contact_counts_per_source(capture_lines(spark, tables_dir), prefix)


def extract_port_lines(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date | None = None,
    end_day: dt.date | None = None,
    ports: Sequence[str] = line_metrics.SMB_RDP_PORTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Raw lines whose destination port is listed, from files of days in [first_day, end_day).

    The day is the one in the file's name; a reversed range is an error and
    days with no file simply contribute nothing.  Without bounds, all files.
    The matching lines are written unchanged as plain text.
    """
    if first_day and end_day and first_day > end_day:
        raise ValueError(f"reversed day range: {first_day} > {end_day}")
    lines = capture_lines(spark, tables_dir)
    day = file_day(F.col("source_file"))
    if first_day:
        lines = lines.where(day >= F.lit(first_day))
    if end_day:
        lines = lines.where(day < F.lit(end_day))
    hits = stored_once(line_metrics.lines_by_dst_port(lines, ports), "port-hits")
    out = out_dir or run_folder(spark, "port-lines")
    writers.export_lines(hits, out)
    return hits


def raw_lines_for_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines (7+ fields) whose source or destination is a watchlisted address."""
    ips = parse_watchlist(tables.watchlist_lines(spark, tables_dir)).select("ip").distinct()
    df = with_fields(capture_lines(spark, tables_dir)).where(F.col("n_fields") >= 7)
    df = df.select(
        "source_file",
        "line_no",
        F.col("clean").alias("line"),
        field(F.col("parts"), 3).alias("SrcAddr"),
        field(F.col("parts"), 6).alias("DstAddr"),
    )
    return match_address_table(df, ips).select("source_file", "line_no", "line")


def missing_capture_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the hours between its first and last file hour that have no file.

    Each sensor's span is expanded to its hours (bounded by the span length,
    not by data volume), then anti-joined with the hours that have a file.
    """
    files = (
        capture_lines(spark, tables_dir)
        .select("source_file")
        .distinct()
        .select(sensor_of(F.col("source_file")).alias("sensor"), file_hour(F.col("source_file")).alias("hour"))
        .where(F.col("hour").isNotNull())
        .distinct()
    )
    spans = files.groupBy("sensor").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    every = spans.select(
        "sensor", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    ).withColumn("hour", F.col("hour").cast("timestamp_ntz"))
    return every.join(files, ["sensor", "hour"], "left_anti")


def file_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture file: its hour, first arrival, delay after the hour ended, deliveries,
    and whether a later file of the same sensor had already arrived before it.
    """
    arrivals = tables.file_arrivals(spark, tables_dir)
    per_file = arrivals.groupBy("source_file").agg(
        F.first("sensor").alias("sensor"),
        F.min("arrived_at").alias("first_arrival"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    fh = file_hour(F.col("source_file"))
    per_file = per_file.withColumn("file_hour", fh)
    hour_end = F.col("file_hour") + F.expr("INTERVAL 1 HOUR")
    micros = F.timestamp_diff("MICROSECOND", hour_end, F.col("first_arrival"))
    delay = F.floor(micros / F.lit(1_000_000)).cast("long")
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    from pyspark.sql import Window

    later = (
        Window.partitionBy("sensor")
        .orderBy(F.timestamp_diff("HOUR", epoch, F.col("file_hour")))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    earliest_later = F.min("first_arrival").over(later)
    return per_file.select(
        "source_file",
        "file_hour",
        "first_arrival",
        delay.alias("delay_seconds"),
        "n_deliveries",
        F.coalesce(earliest_later < F.col("first_arrival"), F.lit(False)).alias("out_of_order"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names): what
# each job above returns, stated independently of the Spark plan.
# ---------------------------------------------------------------------------

_FIELDS_SQL = ", ".join(f"parts[{i + 1}] AS {n}" for i, n in enumerate(HEADER.split(",")))

PARSED_FLOW_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT {_FIELDS_SQL}, source_file, line_no FROM lp WHERE n_fields = 18 AND clean <> '{HEADER}'
"""

QUARANTINED_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no, CAST(n_fields AS INTEGER) AS n_fields,
       CASE WHEN clean = '' THEN 'blank' WHEN n_fields < 18 THEN 'short' WHEN n_fields > 18 THEN 'long'
            ELSE 'bad_time' END AS reason
FROM lp
WHERE clean <> '{HEADER}' AND (n_fields <> 18 OR {_st('parts[1]')} IS NULL)
"""

BROKEN_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no, parts[1] AS first_field, CAST(n_fields AS INTEGER) AS n_fields
FROM lp WHERE n_fields < 7 AND clean <> '{HEADER}'
"""

LATE_LINES_SQL = f"""
WITH {LINES_CTE},
t AS (SELECT source_file, line_no, {_st('parts[1]')} AS start_time, {_fh()} AS file_hour
      FROM lp WHERE n_fields = 18 AND clean <> '{HEADER}')
SELECT source_file, line_no, start_time, file_hour, CAST(start_time AS DATE) AS flow_date
FROM t WHERE start_time < file_hour
"""

FILE_SUMMARY_SQL = f"""
WITH {LINES_CTE},
k AS (SELECT source_file,
             CASE WHEN clean = '{HEADER}' THEN 'header' WHEN n_fields = 18 THEN 'usable' ELSE 'rejected' END AS kind,
             {_st('parts[1]')} AS ts, {_fh()} AS fh
      FROM lp)
SELECT source_file, any_value(fh) AS file_hour, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'header') AS n_headers,
       count(*) FILTER (WHERE kind = 'usable') AS n_usable,
       count(*) FILTER (WHERE kind = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE kind = 'usable' AND ts IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE kind = 'usable' AND ts < fh) AS n_late
FROM k GROUP BY source_file
"""

HOURLY_FLOW_COUNTS_SQL = f"""
WITH {LINES_CTE},
h AS (SELECT date_trunc('hour', {_st('parts[1]')}) AS hour FROM lp WHERE n_fields = 18 AND clean <> '{HEADER}')
SELECT hour, count(*) AS n_flows FROM h WHERE hour IS NOT NULL GROUP BY hour
"""

SMB_RDP_HOURLY_SERIES_SQL = f"""
WITH {LINES_CTE},
k AS (SELECT parts[8] AS port, parts[4] AS src, parts[7] AS dst, date_trunc('hour', {_st('parts[1]')}) AS hour
      FROM lp WHERE n_fields >= 8 AND parts[8] IN ('445', '3389')),
d AS (SELECT port, 'from' AS direction, hour FROM k WHERE starts_with(src, '10.')
      UNION ALL SELECT port, 'to', hour FROM k WHERE starts_with(dst, '10.')
      UNION ALL SELECT port, 'both', hour FROM k WHERE starts_with(src, '10.') AND starts_with(dst, '10.'))
SELECT port, direction, hour, count(*) AS n_flows FROM d WHERE hour IS NOT NULL GROUP BY ALL
"""

_MONITORED_SQL = f"""
WITH {LINES_CTE},
m AS (SELECT parts[4] AS src_addr, parts[7] AS dst_addr, parts[8] AS dst_port
      FROM lp WHERE n_fields > 7 AND starts_with(parts[7], '10.32.'))
"""

PORT_SPREAD_SQL = _MONITORED_SQL + """
SELECT src_addr, dst_addr, count(DISTINCT dst_port) AS n_ports FROM m GROUP BY ALL
"""

DISTINCT_CONTACTS_SQL = _MONITORED_SQL + """
SELECT DISTINCT src_addr, dst_addr, dst_port FROM m
"""

CONTACT_COUNTS_SQL = _MONITORED_SQL + """
, c AS (SELECT src_addr, count(*) AS n FROM m GROUP BY src_addr, dst_addr, dst_port)
SELECT src_addr, list_sort(list(n)) AS contact_counts FROM c GROUP BY src_addr
"""

PORT_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no, clean AS line FROM lp WHERE n_fields >= 8 AND parts[8] IN ('445', '3389')
"""

WATCHLISTED_RAW_LINES_SQL = f"""
WITH {LINES_CTE}, {WATCH_CTE}
SELECT source_file, line_no, clean AS line FROM lp
WHERE n_fields >= 7 AND (parts[4] IN (SELECT ip FROM watch) OR parts[7] IN (SELECT ip FROM watch))
"""

MISSING_HOURS_SQL = f"""
WITH f AS (SELECT DISTINCT split_part(source_file, '/', 1) AS sensor, {_fh()} AS hour FROM flow_lines),
s AS (SELECT sensor, min(hour) AS lo, max(hour) AS hi FROM f WHERE hour IS NOT NULL GROUP BY sensor),
e AS (SELECT sensor, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM s)
SELECT sensor, hour FROM e WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.sensor = e.sensor AND f.hour = e.hour)
"""

ARRIVAL_DELAYS_SQL = f"""
WITH p AS (SELECT source_file, any_value(sensor) AS sensor, min(arrived_at) AS first_arrival,
                  count(*) AS n_deliveries, {_fh()} AS file_hour
           FROM file_arrivals GROUP BY source_file)
SELECT a.source_file, a.file_hour, a.first_arrival,
       CAST(floor(date_diff('microsecond', a.file_hour + INTERVAL 1 HOUR, a.first_arrival) / 1000000) AS BIGINT)
         AS delay_seconds,
       a.n_deliveries,
       EXISTS (SELECT 1 FROM p b WHERE b.sensor = a.sensor AND b.file_hour > a.file_hour
                                   AND b.first_arrival < a.first_arrival) AS out_of_order
FROM p a
"""

DECODED_PAYLOADS_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no, {decoded('parts[17]')} AS srcUdata, {decoded('parts[18]')} AS dstUdata
FROM lp WHERE n_fields = 18 AND clean <> '{HEADER}'
"""
