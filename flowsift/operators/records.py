"""Raw capture lines to flow records, and the lines that cannot become one.

All operators here are narrow (no shuffle): they split each line once and
decide from its field count and header test what it is.  ``kind`` is one of
``header``, ``usable``, ``blank``, ``short`` or ``long``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.lines import field, is_header, with_fields
from flowsift.functions.payload import decode_payload
from flowsift.functions.times import file_hour, parse_start_time
from flowsift.schema import FLOW_FIELDS, PAYLOAD_FIELDS


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``clean``, ``parts``, ``n_fields`` and ``kind`` to capture lines."""
    df = with_fields(lines)
    kind = (
        F.when(is_header(F.col("clean")), F.lit("header"))
        .when(F.col("n_fields") == 18, F.lit("usable"))
        .when(F.col("clean") == "", F.lit("blank"))
        .when(F.col("n_fields") < 18, F.lit("short"))
        .otherwise(F.lit("long"))
    )
    return df.withColumn("kind", kind)


def usable_lines(lines: DataFrame) -> DataFrame:
    """Lines that can be ingested (exactly 18 fields, not the header), with their parts."""
    return with_fields(lines).where((F.col("n_fields") == 18) & ~is_header(F.col("clean")))


def named_fields(parts_col: str = "parts") -> list:
    return [field(F.col(parts_col), i).alias(name) for i, name in enumerate(FLOW_FIELDS)]


def parse_flows(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Usable lines as flow records: the 18 fields exactly as split, plus ``keep``."""
    return usable_lines(lines).select(*named_fields(), *[F.col(c) for c in keep])


def decode_payloads(flows: DataFrame) -> DataFrame:
    """Replace both payload columns by their printable form, leaving column order alone."""
    return flows.withColumns({c: decode_payload(F.col(c)) for c in PAYLOAD_FIELDS})


def with_flow_date(flows: DataFrame) -> DataFrame:
    """Add ``flow_date``: the calendar day of StartTime, NULL when it is not a valid time."""
    return flows.withColumn("flow_date", F.to_date(parse_start_time(F.col("StartTime"))))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be archived as-is, with the reason.

    ``blank``, ``short`` and ``long`` lines are rejected; usable lines whose
    start time is not a valid time are listed with reason ``bad_time`` (they
    are still archived, with a NULL day).
    """
    df = classify_lines(lines)
    bad_time = (F.col("kind") == "usable") & parse_start_time(field(F.col("parts"), 0)).isNull()
    reason = F.when(bad_time, F.lit("bad_time")).otherwise(F.col("kind"))
    return df.where(F.col("kind").isin("blank", "short", "long") | bad_time).select(
        "source_file", "line_no", F.col("n_fields").cast("int").alias("n_fields"), reason.alias("reason")
    )


def broken_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Truncated lines: fewer than 7 fields, or with ``strict`` any count but 18.

    Header lines are never reported.  ``first_field`` is the text before the
    first comma (the whole line when there is none).
    """
    df = with_fields(lines)
    damaged = (F.col("n_fields") != 18) if strict else (F.col("n_fields") < 7)
    return df.where(damaged & ~is_header(F.col("clean"))).select(
        "source_file",
        "line_no",
        field(F.col("parts"), 0).alias("first_field"),
        F.col("n_fields").cast("int").alias("n_fields"),
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Usable lines whose valid start time lies before the hour of their file."""
    df = usable_lines(lines).select(
        "source_file",
        "line_no",
        parse_start_time(field(F.col("parts"), 0)).alias("start_time"),
        file_hour(F.col("source_file")).alias("file_hour"),
    )
    return df.where(F.col("start_time") < F.col("file_hour")).withColumn("flow_date", F.to_date("start_time"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per capture file: lines read, headers, usable, rejected, bad times and late rows.

    One partial aggregation per file; ``n_lines = n_headers + n_usable + n_rejected``.
    """
    df = classify_lines(lines)
    start = parse_start_time(field(F.col("parts"), 0))
    fh = file_hour(F.col("source_file"))
    usable = F.col("kind") == "usable"
    return (
        df.select("source_file", "kind", start.alias("start_time"), fh.alias("file_hour"))
        .groupBy("source_file")
        .agg(
            F.first("file_hour").alias("file_hour"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("kind") == "header").alias("n_headers"),
            F.count_if(usable).alias("n_usable"),
            F.count_if(F.col("kind").isin("blank", "short", "long")).alias("n_rejected"),
            F.count_if(usable & F.col("start_time").isNull()).alias("n_bad_time"),
            F.count_if(usable & (F.col("start_time") < F.col("file_hour"))).alias("n_late"),
        )
    )


def with_start_time(flows: DataFrame, precision: str = "us") -> DataFrame:
    """Add ``start_time``: StartTime parsed with microseconds (``us``) or whole seconds (``s``)."""
    from flowsift.functions.times import parse_start_second

    parse = parse_start_time if precision == "us" else parse_start_second
    return flows.withColumn("start_time", parse(F.col("StartTime")))


def with_calendar_parts(flows: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and ``hour`` of StartTime (NULL when it is invalid)."""
    from flowsift.functions.times import start_part

    valid = parse_start_time(F.col("StartTime")).isNotNull()
    return flows.withColumns(
        {k: F.when(valid, start_part(F.col("StartTime"), k)) for k in ("year", "month", "day", "hour")}
    )


def filter_field_count(lines: DataFrame, least: int, most: int | None = None) -> DataFrame:
    """Lines whose comma field count lies in [least, most] (``most`` open when None)."""
    df = with_fields(lines)
    cond = F.col("n_fields") >= least
    if most is not None:
        cond = cond & (F.col("n_fields") <= most)
    return df.where(cond)
