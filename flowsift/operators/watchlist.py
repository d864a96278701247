"""The watchlist: stored suspicious addresses, each with the day it was added.

The stored text is hand-edited, so parsing is defensive: lines are stripped of
spaces, tabs and CRs; the address is the text before the first comma and must
be a dotted IPv4 quad (headers, comments, host names and ``;``-joined lines
fall out); the date may be written ``M/d/yyyy``, ``yyyy-MM-dd`` or as a full
timestamp, and anything unreadable becomes NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.states import is_established
from flowsift.functions.times import parse_start_time
from flowsift.functions.tokens import is_ipv4, split_tokens, strip_ws

US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _entry_date(text):
    return (
        F.when(text.rlike(US_DATE), F.try_to_date(text, "M/d/yyyy"))
        .when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
        .when(
            text.rlike(ISO_TIMESTAMP),
            F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))),
        )
    )


def parse_watchlist(lines: DataFrame) -> DataFrame:
    """Watchlist text (line_no, line) to entries (line_no, ip, added_on)."""
    stripped = strip_ws(F.col("line"))
    df = lines.select("line_no", stripped.alias("_s")).where(F.col("_s") != "")
    comma = F.instr(F.col("_s"), ",")
    ip = strip_ws(F.when(comma > 0, F.substring_index(F.col("_s"), ",", 1)).otherwise(F.col("_s")))
    rest = F.when(comma > 0, strip_ws(F.col("_s").substr(comma + 1, F.length(F.col("_s")))))
    return (
        df.select("line_no", ip.alias("ip"), rest.alias("_rest"))
        .where(is_ipv4(F.col("ip")))
        .select("line_no", "ip", _entry_date(F.col("_rest")).alias("added_on"))
    )


def watchlist_addresses(entries: DataFrame) -> DataFrame:
    """Distinct addresses of the entries (dates play no part)."""
    return entries.select("ip").distinct()


def retention_start(as_of: dt.date, months: int = 2) -> dt.date:
    """``as_of`` minus calendar months, clamping a missing day to month end."""
    y, m = as_of.year, as_of.month - months
    while m <= 0:
        m += 12
        y -= 1
    import calendar

    return dt.date(y, m, min(as_of.day, calendar.monthrange(y, m)[1]))


def expire_watchlist(entries: DataFrame, as_of: dt.date, months: int = 2) -> DataFrame:
    """Keep entries added within ``months`` calendar months up to ``as_of`` (or undated)."""
    d = F.col("added_on")
    lo = F.add_months(F.lit(as_of), -months)
    return entries.where(d.isNull() | d.between(lo, F.lit(as_of)))


def request_entries(requests: DataFrame) -> DataFrame:
    """New entries from requests flagged for the watchlist: one per distinct token.

    ``added_on`` is the submission day; ``request_id`` records the origin.
    """
    flagged = requests.where(F.col("add_to_watchlist") & F.col("ip_args").isNotNull())
    return flagged.select(
        "request_id",
        F.to_date("submitted_at").alias("added_on"),
        F.explode(F.array_distinct(split_tokens(F.col("ip_args")))).alias("ip"),
        "submitted_at",
    )


def append_entries(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """The watchlist after appending request addresses; nothing is removed or merged."""
    existing = entries.select(
        "ip", "added_on", F.col("line_no").cast("long"), F.lit(None).cast("long").alias("request_id")
    )
    new = request_entries(requests).select(
        "ip", "added_on", F.lit(None).cast("long").alias("line_no"), F.col("request_id").cast("long")
    )
    return existing.unionByName(new)


def connected_peers(flows: DataFrame) -> DataFrame:
    """(ip, peer, first_contact) of every two addresses that share an established connection, seen from both ends."""
    both = F.array(F.struct(F.col("SrcAddr").alias("ip"), F.col("DstAddr").alias("peer")), F.struct(F.col("DstAddr").alias("ip"), F.col("SrcAddr").alias("peer")))
    connections = flows.where(is_established(F.col("State")) & (F.col("SrcAddr") != F.col("DstAddr")))
    ends = connections.select(parse_start_time(F.col("StartTime")).alias("start"), F.explode(both).alias("ends"))
    return ends.groupBy("ends.ip", "ends.peer").agg(F.min("start").alias("first_contact"))


def watchlist_candidates(flows: DataFrame, listed: DataFrame) -> DataFrame:
    """Addresses outside ``listed`` (ip) that share an established connection with a listed one.

    ``n_listed_peers`` and ``n_peers`` count the distinct addresses each is
    connected with; ``first_contact`` is its earliest start with a listed one.
    """
    ips = listed.where("ip is not null").select("ip").distinct()
    known = ips.select(F.col("ip").alias("peer"), F.lit(True).alias("is_listed"))
    # Listed addresses leave after their pairs are merged, but before the second shuffle.
    peers = connected_peers(flows).join(ips, "ip", "left_anti").join(known, "peer", "left")
    return (
        peers.groupBy("ip")
        .agg(
            F.count_if("is_listed").alias("n_listed_peers"),
            F.count(F.lit(1)).alias("n_peers"),
            F.min(F.when(F.col("is_listed"), F.col("first_contact"))).alias("first_contact"),
        )
        .where("n_listed_peers > 0")
    )


def normalize_indicators(df: DataFrame, column: str) -> DataFrame:
    """One row per distinct address token of ``column`` (comma/space separated, stripped)."""
    return (
        df.select(F.explode(split_tokens(F.col(column))).alias("ip"))
        .distinct()
    )
