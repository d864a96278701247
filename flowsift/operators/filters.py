"""Row filters over flow records (archive rows or parsed lines).

Every predicate compares bare columns with literals, so Catalyst pushes it to
the Parquet scan (``PushedFilters``) and, on ``flow_date``, prunes whole day
partitions.  Ports and addresses are compared as exact text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import states
from flowsift.functions.tokens import normalize_args

# Earliest day a search may ask for when no start is given.
OPEN_START_DAY = dt.date(1946, 2, 15)


def parse_day_bound(value) -> dt.date | None:
    """A search bound: a date, or text ``yyyy/MM/dd``; None for an open bound.

    Raises ValueError for text that is not a valid ``yyyy/MM/dd`` date.
    """
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    try:
        parsed = dt.datetime.strptime(text, "%Y/%m/%d").date()
    except ValueError as exc:
        raise ValueError(f"not a valid yyyy/MM/dd date: {value!r}") from exc
    if len(text.split("/")[0]) != 4:
        raise ValueError(f"not a valid yyyy/MM/dd date: {value!r}")
    return parsed


def date_range(start=None, end=None, column: str = "flow_date") -> Column:
    """``flow_date`` within [start, end], both included; open bounds allowed.

    Rows with a NULL day never match, even with both bounds open.
    """
    lo, hi = parse_day_bound(start), parse_day_bound(end)
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"reversed date range: {lo} > {hi}")
    c = F.col(column)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def any_port(ports: Iterable[str] | str | None) -> Column:
    """Source or destination port is listed; no ports means no condition."""
    p = normalize_args(ports)
    if not p:
        return F.lit(True)
    return F.col("Sport").isin(*p) | F.col("Dport").isin(*p)


def dst_port_in(ports: Iterable[str] | str) -> Column:
    return F.col("Dport").isin(*normalize_args(ports))


def any_address(ips: Iterable[str] | str | None) -> Column:
    """Source or destination equals a listed address; no addresses means no condition."""
    a = normalize_args(ips)
    if not a:
        return F.lit(True)
    return F.col("SrcAddr").isin(*a) | F.col("DstAddr").isin(*a)


def direction(home: str, which: str) -> Column:
    """``from``: source is home; ``to``: destination is home; ``both``: both are."""
    s, d = F.col("SrcAddr").startswith(home), F.col("DstAddr").startswith(home)
    return {"from": s, "to": d, "both": s & d}[which]


def outcome_is(which: str, literal: bool = False) -> Column:
    state = F.col("State")
    if which == "failed":
        return states.is_literal_failed(state) if literal else states.is_failed(state)
    if which == "established":
        failed = states.is_literal_failed(state) if literal else states.is_failed(state)
        return states.has_state(state) & ~failed
    raise ValueError(which)


def src_packets_equal(n: int) -> Column:
    return F.col("SrcPkts").try_cast("long") == F.lit(n)


def total_bytes_over(n: int) -> Column:
    return F.col("TotBytes").try_cast("long") > F.lit(n)


def query_flows_sql(flows: DataFrame, sql: str, args: dict | None = None, view: str = "flows") -> DataFrame:
    """Run a SQL statement over flows registered as a temporary view.

    Values belong in ``args`` (named parameters such as ``:port``), never in
    the statement text, so the same plan serves every value.
    """
    flows.createOrReplaceTempView(view)
    return flows.sparkSession.sql(sql, args=args or {})
