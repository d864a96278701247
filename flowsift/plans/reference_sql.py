"""Shared pieces of the DuckDB reference SQL that states what the jobs return.

Each job module keeps the reference SQL of its jobs as top-level constants;
these fragments hold the rules several of them share (line splitting, time
parsing, state classes, watchlist parsing), written once in plain SQL over the
deployment's tables registered as views under their own names.
"""

from __future__ import annotations

# Capture lines split into fields: clean (one trailing CR removed), parts, n_fields.
LINES_CTE = r"""
l0 AS (
  SELECT source_file, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM flow_lines),
lp AS (
  SELECT *, string_split(clean, ',') AS parts, len(string_split(clean, ',')) AS n_fields FROM l0)
"""

HEADER = "StartTime,Dur,Proto,SrcAddr,Sport,Dir,DstAddr,Dport,State,sTos,dTos,TotPkts,TotBytes,SrcBytes,SrcPkts,Label,srcUdata,dstUdata"

FLOW_FIELDS = HEADER.split(",")


def start_time(expr: str) -> str:
    """A start-time text parsed to a timestamp with microseconds; NULL if invalid."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:[0-5]\\d:[0-5]\\d(\\.\\d{{1,6}})?') "
        f"THEN try_strptime(substr({expr}, 1, 19), '%Y/%m/%d %H:%M:%S') "
        f"+ to_microseconds(CAST(rpad(coalesce(nullif(substr({expr}, 21), ''), '0'), 6, '0') AS BIGINT)) END)"
    )


def file_hour(expr: str = "source_file") -> str:
    return (
        f"try_strptime(regexp_extract({expr}, '(\\d{{4}}\\.\\d{{2}}\\.\\d{{2}}\\.\\d{{2}})\\.binetflow$', 1), "
        f"'%Y.%m.%d.%H')"
    )


def failed(state: str = "State") -> str:
    return f"({state} LIKE 'S_' OR {state} LIKE 'S_R')"


def established(state: str = "State") -> str:
    return f"({state} IS NOT NULL AND {state} <> '' AND NOT {failed(state)})"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"


IPV4 = r"((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Parsed watchlist entries (line_no, ip, added_on).
WATCH_CTE = f"""
w0 AS (SELECT line_no, {strip('line')} AS s FROM watchlist_lines),
w1 AS (SELECT line_no, s, strpos(s, ',') AS c FROM w0 WHERE s <> ''),
w2 AS (
  SELECT line_no,
         {strip("CASE WHEN c > 0 THEN substr(s, 1, c - 1) ELSE s END")} AS ip,
         CASE WHEN c > 0 THEN {strip('substr(s, c + 1)')} END AS rest
  FROM w1),
watch AS (
  SELECT line_no, ip,
    CASE WHEN regexp_full_match(rest, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime(rest, '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(rest, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(rest, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(rest, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
              THEN CAST(try_strptime(substr(rest, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) END AS added_on
  FROM w2 WHERE regexp_full_match(ip, '{IPV4}'))
"""

ARCHIVE_COLS = ", ".join(FLOW_FIELDS + ["flow_date"])


def qualified(alias: str) -> str:
    return ", ".join(f"{alias}.{c}" for c in FLOW_FIELDS + ["flow_date"])


def decoded(v: str) -> str:
    """The printable form of a ``prefix=base64`` payload, in SQL."""
    eq = f"strpos({v}, '=')"
    prefix = f"(CASE WHEN {eq} > 0 THEN substr({v}, 1, {eq}) ELSE '' END)"
    body = f"(CASE WHEN {eq} > 0 THEN substr({v}, {eq} + 1) ELSE {v} END)"
    clean = f"regexp_replace({body}, '[^A-Za-z0-9+/=]', '', 'g')"
    valid = (
        f"(length({clean}) % 4 = 0 AND regexp_full_match({clean}, "
        f"'([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?'))"
    )
    hx = f"hex(from_base64({clean}))"
    byte = f"CAST(('0x' || substr({hx}, i + 1, 2)) AS INTEGER)"
    text = (
        f"array_to_string(list_transform(range(0, length({hx}), 2), lambda i: "
        f"CASE WHEN {byte} BETWEEN 32 AND 126 OR {byte} IN (9, 11, 12) THEN chr({byte}) ELSE '.' END), '')"
    )
    return f"(CASE WHEN {v} IS NULL THEN NULL WHEN {valid} THEN {prefix} || {text} ELSE {v} END)"


def usable_rows(extra: str = "") -> str:
    """Usable capture lines as archive fields with decoded payloads (a SELECT over ``lp``)."""
    cols = [f"parts[{i + 1}] AS {n}" for i, n in enumerate(FLOW_FIELDS[:16])]
    cols += [f"{decoded('parts[17]')} AS srcUdata", f"{decoded('parts[18]')} AS dstUdata"]
    return f"SELECT {', '.join(cols)}{extra} FROM lp WHERE n_fields = 18 AND clean <> '{HEADER}'"
