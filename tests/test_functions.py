"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from flowsift.functions.payload import decode_payload
from flowsift.functions.states import is_established, is_failed, is_literal_failed
from flowsift.functions.times import parse_start_time
from flowsift.functions.tokens import normalize_args
from flowsift.operators import records
from flowsift.operators.filters import parse_day_bound
from flowsift.operators.watchlist import retention_start
from flowsift.sources.tables import capture_lines


def decode_by_hand(value):
    """The payload rule, written out in Python."""
    if value is None:
        return None
    if "=" in value:
        cut = value.index("=") + 1
        prefix, body = value[:cut], value[cut:]
    else:
        prefix, body = "", value
    clean = re.sub(r"[^A-Za-z0-9+/=]", "", body)
    if len(clean) % 4:
        return value
    try:
        raw = base64.b64decode(clean, validate=True)
    except (binascii.Error, ValueError):
        return value
    text = "".join(chr(b) if (0x20 <= b <= 0x7E or b in (9, 11, 12)) else "." for b in raw)
    return prefix + text


PAYLOAD_VECTORS = [
    ("s[16]=R0VUIC8gSFRUUC8xLjENCg==", "s[16]=GET / HTTP/1.1.."),
    ("s[5]=AP9TTUI=", "s[5]=..SMB"),
    ("s[6]=YSwiYiIg", 's[6]=a,"b" '),
    ("s[3]=YQli", "s[3]=a\tb"),
    ("d[2]=T0s=", "d[2]=OK"),
    ("s[2]=R0U", "s[2]=R0U"),
    ("s[3]=R0!VU", "s[3]=GET"),
    ("R0VU", "GET"),
    ("R0U=", "R0U="),
    ("", ""),
    (None, None),
]


def test_payload_vectors(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PAYLOAD_VECTORS)], "i int, v string")
    got = {r["i"]: r["d"] for r in df.select("i", decode_payload(F.col("v")).alias("d")).collect()}
    for i, (v, want) in enumerate(PAYLOAD_VECTORS):
        assert got[i] == want, v
        assert decode_by_hand(v) == want, v


def test_payloads_are_decoded_without_a_pattern(spark):
    """Only a sample with stray characters, which few have, is searched for a pattern."""
    rng = random.Random(7)
    # Made-up samples: bytes of any kind, some with characters that base64 does not have.
    made = [base64.b64encode(rng.randbytes(rng.randrange(40))).decode() for _ in range(300)]
    made = [f"s[9]={x[:k]}{stray}{x[k:]}" for x in made for k, stray in ((0, ""), (len(x) // 2, rng.choice("-_ \n\0é=A")))]
    df = spark.createDataFrame([(x,) for x in made], "v string").select("v", decode_payload(F.col("v")).alias("d"))
    assert all(r["d"] == decode_by_hand(r["v"]) for r in df.collect())
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" in plan and "regexp_replace(decode" not in plan


def test_payloads_of_capture_lines_match_rule(spark, tables_dir):
    flows = records.parse_flows(capture_lines(spark, tables_dir))
    rows = flows.select(
        "srcUdata", "dstUdata",
        decode_payload(F.col("srcUdata")).alias("s"), decode_payload(F.col("dstUdata")).alias("d"),
    ).collect()
    assert rows
    for r in rows:
        assert r["s"] == decode_by_hand(r["srcUdata"])
        assert r["d"] == decode_by_hand(r["dstUdata"])


def parse_by_hand(text):
    if text is None or not re.fullmatch(r"\d{4}/\d{2}/\d{2} \d{2}:[0-5]\d:[0-5]\d(\.\d{1,6})?", text):
        return None
    try:
        base = dt.datetime.strptime(text[:19], "%Y/%m/%d %H:%M:%S")
    except ValueError:
        return None
    frac = text[20:] if len(text) > 19 else ""
    return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)


TIMES = [
    "2026/02/20 00:00:28.210365", "2026/02/20 00:00:28", "2026/02/29 01:00:00.1", "2026/02/30 00:00:00",
    "2026/04/31 12:00:00", "0000/00/00 00:00:00", "2026/2/20 00:00:28", "2026/02/20 24:00:00",
    "2026/02/20 00:00:28.1234567", "2026/02/20 00:00:28.", "2018/02/30 01:02:03", "2024/02/29 23:59:59.5", "", None,
]


def test_start_time_parsing(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TIMES)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_start_time(F.col("t")).alias("p")).collect()}
    for i, t in enumerate(TIMES):
        assert got[i] == parse_by_hand(t), t


def test_state_classes(spark):
    states = ["S_", "S_R", "SR", "SA", "SAR", "S_RA", "S_SA", "S", "CON", "REQ", "", None]
    df = spark.createDataFrame([(s,) for s in states], "s string")
    rows = df.select(
        "s",
        F.coalesce(is_failed(F.col("s")), F.lit(False)).alias("f"),
        F.coalesce(is_literal_failed(F.col("s")), F.lit(False)).alias("lf"),
        F.coalesce(is_established(F.col("s")), F.lit(False)).alias("e"),
    ).collect()
    got = {r["s"]: (r["f"], r["lf"], r["e"]) for r in rows}
    for s in ["S_", "S_R"]:
        assert got[s] == (True, True, False)
    for s in ["SR", "SA", "SAR"]:
        assert got[s] == (True, False, False)
    for s in ["S_RA", "S_SA", "S", "CON", "REQ"]:
        assert got[s] == (False, False, True)
    for s in ["", None]:
        assert got[s][0] is False and got[s][2] is False


def test_port_lists_split_the_same_way():
    assert normalize_args(["445,3389"]) == normalize_args(["445", "3389"]) == ["445", "3389"]
    assert normalize_args(" 445,,3389 ") == ["445", "3389"]
    assert normalize_args(None) == [] and normalize_args([]) == []


def test_retention_bounds():
    assert retention_start(dt.date(2024, 1, 15)) == dt.date(2023, 11, 15)
    assert retention_start(dt.date(2024, 4, 30)) == dt.date(2024, 2, 29)


@pytest.mark.parametrize("bad", ["2026/02/30", "2026-02-01", "26/02/01", "yesterday"])
def test_day_bounds_reject_invalid_text(bad):
    with pytest.raises(ValueError):
        parse_day_bound(bad)


def test_day_bounds_accept_dates():
    assert parse_day_bound("2018/04/10") == dt.date(2018, 4, 10)
    assert parse_day_bound(None) is None
