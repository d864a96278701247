"""Encryption laws: the stored form hides the text, differs per value, and only the right key opens it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsift.functions.payload import decrypt_payload, encrypt_payload

# Made-up keys for the test (32 ASCII characters each).
KEY = "00112233445566778899aabbccddeeff"
WRONG_KEY = "ffeeddccbbaa99887766554433221100"


def test_round_trip_and_laws(spark):
    clear = [("s[5]=..SMB",), ("s[5]=..SMB",), ("",), (None,), ("x" * 5000,), ('a,"b" \t',)]
    df = spark.createDataFrame(clear, "p string")
    sealed = df.select("p", encrypt_payload(F.col("p"), F.lit(KEY)).alias("c")).cache()
    rows = sealed.select("p", "c", decrypt_payload(F.col("c"), F.lit(KEY)).alias("back")).collect()
    for r in rows:
        assert r["back"] == r["p"]
        if r["p"] is None:
            assert r["c"] is None
        else:
            assert r["c"] != r["p"]
            assert "\n" not in r["c"] and "\r" not in r["c"]
    same = [r["c"] for r in rows if r["p"] == "s[5]=..SMB"]
    assert len(same) == 2 and same[0] != same[1]
    with pytest.raises(Exception):
        sealed.select(decrypt_payload(F.col("c"), F.lit(WRONG_KEY))).where(F.col("c").isNotNull()).collect()


def test_huge_payload_survives_export_and_read(spark, tmp_path):
    from flowsift.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
    from flowsift.sinks.writers import export_csv
    from flowsift.sources.stored import scan_export

    big = "s[9]=" + ("a,\"b\" \t" * 157_143)[:1_100_000]
    row = ["2018/04/10 00:00:00.000000"] + ["x"] * 15 + [big, ""] + [None]
    df = spark.createDataFrame([tuple(row)], ARCHIVE_SCHEMA)
    out = str(tmp_path / "export")
    export_csv(df, out)
    back = scan_export(spark, out, ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS).collect()
    assert len(back) == 1
    assert back[0]["srcUdata"] == big and back[0]["dstUdata"] == "" and back[0]["flow_date"] is None


def test_sealing_scans_no_text_for_a_pattern(spark):
    """A pattern search over every stored value costs more than the line breaks are worth."""
    sealed = spark.range(1).select(encrypt_payload(F.col("id").cast("string"), F.lit(KEY)))
    assert "regexp" not in sealed._jdf.queryExecution().optimizedPlan().toString()
