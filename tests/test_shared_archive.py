"""Jobs that meet each other: several writers of one archive, one watchlist, one key, on small tables built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowsift.plans import learning
from flowsift.plans.archive import decrypt_payloads
from flowsift.plans.migrate import migrate_legacy_archive
from flowsift.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, HEADER_LINE
from flowsift.sinks import writers
from tests.conftest import data_dir

# Made-up key and flows for the tests (reserved address ranges).
KEY = "00112233445566778899aabbccddeeff"


def flow(start: str, src: str = "10.32.7.13", dst: str = "198.18.0.1") -> str:
    return f"{start},0.1,tcp,{src},5000,   ->,{dst},445,FSPA_FSPA,0,0,9,900,300,4,flow=normal-x,s[2]=T0s=,"


CAPTURES = {
    "s/2026.02.20.10.binetflow": [HEADER_LINE, flow("2026/02/20 10:00:01"), flow("2026/02/20 10:00:01"), "cut"],
    "s/2026.02.20.11.binetflow": [HEADER_LINE, flow("2026/02/19 23:59:59")],
    "s/2026.02.20.12.binetflow": [HEADER_LINE],
}


def make_tables(spark, requests=(), listed=("198.18.9.9",)) -> str:
    folder = tempfile.mkdtemp(prefix="tables-")
    lines = [(name, i + 1, line) for name, text in CAPTURES.items() for i, line in enumerate(text)]
    spark.createDataFrame(lines, "source_file string, line_no long, line string").write.parquet(f"{folder}/flow_lines.parquet")
    spark.createDataFrame(list(enumerate(listed, 1)), "line_no long, line string").write.parquet(f"{folder}/watchlist_lines.parquet")
    schema = spark.read.parquet(os.path.join(data_dir("sf0.001"), "search_requests.parquet")).schema
    rows = [tuple(r.get(name) for name in schema.names) for r in requests]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/search_requests.parquet")
    return folder


def test_an_hour_without_traffic_is_an_anomaly(spark):
    tables_dir = make_tables(spark)
    # A steady archive: 100 SMB flows leave the home network in every hour of two days.
    hour = F.timestamp_add("HOUR", (F.col("id") % 48).cast("int"), F.lit(dt.datetime(2026, 2, 1)).cast("timestamp_ntz"))
    values = {"StartTime": F.date_format(hour, "yyyy/MM/dd HH:mm:ss"), "SrcAddr": F.lit("10.1.1.1"), "DstAddr": F.lit("198.18.0.1"), "Dport": F.lit("445"), "flow_date": F.to_date(hour)}
    steady = spark.range(4800).select(*[values.get(f.name, F.lit("")).cast(f.dataType).alias(f.name) for f in ARCHIVE_SCHEMA.fields])
    steady.select(*ARCHIVE_COLUMNS).write.parquet(f"{tables_dir}/flow_archive.parquet")
    found = {(r["port"], r["direction"], r["hour"].hour): r for r in learning.hourly_volume_anomalies(spark, tables_dir).collect()}
    silent = found["445", "from", 12]
    assert silent["n_flows"] == 0 and silent["is_anomaly"] and silent["z_score"] < -3


def test_hosts_that_only_receive_are_scored(spark, tables_dir, duck):
    fields = duck.execute(f"SELECT string_split(line, ',') FROM flow_lines WHERE line <> '{HEADER_LINE}'").fetchall()
    ends = {ip for (f,) in fields if len(f) == 18 for ip in (f[3], f[6]) if ip.startswith("10.")}
    scored = [r["ip"] for r in learning.infected_host_detection(spark, tables_dir).collect()]
    assert len(scored) == len(set(scored)) and set(scored) == ends
