"""Run ledger, periodic contacts, request exports, key change, mixed layouts and raw capture folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flowsift.operators import periodicity
from flowsift.plans import archive, capture, keys
from flowsift.plans.archive import encrypt_payloads
from flowsift.schema import ARCHIVE_COLUMNS, HEADER_LINE
from flowsift.sinks import writers
from flowsift.sources import stored
from flowsift.sources.tables import capture_lines, flow_archive
from tests.conftest import assert_same_rows, rows_of_spark

# Made-up keys for the tests.
OLD_KEY, NEW_KEY = "0f1e2d3c4b5a69788796a5b4c3d2e1f0", "f0e1d2c3b4a5968778695a4b3c2d1e0f"
# Made-up capture line (reserved address ranges).
ROW = "2026/02/20 05:00:01.25,0.1,tcp,198.18.3.4,50001,   ->,10.32.0.1,445,S_,0,,1,62,62,1,,s[4]=U01Ccg==,"


def test_periodic_contacts(spark, duck, tables_dir):
    assert_same_rows(archive.periodic_contact_profile(spark, tables_dir), duck, archive.PERIODIC_CONTACTS_SQL)


def test_strict_period_over_midnight_gives_equal_quartiles(spark):
    start = dt.datetime(2026, 2, 20, 22)
    times = [(start + dt.timedelta(minutes=10 * i)).strftime("%Y/%m/%d %H:%M:%S") for i in range(40)]
    rows = [(t, "10.1.1.1", "198.18.0.9", "tcp", None) for t in times * 2] + [("2026/02/30 00:00:00", "10.1.1.1", "198.18.0.9", "tcp", "")]
    flows = spark.createDataFrame(rows, "StartTime string, SrcAddr string, DstAddr string, Proto string, Dport string")
    got = periodicity.gap_quartiles(periodicity.contact_gaps(periodicity.contact_times(flows, "10."))).collect()
    assert [tuple(r) for r in got] == [("10.1.1.1", "198.18.0.9", "tcp", "", 39, *[600_000_000] * 3)]


def _encrypted_archive(spark, tables_dir, root):
    flows = flow_archive(spark, tables_dir).select(*ARCHIVE_COLUMNS).where("flow_date IS NULL OR flow_date > '2026-02-18'")
    writers.write_archive(encrypt_payloads(flows, OLD_KEY), root, "first")
    return rows_of_spark(flows)


def test_key_change(spark, tables_dir, tmp_path):
    root = str(tmp_path / "archive")
    want = _encrypted_archive(spark, tables_dir, root)
    before = {v for r in stored.scan_archive(spark, root).select("srcUdata", "dstUdata").collect() for v in r if v is not None}
    with pytest.raises(Exception):
        keys.rotate_archive_key(spark, root, "0" * 32, NEW_KEY)
    assert rows_of_spark(archive.decrypt_payloads(stored.scan_archive(spark, root), OLD_KEY)) == want
    assert rows_of_spark(keys.rotate_archive_key(spark, root, OLD_KEY, NEW_KEY)) == want
    after = {v for r in stored.scan_archive(spark, root).select("srcUdata", "dstUdata").collect() for v in r if v is not None}
    assert before and after and not before & after
    assert not os.path.exists(f"{root}/{keys.KEY_CHANGE}")
    with pytest.raises(Exception):
        archive.decrypt_payloads(stored.scan_archive(spark, root), OLD_KEY).collect()


def test_key_change_goes_on_after_a_stop(spark, tables_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "archive")
    want = _encrypted_archive(spark, tables_dir, root)

    def stop(rows, path):
        """Replaces one day, as if the run had been stopped then."""
        day = rows.where(F.col("flow_date") == F.lit(dt.date(2026, 2, 20)))
        monkeypatch.undo()
        writers.replace_loads(day, path)
        raise KeyboardInterrupt

    monkeypatch.setattr(writers, "replace_loads", stop)
    with pytest.raises(KeyboardInterrupt):
        keys.rotate_archive_key(spark, root, OLD_KEY, NEW_KEY)
    assert rows_of_spark(keys.rotate_archive_key(spark, root, OLD_KEY, NEW_KEY)) == want


def _capture_file(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + "\n" for line in lines).encode())


def test_port_traffic_of_daily_files(spark, tmp_path):
    _capture_file(tmp_path / "in/2026.02.20.binetflow", [HEADER_LINE, ROW, ROW + "\r", "short,line", ROW.replace(",445,", ",80,")])
    _capture_file(tmp_path / "in/2026.02.22.binetflow", [ROW.replace("05:00", "25:00"), ROW])
    got = capture.port_traffic_from_daily_files(spark, str(tmp_path / "in"), dt.date(2026, 2, 20), dt.date(2026, 2, 22), out_dir=str(tmp_path / "out"))
    assert [tuple(r) for r in got.collect()] == [("445", "to", dt.datetime(2026, 2, 20, 5), 2)]
    assert [r[0] for r in spark.read.text(str(tmp_path / "out/lines")).collect()] == [ROW, ROW]
    with pytest.raises(ValueError):
        capture.port_traffic_from_daily_files(spark, str(tmp_path / "in"), dt.date(2026, 2, 22), dt.date(2026, 2, 20))
