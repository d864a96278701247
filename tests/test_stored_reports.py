"""Stored hourly totals follow the archive without reading old flows again."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flowsift.plans import reports, stored_reports
from flowsift.plans.compaction import compact_archive
from flowsift.schema import ARCHIVE_COLUMNS
from flowsift.sinks import loads, writers
from flowsift.sources.tables import flow_archive
from tests.conftest import assert_same_rows, rows_of_spark


def test_refreshed_reports_equal_those_over_all_flows(spark, duck, tables_dir, tmp_path, monkeypatch):
    root, out = str(tmp_path / "archive"), str(tmp_path / "reports")
    flows = flow_archive(spark, tables_dir).select(*ARCHIVE_COLUMNS)
    late = F.coalesce(F.col("flow_date") >= "2026-02-10", F.lit(False))
    writers.write_archive(flows.where(~late), root, "a")
    stored_reports.refresh_hourly_reports(spark, root, out_dir=out)
    writers.write_archive(flows.where(late), root, "b")

    read = []
    totals = stored_reports.hourly_totals
    monkeypatch.setattr(stored_reports, "hourly_totals", lambda rows, home: read.append(rows.count()) or totals(rows, home))
    found = stored_reports.refresh_hourly_reports(spark, root, out_dir=out)
    statements = {name[7:]: getattr(reports, f"{name[7:].upper()}_SQL") for name in vars(reports) if name.startswith("report_")}
    assert len(statements) == 11
    assert_same_rows(found, duck, stored_reports.all_reports_sql(statements))
    assert read == [flows.where(late).count()]
    want = rows_of_spark(found)
    assert rows_of_spark(stored_reports.refresh_hourly_reports(spark, root, out_dir=out)) == want and len(read) == 1
    for name in statements:
        files = [f for f in os.listdir(f"{out}/report={name}") if f.startswith("part-")]
        assert len(files) == 1
        lines = (tmp_path / "reports" / f"report={name}" / files[0]).read_text().splitlines()
        assert lines == sorted(lines)

    compact_archive(spark, root)
    assert rows_of_spark(stored_reports.refresh_hourly_reports(spark, root)) == want
    writers.write_archive(flows.limit(0), root, "b")
    assert rows_of_spark(stored_reports.refresh_hourly_reports(spark, root).where("hour >= '2026-02-10'")) == []
    assert loads.unused_parts(spark, root).count() > 0
