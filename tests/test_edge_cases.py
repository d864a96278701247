"""Edge cases on small rows built here: day bounds, watchlist text, field counts, bad times."""

from __future__ import annotations

import datetime as dt

from flowsift.operators import records
from flowsift.schema import ARCHIVE_SCHEMA, FLOW_FIELDS, HEADER_LINE

# Made-up flow values for the tests (reserved address ranges).
BASE = dict(zip(FLOW_FIELDS, ["2018/04/10 00:00:00.000000", "0.1", "tcp", "198.18.3.4", "50001", "   ->",
                               "10.32.0.1", "445", "S_", "0", "0", "1", "62", "62", "1", "flow=x", "", ""]))


def _archive(spark, days):
    rows = []
    for d in days:
        r = dict(BASE, StartTime=d.strftime("%Y/%m/%d 00:00:00.000000"))
        rows.append(tuple(r[c] for c in FLOW_FIELDS) + (d,))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_field_counts(spark):
    full = ",".join(BASE[c] for c in FLOW_FIELDS)
    parts = full.split(",")
    lines = [",".join(parts[:n]) for n in (1, 6, 7, 8, 17)] + [full, full + ",extra", HEADER_LINE, ""]
    df = spark.createDataFrame([("f/2018.04.10.00.binetflow", i + 1, x) for i, x in enumerate(lines)],
                               "source_file string, line_no long, line string")
    assert records.parse_flows(df).count() == 1
    assert sorted(r["n_fields"] for r in records.broken_lines(df).collect()) == [1, 1, 6]
    assert sorted(r["n_fields"] for r in records.broken_lines(df, strict=True).collect()) == [1, 1, 6, 7, 8, 17, 19]
    reasons = {r["line_no"]: r["reason"] for r in records.quarantine(df).collect()}
    assert reasons[9] == "blank" and reasons[1] == "short" and reasons[7] == "long" and 8 not in reasons
