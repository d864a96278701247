"""Types of the flow fields per capture file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsift.plans import field_types
from flowsift.schema import HEADER_LINE
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "values, want",
    [
        (["5", "-2147483648", "+007"], "int"), (["5", "2147483648"], "bigint"), (["1", "9223372036854775808"], "double"), (["1", ".5", "2."], "double"), (["1", "."], "string"),
        (["2026/02/28 10:00:00", "2026/02/28 10:00:00.5"], "timestamp"), (["2026/02/30 10:00:00"], "string"), (["2026/02/28 10:00:00", "5"], "string"),
        ([" 5"], "string"), (["5\r"], "string"), (["1e5"], "string"), (["٣"], "string"), (["", "7", ""], "int"), (["", ""], None),
    ],
)
def test_narrowest_type_of_values(spark, values, want):
    lines = [("s/f", i, ",".join(["x"] * 8 + [v] + ["y"] * 9)) for i, v in enumerate(values)] + [("s/f", 99, HEADER_LINE), ("s/f", 100, "cut,line"), ("s/empty", 1, HEADER_LINE)]
    found = field_types.field_types(spark.createDataFrame(lines, "source_file string, line_no long, line string"))
    rows = {(r["source_file"], r["field"]): r for r in found.select("*", field_types._narrowest(F.col("types")).alias("type")).collect()}
    assert len(rows) == 36 and rows["s/f", "State"]["type"] == want
    assert rows["s/f", "State"]["n_filled"] == sum(v != "" for v in values)
    assert rows["s/empty", "State"]["type"] is None and rows["s/empty", "State"]["n_filled"] == 0


def test_types_and_typed_table(spark, duck, tables_dir, tmp_path):
    out = str(tmp_path / "typed")
    found = field_types.infer_capture_types(spark, tables_dir, out)
    assert_same_rows(found, duck, field_types.CAPTURE_TYPES_SQL)
    common = {r["field"]: r["common_type"] for r in found.select("field", "common_type").distinct().collect()}
    typed = spark.read.parquet(out)
    shown = {"timestamp_ntz": "timestamp"}
    assert {f: shown.get(t, t) for f, t in typed.dtypes if f in common} == {f: t or "string" for f, t in common.items()}
    # No filled value is lost by its type.
    filled = {r["field"]: r["n"] for r in found.groupBy("field").agg(F.sum("n_filled").alias("n")).collect()}
    kept = typed.agg(*[F.count_if(F.col(f).isNotNull() & (F.col(f).cast("string") != "")).alias(f) for f in common]).first().asDict()
    assert kept == filled
