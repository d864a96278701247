"""Analysts' SQL: what runs, what is refused, and that refusing changes nothing."""

from __future__ import annotations

import os

import pytest

from flowsift.plans import analyst_sql
from flowsift.sources.tables import flow_archive


@pytest.fixture(scope="module")
def check(spark):
    return analyst_sql.QueryCheck(spark).check


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM DATATABLE", "SELECT DstAddr, count(*) FROM dataTable GROUP BY DstAddr HAVING count(*) > 1 ORDER BY 2 DESC LIMIT 5 OFFSET 1",
        "WITH h AS (SELECT * FROM dataTable), g AS (SELECT * FROM h) SELECT * FROM g JOIN h USING (SrcAddr)",
        "SELECT a.Dport, row_number() OVER w FROM dataTable a WINDOW w AS (PARTITION BY a.Dport ORDER BY a.StartTime)",
        "SELECT * FROM dataTable WHERE Dport IN (SELECT max(Dport) FROM dataTable) AND EXISTS (SELECT 1 FROM dataTable d WHERE d.Sport = :p)",
        "SELECT x FROM dataTable LATERAL VIEW explode(split(SrcAddr, '[.]')) t AS x", "SELECT 1 UNION ALL SELECT 2", "FROM dataTable |> WHERE Dport = '445' |> SELECT SrcAddr",
        "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) SELECT * FROM n",
    ],
)
def test_queries_over_the_flows_are_accepted(check, statement):
    check(statement)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM parquet.`/data/x`", "SELECT * FROM dataTable, other", "SELECT * FROM db.dataTable", "SELECT (SELECT max(x) FROM other) FROM dataTable",
        "SELECT * FROM (WITH other AS (SELECT 1) SELECT * FROM other) JOIN other", "WITH other AS (SELECT * FROM other) SELECT * FROM other",
        "SELECT * FROM dataTable, LATERAL (SELECT * FROM other)", "SELECT * FROM IDENTIFIER('other')",
        "SELECT reflect('java.lang.System', 'exit', 1)", "SELECT * FROM dataTable WHERE java_method('java.lang.Runtime', 'x') = ''", "SELECT db.own(1) FROM dataTable", "SELECT own(1) FROM dataTable",
        "INSERT OVERWRITE DIRECTORY '/data/x' USING parquet SELECT * FROM dataTable", "CREATE TABLE t AS SELECT * FROM dataTable", "CACHE TABLE c AS SELECT * FROM dataTable",
        "SET spark.sql.ansi.enabled=false", "ADD JAR '/x.jar'", "EXPLAIN SELECT * FROM dataTable", "BEGIN SELECT 1; END",
    ],
)
def test_all_else_is_refused_before_it_runs(check, statement):
    with pytest.raises(analyst_sql.Refused):
        check(statement)


def test_examples_and_failures(spark, tables_dir, tmp_path):
    out = str(tmp_path / "sql")
    more = [("unknown column", "SELECT nothing FROM dataTable", {}), ("no sql", "SELEC 1", {}), ("names", "SELECT Dport, Dport, SrcAddr AS dport_2 FROM dataTable", {}),
            ("fails", "SELECT CAST(Proto AS INT) FROM dataTable", {}), ("unbound", "SELECT * FROM dataTable WHERE Dport = :a", {})]
    found = {r["name"]: r for r in analyst_sql.run_flow_sql(spark, tables_dir, [*reversed(analyst_sql.EXAMPLES), *more], out).collect()}
    flows = flow_archive(spark, tables_dir)
    counts = {name: r["n_rows"] for name, r in found.items() if r["accepted"]}
    assert counts == {
        "ports": flows.where("Dport IN ('445', '3389')").count(), "quoted": flows.where("Dport = '3389'").count(), "hosts": flows.select("SrcAddr").distinct().count(), "names": flows.count(),
    }
    assert all((r["reason"] is None) == r["accepted"] for r in found.values())
    assert spark.read.parquet(f"{out}/ports").count() == counts["ports"]
    assert not os.path.exists(f"{out}/copy") and not spark.catalog.tableExists("dataTable")
