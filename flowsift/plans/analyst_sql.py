"""Analysts' own SQL over the archived flows.

A statement is parsed by Spark first and checked before anything is analysed or
run: it must be one query that reads the relation ``dataTable`` and nothing else.
Values are bound to the statement's markers, so they are never read as SQL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from flowsift.session import run_folder
from flowsift.sinks.writers import write_table
from flowsift.sources.tables import flow_archive

RELATION = "dataTable"

# What a query's parsed plan may consist of.  Anything else (commands, writes, identifiers
# that are computed, table functions) is refused.
QUERY_PARTS = {
    "Aggregate", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin", "LocalLimit", "LocalRelation", "Offset",
    "OneRowRelation", "PipeOperator", "Project", "Sample", "Sort", "SubqueryAlias", "Union", "UnresolvedHaving", "UnresolvedHint", "UnresolvedInlineTable",
    "UnresolvedPivot", "UnresolvedRelation", "UnresolvedSubqueryColumnAliases", "UnresolvedWith", "Unpivot", "WithWindowDefinition",
}
# Built-in functions that call any Java method.
JAVA_CALLS = {"java_method", "reflect", "try_reflect"}

EXAMPLES = (
    ("ports", "SELECT * FROM dataTable WHERE Dport=:a OR Dport=:b", {"a": "445", "b": "3389"}),
    ("quoted", "SELECT * FROM dataTable WHERE Dport=:a OR Dport=:b", {"a": "445' OR '1'='1", "b": "3389"}),
    ("hosts", "WITH h AS (SELECT DISTINCT SrcAddr FROM dataTable) SELECT * FROM h", {}),
    ("file", "SELECT * FROM dataTable WHERE Dport IN (SELECT value FROM text.`/tmp/ports`)", {}),
    ("copy", "INSERT INTO dataTable SELECT * FROM dataTable", {}),
    ("drop", "DROP VIEW dataTable", {}),
)


class Refused(ValueError):
    """A statement that is not a query over the flows alone."""


def _each(seq: JavaObject) -> Iterator[JavaObject]:
    items = seq.iterator()
    while items.hasNext():
        yield items.next()


class QueryCheck:
    """Walks a parsed statement and raises :class:`Refused` at the first thing it may not do."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        catalyst = spark._jvm.org.apache.spark.sql.catalyst
        self.builtin, self.name = catalyst.analysis.FunctionRegistry.builtin(), catalyst.FunctionIdentifier

    def check(self, statement: str) -> None:
        self._plan(self.spark._jsparkSession.sessionState().sqlParser().parsePlan(statement), {RELATION.lower()})

    def _is(self, node: JavaObject, kind: str) -> bool:
        return is_instance_of(self.spark._sc._gateway, node, f"org.apache.spark.sql.catalyst.{kind}")

    def _plan(self, node: JavaObject, readable: set[str]) -> None:
        """``readable`` holds the relation and the named subqueries in scope, in lower case."""
        kind = node.getClass().getSimpleName()
        if kind not in QUERY_PARTS:
            raise Refused(f"only a query may run, without {kind}")
        if kind == "UnresolvedRelation":
            name = list(_each(node.multipartIdentifier()))
            if len(name) != 1 or name[0].lower() not in readable:
                raise Refused(f"reads {'.'.join(name)}; only {RELATION} may be read")
        if kind == "UnresolvedWith":
            for named in _each(node.cteRelations()):
                alias = named._1().lower()
                self._plan(named._2(), readable | {alias} if node.allowRecursion() else readable)
                readable = readable | {alias}
        for expression in _each(node.expressions()):
            self._expression(expression, readable)
        for child in _each(node.children()):
            self._plan(child, readable)

    def _expression(self, node: JavaObject, readable: set[str]) -> None:
        if self._is(node, "expressions.PlanExpression"):
            self._plan(node.plan(), readable)
        if self._is(node, "analysis.ExpressionWithUnresolvedIdentifier"):
            raise Refused("computed names are not allowed")
        if self._is(node, "analysis.UnresolvedFunction") or self._is(node, "analysis.UnresolvedGenerator"):
            parts = list(_each(node.nameParts())) if self._is(node, "analysis.UnresolvedFunction") else [node.name().funcName()]
            if len(parts) != 1 or parts[0].lower() in JAVA_CALLS or not self.builtin.functionExists(self.name(parts[0])):
                raise Refused(f"function {'.'.join(parts)} is not allowed")
        for child in _each(node.children()):
            self._expression(child, readable)


def _distinct_names(columns: list[str]) -> list[str]:
    """Column names that can be stored together: a repeated one gets a number."""
    names: list[str] = []
    for name in columns:
        new, n = name, 2
        while new.lower() in {x.lower() for x in names}:
            new, n = f"{name}_{n}", n + 1
        names.append(new)
    return names


def _first_line(error: Exception) -> str:
    return next((line for line in str(error).splitlines() if line.strip()), type(error).__name__)


def run_flow_sql(
    spark: SparkSession, tables_dir: str, statements: Iterable[tuple[str, str, dict]] = EXAMPLES, out_dir: str | None = None
) -> DataFrame:
    """Run each (name, SQL text, values of its markers) over the archive, known as ``dataTable``.

    Returns ``name``, ``accepted``, ``n_rows`` and, for a refused statement, the ``reason``.
    The rows of an accepted one are written as a table of their own under
    ``out_dir/name``.  A statement that Spark cannot resolve or that fails is reported
    like a refused one, and the others still run.
    """
    out = out_dir or run_folder(spark, "flow-sql")
    # The relation is known in a session of its own, so it hides nothing of the caller's.
    session = spark.newSession()
    check = QueryCheck(session)
    outcomes = []
    for name, text, values in statements:
        flow_archive(session, tables_dir).createOrReplaceTempView(RELATION)
        try:
            check.check(text)
            rows = session.sql(text, args=values)
            write_table(rows.toDF(*_distinct_names(rows.columns)), f"{out}/{name}")
            outcomes.append((name, True, session.read.parquet(f"{out}/{name}").count(), None))
        except (Refused, PySparkException) as error:
            outcomes.append((name, False, None, _first_line(error)))
    return spark.createDataFrame(outcomes, "name string, accepted boolean, n_rows long, reason string")
