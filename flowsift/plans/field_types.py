"""Types of the flow fields: what the values of each capture file would allow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.times import parse_start_time
from flowsift.operators.records import parse_flows, usable_lines
from flowsift.plans.reference_sql import HEADER, LINES_CTE
from flowsift.plans.reference_sql import start_time as _st
from flowsift.schema import FLOW_FIELDS
from flowsift.session import run_folder, stored_once
from flowsift.sinks.writers import write_table
from flowsift.sources.tables import capture_lines

# From the narrowest to the widest.  Bit i of a set of types stands for type i.
TYPES = ["int", "bigint", "double", "timestamp", "string"]
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = (1 << i for i in range(len(TYPES)))


def fitting_types(value: Column) -> Column:
    """The set of types that a text fits, as bits; every text is a string."""
    whole = F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast("bigint"))
    number = F.when(whole.between(-(1 << 31), (1 << 31) - 1), F.lit(_INT | _BIGINT | _DOUBLE)).when(whole.isNotNull(), F.lit(_BIGINT | _DOUBLE)).when(
        value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), F.lit(_DOUBLE)
    )
    time = F.when(value.rlike(r"[0-9]\z") & parse_start_time(value).isNotNull(), F.lit(_TIMESTAMP))
    return F.coalesce(number, time, F.lit(0)).bitwiseOR(F.lit(_STRING))


def _narrowest(types: Column) -> Column:
    """The first type of a set; NULL for NULL."""
    found = F.lit(None).cast("string")
    for i in reversed(range(len(TYPES))):
        found = F.when(types.bitwiseAND(F.lit(1 << i)) != 0, F.lit(TYPES[i])).otherwise(found)
    return found


def field_types(lines: DataFrame) -> DataFrame:
    """Per capture file and field: ``n_filled`` non-empty values and the set of ``types`` that all of them fit.

    Types form no single order (a time is no number), so sets are intersected and the
    narrowest type is read off at the end.  Files without usable lines have rows, too.
    """
    values = usable_lines(lines).select("source_file", F.posexplode("parts").alias("at", "value")).where("value <> ''")
    found = values.groupBy("source_file", "at").agg(F.count(F.lit(1)).alias("n_filled"), F.bit_and(fitting_types(F.col("value"))).alias("types"))
    every = lines.select("source_file").distinct().select("source_file", F.posexplode(F.array(*map(F.lit, FLOW_FIELDS))).alias("at", "field"))
    return every.join(found, ["source_file", "at"], "left").select("source_file", "field", F.coalesce("n_filled", F.lit(0)).cast("long").alias("n_filled"), "types")


def typed_flows(lines: DataFrame, types: dict[str, str | None]) -> DataFrame:
    """Usable lines as flow records with each field in its type; empty values are NULL, unless text."""

    def typed(name: str) -> Column:
        kind, value = types.get(name) or "string", F.col(name)
        if kind == "string":
            return value
        return (parse_start_time(value) if kind == "timestamp" else value.try_cast(kind)).alias(name)

    return parse_flows(lines).select("source_file", "line_no", *map(typed, FLOW_FIELDS))


def infer_capture_types(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store all usable lines as one typed table; report which files force a field into a wider type.

    One row per capture file and field: ``file_type`` is the narrowest type for the file's
    values, ``common_type`` that for all files, which the table under ``out_dir`` has.
    """
    lines = capture_lines(spark, tables_dir)
    per_file = stored_once(field_types(lines), "field-types")
    # One row per field.
    common = per_file.groupBy("field").agg(_narrowest(F.bit_and("types")).alias("common_type"))
    types = {r["field"]: r["common_type"] for r in common.collect()}
    write_table(typed_flows(lines, types), out_dir or run_folder(spark, "typed-flows"))
    return per_file.join(F.broadcast(common), "field").select("source_file", "field", "n_filled", _narrowest(F.col("types")).alias("file_type"), "common_type")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------
_FITS = {
    "int": "regexp_full_match(v, '[+-]?[0-9]+') AND coalesce(try_cast(v AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)",
    "bigint": "regexp_full_match(v, '[+-]?[0-9]+') AND coalesce(try_cast(v AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, false)",
    "double": r"regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')",
    "timestamp": f"{_st('v')} IS NOT NULL",
}
_TYPE = "CASE WHEN count(v) = 0 THEN NULL " + " ".join(f"WHEN bool_and(v IS NULL OR ({fits})) THEN '{name}'" for name, fits in _FITS.items()) + " ELSE 'string' END"
CAPTURE_TYPES_SQL = f"""
WITH {LINES_CTE},
names AS (SELECT unnest(string_split('{HEADER}', ',')) AS field, unnest(range(1, 19)) AS i),
x AS (SELECT source_file, field, nullif(CASE WHEN n_fields = 18 AND clean <> '{HEADER}' THEN parts[i] END, '') AS v FROM lp, names),
c AS (SELECT field, {_TYPE} AS common_type FROM x GROUP BY field)
SELECT source_file, field, count(v) AS n_filled, {_TYPE} AS file_type, any_value(common_type) AS common_type
FROM x JOIN c USING (field) GROUP BY source_file, field
"""
