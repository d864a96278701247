"""All hourly connection reports, kept up to date from stored totals.

The archive keeps the totals of each of its parts (``_hourly_totals``).  A refresh counts
only parts that have none yet, whatever job stored them, and adds up the totals of
the parts that readers see.  Replaced rows therefore leave the reports by themselves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.times import start_hour
from flowsift.operators.reports import HOME_PREFIX, REPORTS, SMB_RDP_PORTS, report_condition
from flowsift.session import run_folder
from flowsift.sinks import loads, writers

TOTALS = "_hourly_totals"
TOTALS_SCHEMA = "home string, part string, part_day date, report string, hour timestamp_ntz, n_flows long"


def _totals(spark: SparkSession, root: str, home: str) -> DataFrame:
    try:
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/{TOTALS}")
    except AnalysisException:
        totals = spark.createDataFrame([], TOTALS_SCHEMA)
    return totals.where(F.col("home") == home)


def hourly_totals(rows: DataFrame, home: str = HOME_PREFIX) -> DataFrame:
    """(part, part_day, report, hour, n_flows): every report's flows per archive part and hour, from one scan."""
    counts = [F.count_if(report_condition(spec, home)).alias(name) for name, spec in REPORTS.items()]
    counted = rows.where(F.col("Dport").isin(*SMB_RDP_PORTS)).groupBy("part", F.col("flow_date").alias("part_day"), start_hour(F.col("StartTime")).alias("hour")).agg(*counts)
    return counted.where("hour IS NOT NULL").unpivot(["part", "part_day", "hour"], list(REPORTS), "report", "n_flows").where("n_flows > 0")


def refresh_hourly_reports(spark: SparkSession, archive_root: str, home: str = HOME_PREFIX, out_dir: str | None = None) -> DataFrame:
    """Bring all reports up to date with the archive; return ``report``, ``hour`` and ``n_flows``.

    Only parts stored since the last refresh are read.  Each report is written as one CSV
    file, sorted by hour, under ``out_dir/report=NAME``, in place of its earlier state.
    """
    parts = loads.live_files(spark, archive_root).select("part", F.col("flow_date").alias("part_day")).distinct()
    same = ["part", F.coalesce("part_day", F.lit("0001-01-01").cast("date")).alias("day")]
    known = _totals(spark, archive_root, home).select(*same).distinct()
    # At most one row for each folder of the archive.
    new = parts.select("*", same[1]).join(known, ["part", "day"], "left_anti").select("part", "part_day").toArrow()
    if new.num_rows:
        fresh = spark.createDataFrame(new)
        names, days = set(new["part"].to_pylist()), set(new["part_day"].to_pylist())
        rows = loads.live_parts(spark, archive_root).where(F.col("part").isin(*names) & (F.col("flow_date").isin(*days - {None}) | F.col("flow_date").isNull()))
        inside = (F.col("part") == F.col("new_part")) & F.col("flow_date").eqNullSafe(F.col("part_day"))
        rows = rows.join(F.broadcast(fresh.withColumnRenamed("part", "new_part")), inside, "left_semi")
        # A row without a report marks each part as counted.
        totals = fresh.unionByName(hourly_totals(rows, home), allowMissingColumns=True).withColumn("home", F.lit(home))
        writers.write_table(totals.select("home", "part", "part_day", "report", "hour", "n_flows").coalesce(1), f"{archive_root}/{TOTALS}", mode="append")
    live = parts.select(*same)
    seen = _totals(spark, archive_root, home).where("report IS NOT NULL").select(*same, "report", "hour", "n_flows").join(live, ["part", "day"], "left_semi")
    path = out_dir or run_folder(spark, "hourly-reports")
    writers.write_reports(seen.groupBy("report", "hour").agg(F.sum("n_flows").alias("n_flows")), path)
    return spark.read.schema("hour timestamp_ntz, n_flows long, report string").csv(path).select("report", "hour", "n_flows")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the eleven reports of plans.reports in one table.
# ---------------------------------------------------------------------------
def all_reports_sql(statements: dict[str, str]) -> str:
    """``statements`` give each report's hourly counts (year, month, day, hour, n_flows)."""
    return " UNION ALL ".join(f"SELECT '{name}' AS report, make_timestamp(year, month, day, hour, 0, 0) AS hour, n_flows FROM ({sql})" for name, sql in statements.items())
