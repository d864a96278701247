"""How many targets a source reaches over several days, from one small summary for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.session import run_folder
from flowsift.sinks.writers import write_table
from flowsift.sources.tables import flow_archive

# 2^13 counters keep the standard error near 1 %; summaries of few contacts stay small.
LOG_COUNTERS = 13


def daily_contacts(flows: DataFrame, monitored: str = "10.32.") -> DataFrame:
    """(src_addr, day, contacts): a mergeable sketch of the targets that a source reached on a day.

    A target is an address in the monitored network with a port; a missing port counts
    as empty text.  Sketches are built where the rows are, so a source with most
    of all flows is no burden on one task.
    """
    target = F.concat_ws("\n", "DstAddr", F.coalesce("Dport", F.lit("")))
    seen = flows.where(F.col("flow_date").isNotNull() & F.col("DstAddr").startswith(monitored))
    return seen.groupBy(F.col("SrcAddr").alias("src_addr"), F.col("flow_date").alias("day")).agg(F.hll_sketch_agg(target, F.lit(LOG_COUNTERS)).alias("contacts"))


def contacts_within(sketches: DataFrame, days: int = 7) -> DataFrame:
    """(src_addr, last_day, n_contacts_est): distinct targets over the ``days`` days that end with each active day."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    reach = sketches.select("src_addr", "day", "contacts", ahead).select("src_addr", F.date_add("day", F.col("ahead")).alias("last_day"), "contacts", (F.col("ahead") == 0).alias("active"))
    merged = reach.groupBy("src_addr", "last_day").agg(F.hll_union_agg("contacts").alias("contacts"), F.bool_or("active").alias("active"))
    return merged.where("active").select("src_addr", "last_day", F.hll_sketch_estimate("contacts").cast("double").alias("n_contacts_est"))


def weekly_contact_spread(spark: SparkSession, tables_dir: str, monitored: str = "10.32.", days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Targets that each source reached within any seven days, to expose scans too slow for hourly alerts.

    The daily sketches are stored; other spans can be answered from them without the flows.
    """
    path = out_dir or run_folder(spark, "daily-contacts")
    write_table(daily_contacts(flow_archive(spark, tables_dir), monitored), path)
    return contacts_within(spark.read.parquet(path), days)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the exact counts that the estimates stand for.
# ---------------------------------------------------------------------------
EXACT_WEEKLY_SPREAD_SQL = """
WITH c AS (SELECT DISTINCT SrcAddr, flow_date, DstAddr, coalesce(Dport, '') AS p FROM flow_archive WHERE flow_date IS NOT NULL AND starts_with(DstAddr, '10.32.')),
d AS (SELECT DISTINCT SrcAddr, flow_date FROM c)
SELECT d.SrcAddr, d.flow_date, count(DISTINCT (c.DstAddr, c.p))
FROM d JOIN c ON c.SrcAddr = d.SrcAddr AND c.flow_date BETWEEN d.flow_date - 6 AND d.flow_date GROUP BY ALL
"""
