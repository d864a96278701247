"""Host-graph jobs: contact components and SMB infection spread."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import graph
from flowsift.plans.reference_sql import established as _est
from flowsift.plans.reference_sql import start_time as _st
from flowsift.sources.tables import flow_archive

# Default seed: the home host seen sweeping SMB, from when its scanning started.
DEFAULT_SEEDS = (("10.32.7.13", dt.datetime(2026, 2, 12, 9, 0, 0)),)


def host_contact_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host of an established connection with the least address of its component."""
    flows = flow_archive(spark, tables_dir).select("SrcAddr", "DstAddr", "State")
    return graph.connected_components(graph.established_vertices(flows), graph.established_edges(flows))


def infection_spread_trace(
    spark: SparkSession,
    tables_dir: str,
    seeds: Sequence[tuple[str, dt.datetime]] = DEFAULT_SEEDS,
) -> DataFrame:
    """Earliest time each host could be reached by SMB infection from the seeds."""
    flows = flow_archive(spark, tables_dir).select("SrcAddr", "DstAddr", "Dport", "State", "StartTime")
    seed_df = spark.createDataFrame(list(seeds), "ip string, infected_at timestamp_ntz")
    return graph.earliest_infection(graph.smb_infection_edges(flows), seed_df)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): recursive statements of the same fixpoints.
# ---------------------------------------------------------------------------
COMPONENTS_SQL = f"""
WITH RECURSIVE
e AS (SELECT SrcAddr AS a, DstAddr AS b FROM flow_archive WHERE {_est()}
      UNION SELECT DstAddr, SrcAddr FROM flow_archive WHERE {_est()}),
reach(v, label) AS (
  SELECT a, a FROM e UNION SELECT e.b, reach.label FROM reach JOIN e ON e.a = reach.v)
SELECT v AS ip, min(label) AS component FROM reach GROUP BY v
"""

INFECTION_SQL = f"""
WITH RECURSIVE
e AS (SELECT DISTINCT SrcAddr AS src, DstAddr AS dst, {_st("StartTime")} AS t FROM flow_archive
      WHERE Dport = '445' AND {_est()} AND {_st("StartTime")} IS NOT NULL),
inf(ip, t) AS (
  SELECT '10.32.7.13', TIMESTAMP '2026-02-12 09:00:00'
  UNION SELECT e.dst, e.t FROM inf JOIN e ON e.src = inf.ip AND e.t >= inf.t)
SELECT ip, min(t) AS infected_at FROM inf GROUP BY ip
"""
