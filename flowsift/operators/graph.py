"""Graph jobs over the host contact graph, as iterated DataFrame joins.

Both algorithms are semi-naive: each round only propagates from the vertices
whose value changed in the previous round (the frontier), so later rounds
touch a shrinking part of the graph.  Each round's tables are written as
Parquet under a run folder of the shared ``spark.checkpoint.dir`` and read
back, which cuts the lineage (a lost executor recomputes at most one round)
and keeps every round's plan as small as the first: a checkpointed
DataFrame keeps its origin plan for statistics, so plans grown from
repeated ``checkpoint()`` calls get slower to optimise round after round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions import states
from flowsift.functions.times import parse_start_time
from flowsift.session import run_folder


class _RoundStore:
    """Writes a round's table under a run folder and reads it back with a fresh plan."""

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.root = run_folder(spark, purpose)
        self.n = 0

    def put(self, df: DataFrame, name: str) -> DataFrame:
        self.n += 1
        path = f"{self.root}/{self.n:05d}-{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def established_edges(flows: DataFrame) -> DataFrame:
    """Distinct undirected edges (both directions) between hosts of established flows."""
    est = flows.where(states.is_established(F.col("State"))).select(
        F.col("SrcAddr").alias("a"), F.col("DstAddr").alias("b")
    )
    both = est.unionByName(est.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where(F.col("a") != F.col("b")).distinct()


def established_vertices(flows: DataFrame) -> DataFrame:
    est = flows.where(states.is_established(F.col("State")))
    return est.select(F.col("SrcAddr").alias("v")).unionByName(est.select(F.col("DstAddr").alias("v"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(ip, component): component is the least vertex (byte-wise) of its component.

    Min-label propagation with pointer jumping: every vertex starts with its
    own label; each round it takes the least label offered by a neighbour
    whose label just improved, or the new label of the vertex its own label
    points at (if that one just improved).  Labels are always vertices of the
    same component and only decrease, so the fixed point is the component's
    least vertex; the jumps bring a long chain down in logarithmically many
    rounds instead of one round per hop.
    """
    store = _RoundStore(vertices.sparkSession, "components")
    edges = store.put(edges, "edges")
    labels = store.put(vertices.select(F.col("v"), F.col("v").alias("label")), "labels")
    frontier = labels
    while True:
        by_edge = frontier.join(edges, frontier["v"] == edges["a"]).select(
            F.col("b").alias("v"), F.col("label").alias("offer")
        )
        hop = frontier.select(F.col("v").alias("_via"), F.col("label").alias("offer"))
        by_jump = labels.join(hop, labels["label"] == hop["_via"]).select("v", "offer")
        offers = by_edge.unionByName(by_jump).groupBy("v").agg(F.min("offer").alias("offer"))
        improved = offers.join(labels, "v").where(F.col("offer") < F.col("label")).select(
            "v", F.col("offer").alias("label")
        )
        improved = store.put(improved, "improved")
        if improved.isEmpty():
            break
        labels = store.put(
            labels.join(improved.withColumnRenamed("label", "new"), "v", "left").select(
                "v", F.coalesce("new", "label").alias("label")
            ),
            "labels",
        )
        frontier = improved
    return labels.select(F.col("v").alias("ip"), F.col("label").alias("component"))


def smb_infection_edges(flows: DataFrame) -> DataFrame:
    """Distinct (src, dst, t) of established SMB flows with a valid start time."""
    return (
        flows.where((F.col("Dport") == "445") & states.is_established(F.col("State")))
        .select(
            F.col("SrcAddr").alias("src"),
            F.col("DstAddr").alias("dst"),
            parse_start_time(F.col("StartTime")).alias("t"),
        )
        .where(F.col("t").isNotNull())
        .distinct()
    )


def earliest_infection(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Earliest time each host could be infected along time-respecting SMB edges.

    ``seeds`` has (ip, infected_at).  An edge (src, dst, t) infects dst at t
    once src is infected at or before t.  Rounds relax only edges leaving the
    hosts whose infection time improved in the previous round.
    """
    store = _RoundStore(edges.sparkSession, "infection")
    edges = store.put(edges, "edges")
    best = store.put(seeds.groupBy("ip").agg(F.min("infected_at").alias("infected_at")), "best")
    frontier = best
    while True:
        offers = (
            frontier.join(edges, frontier["ip"] == edges["src"])
            .where(F.col("t") >= F.col("infected_at"))
            .groupBy(F.col("dst").alias("ip"))
            .agg(F.min("t").alias("offer"))
        )
        improved = store.put(
            offers.join(best, "ip", "left")
            .where(F.col("infected_at").isNull() | (F.col("offer") < F.col("infected_at")))
            .select("ip", F.col("offer").alias("infected_at")),
            "improved",
        )
        if improved.isEmpty():
            break
        best = store.put(
            best.join(improved.withColumnRenamed("infected_at", "new"), "ip", "full").select(
                "ip", F.least("new", "infected_at").alias("infected_at")
            ),
            "best",
        )
        frontier = improved
    return best
