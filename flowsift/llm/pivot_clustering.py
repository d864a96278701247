"""Centroid clustering of integer vectors with a table of pivot distances.

The distance of every vector to a few fixed pivots is computed once and stored
beside it.  By the triangle inequality, the distances of a vector and a centroid to
the same pivot differ by no more than the two are apart, so in each round the
largest such difference over all pivots bounds each centroid's distance from
below.  Only centroids whose bound does not exceed the best distance found so far
are compared exactly, in whole numbers.

Vectors never leave their partitions: a round sends the centroids out and brings
back one sum for each centroid.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.session import stored_once

SCALE = 256
PIVOTS = 8
LONG_MAX = (1 << 63) - 1
LARGEST = 1e300
# Components below this size keep squared distances and a batch's sums exact in 64 bits.
_SAFE = 1 << 24
# Relative error allowed for a distance computed in doubles.
_SLACK = 1e-9
_BATCH = 8192


def integer_vectors(vectors: DataFrame, dims: int, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): ``floor(scale * x)`` of every component as little-endian doubles.

    Only vectors of exactly ``dims`` components, none of them null or non-finite, are
    kept; a scaled component beyond :data:`LARGEST` counts as non-finite.
    """

    def quantise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null component becomes NaN
            with np.errstate(over="ignore", invalid="ignore"):
                x = np.floor(scale * x.reshape(-1, dims))
            good = (np.abs(x) <= LARGEST).all(1)
            yield pa.record_batch([batch.column(0).filter(pa.array(good)), pa.array([v.tobytes() for v in x[good].astype("<f8")], pa.binary())], names=["vec_id", "vector"])

    sized = vectors.where(F.size("embedding") == dims)
    return sized.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(quantise, "vec_id long, vector binary")


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as whole numbers: 64-bit ones, or Python's where those could overflow."""
    x = np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, dims)
    if np.abs(x).max(initial=0) < _SAFE:
        return x.astype(np.int64)
    return np.array([[int(v) for v in row] for row in x.tolist()], object).reshape(-1, dims)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows of ``a`` to ``b`` (one row, or one for each)."""
    gap = a - b
    return (gap * gap).sum(1)


def _lengths(squares: np.ndarray) -> np.ndarray:
    if squares.dtype == object:
        return np.array([float(math.isqrt(s)) for s in squares])
    return np.sqrt(squares.astype(np.float64))


def choose_pivots(centroids: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` of the first centroids, each as far as possible from those before it."""
    chosen = [0]
    nearest = _squares(centroids, centroids[0])
    while len(chosen) < min(n, len(centroids)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squares(centroids, centroids[chosen[-1]]))
    return centroids[chosen]


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (ties: the smaller number), its squared distance, and how many distances were computed."""
    between = np.stack([_lengths(_squares(pivots, c)) for c in centroids])
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - between[None, :, p]), out=bound)
    slack = _SLACK * (to_pivots.max(1) + between.max())
    best = bound.argmin(1)
    distance = _squares(vectors, centroids[best])
    reach = _lengths(distance) + slack
    computed = len(vectors)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, number] <= reach) & (best != number))
        if not len(left):
            continue
        found = _squares(vectors[left], centroid)
        computed += len(left)
        better = (found < distance[left]) | ((found == distance[left]) & (number < best[left]))
        rows = left[better]
        best[rows], distance[rows] = number, found[better]
        reach[rows] = _lengths(found[better]) + slack[rows]
    return best, distance, computed


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH):
            yield batch.slice(at, _BATCH)


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    dims = pivots.shape[1]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            x = _matrix(batch.column("vector"), dims)
            table = np.stack([_lengths(_squares(x, p)) for p in pivots], 1)
            yield pa.record_batch([*batch.columns, pa.array([row.tobytes() for row in table.astype("<f8")], pa.binary())], names=["vec_id", "vector", "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, vector binary, to_pivots binary")


def _assign(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = _matrix(batch.column("vector"), centroids.shape[1])
    table = np.frombuffer(b"".join(batch.column("to_pivots").to_pylist()), "<f8").reshape(len(x), -1)
    return x, *nearest_centroids(x, table, centroids, pivots)[:2]


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of their vectors' mean; one without vectors stays."""
    schema = "cluster int, n long, total string"

    def rows(totals: dict[int, tuple[int, list[int]]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(totals), pa.int32()), pa.array([n for n, _ in totals.values()], pa.int64()), pa.array([json.dumps(t) for _, t in totals.values()], pa.string())],
                               names=["cluster", "n", "total"])

    def add(totals: dict, cluster: int, n: int, total: list[int]) -> None:
        before = totals.get(cluster, (0, [0] * len(total)))
        totals[cluster] = (before[0] + n, [a + b for a, b in zip(before[1], total)])

    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in _parts(batches):
            x, best, _ = _assign(batch, centroids, pivots)
            for cluster in np.unique(best).tolist():
                members = x[best == cluster]
                add(totals, cluster, len(members), [int(v) for v in members.sum(0)])
        yield rows(totals)

    def together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for cluster, n, total in zip(*(c.to_pylist() for c in batch.columns)):
                add(totals, cluster, n, json.loads(total))
        yield rows(totals)

    moved = centroids.astype(object)
    # One row for each centroid comes back, however many tasks added to it.
    for cluster, n, total in vectors.mapInArrow(own, schema).repartition("cluster").mapInArrow(together, schema).collect():
        moved[cluster] = [t // n for t in json.loads(total)]
    small = max((abs(v) for v in moved.ravel()), default=0) < _SAFE
    return moved.astype(np.int64) if small else moved


def cluster_vectors(vectors: DataFrame, dims: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (vec_id, embedding) around ``clusters`` centroids that move ``rounds`` times.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``,
    numbered in that order; a tie goes to the smaller vector, and a row without id is
    never one of them.

    Returns ``vec_id``, ``cluster`` and ``distance`` (squared, at most the largest long) of
    every vector that :func:`integer_vectors` keeps, repeated rows included, and the final
    centroids.  Fewer vectors than ``clusters`` give as many centroids; none give no rows.
    """
    whole = integer_vectors(vectors, dims)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.where("vec_id is not null").orderBy(order, "vector").limit(clusters).select("vector").toArrow()
    schema = "vec_id long, cluster int, distance long"
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame([], schema), []
    centroids = _matrix(first.column("vector"), dims)
    pivots = choose_pivots(centroids)
    table = stored_once(_with_pivots(whole, pivots), "pivot-table")
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            _, best, distance = _assign(batch, centroids, pivots)
            yield pa.record_batch([batch.column("vec_id"), pa.array(best, pa.int32()), pa.array(np.minimum(distance, LONG_MAX).astype(np.int64))], names=["vec_id", "cluster", "distance"])

    return table.mapInArrow(assign, schema), [[int(v) for v in c] for c in centroids]
