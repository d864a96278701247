"""Exact top-k search by inner product over integer vectors.

Vectors are dealt to shards by a hash of their id, and every block of queries
meets every shard.  Within a shard the vectors are grouped by length, longest
first.  For a query whose k-th best score so far is t, a vector of length l can
only do better if its cosine with the query is over t / (|query| * l); that
local threshold decides how each group is pruned:

* over 1: the whole group and all shorter ones are done;
* high: *coordinate pruning*: on the query's largest coordinate, a vector of
  that cosine must lie within a narrow band, and the others are skipped;
* low: *length pruning*: only vectors that are too short are skipped.

The products of the vectors left are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
GROUP_VECTORS = 512
# Local cosine from which the band of the largest coordinate is narrow enough to pay.
COORDINATE_PRUNING_FROM = 0.8
_EXACT = float(1 << 53)

FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, dims, vector): ``floor(scale * x)`` of every component as little-endian doubles.

    Rows without an id, with a null or empty vector or with a null or non-finite component are left out.
    """

    def quantise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out, dims = [], [], []
            for vec_id, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                x = x.values.to_numpy(zero_copy_only=False).astype(np.float64)  # a null component becomes NaN
                if np.isfinite(x).all():
                    ids.append(vec_id)
                    dims.append(len(x))
                    out.append(np.floor(scale * x).astype("<f8").tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(dims, pa.int32()), pa.array(out, pa.binary())], names=["vec_id", "dims", "vector"])

    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    return usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(quantise, "vec_id long, dims int, vector binary")


def _scores(queries: np.ndarray, vectors: np.ndarray, largest: float) -> np.ndarray:
    """Exact products: in doubles while every partial sum stays exact, else in Python's integers."""
    if largest < _EXACT:
        return queries @ vectors.T
    whole = np.array([[int(x) for x in v] for v in queries], object) @ np.array([[int(x) for x in v] for v in vectors], object).T
    return np.clip(whole, -(1 << 63), (1 << 63) - 1)


def best_in_shard(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of one shard for each query; ties go to the smaller id, a query never finds itself."""
    lengths = np.sqrt((vectors**2).sum(1))
    order = np.lexsort((vec_ids, -lengths))
    vec_ids, vectors, lengths = vec_ids[order], vectors[order], lengths[order]
    reach = np.sqrt((queries**2).sum(1))
    focus = np.abs(queries).argmax(1)
    largest = float(reach.max(initial=0) * lengths.max(initial=0))
    kind = object if largest >= _EXACT else np.float64
    n = len(queries)
    best_score, best_id = np.full((n, k), -np.inf, kind), np.full((n, k), np.iinfo(np.int64).max)
    active = np.arange(n)
    for at in range(0, len(vectors), GROUP_VECTORS):
        group, ids, size = vectors[at : at + GROUP_VECTORS], vec_ids[at : at + GROUP_VECTORS], lengths[at : at + GROUP_VECTORS]
        kth = best_score[active, -1].astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = kth * (1 - 1e-12) / (reach[active] * size[0])
        active, cosine, kth = active[~(cosine > 1)], cosine[~(cosine > 1)], kth[~(cosine > 1)]
        by_coordinate = cosine >= COORDINATE_PRUNING_FROM
        wanted: list[tuple[np.ndarray, np.ndarray]] = []
        if (~by_coordinate).any():  # length pruning: the group's vectors that are long enough for some query
            least = np.nanmin(np.where(reach[active] > 0, kth / np.maximum(reach[active], 1e-300), -np.inf)[~by_coordinate])
            wanted.append((active[~by_coordinate], np.flatnonzero(size >= least * (1 - 1e-12))))
        for q, c in zip(active[by_coordinate], cosine[by_coordinate]):
            f = abs(queries[q, focus[q]]) / reach[q]
            width = np.sqrt(max(0.0, (1 - c * c) * (1 - f * f))) + 1e-9
            x = np.sign(queries[q, focus[q]]) * group[:, focus[q]] / np.maximum(size, 1e-300)
            wanted.append((np.array([q]), np.flatnonzero((x >= f * c - width) & ((x <= f * c + width) | (f >= c)) | (size == 0))))
        for rows, columns in wanted:
            if not len(columns):
                continue
            scores = _scores(queries[rows], group[columns], largest)
            found = np.broadcast_to(ids[columns], scores.shape)
            scores = np.where(found == query_ids[rows, None], -np.inf, scores)
            scores, found = np.hstack([best_score[rows], scores]), np.hstack([best_id[rows], found])
            if kind is np.float64 and scores.shape[1] > 8 * k:  # keep what reaches the k-th score, ties included
                bar = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                keep = int((scores >= bar[:, None]).sum(1).max())
                part = np.argpartition(-scores, min(keep, scores.shape[1]) - 1, axis=1)[:, :keep]
                scores, found = np.take_along_axis(scores, part, 1), np.take_along_axis(found, part, 1)
            rank = np.array([sorted(range(len(f)), key=lambda i: (-s[i], f[i]))[:k] for s, f in zip(scores, found)]) if kind is object else np.lexsort((found, -scores), axis=1)[:, :k]
            best_score[rows], best_id[rows] = np.take_along_axis(scores, rank, 1), np.take_along_axis(found, rank, 1)
    row, column = np.nonzero(best_id != np.iinfo(np.int64).max)
    some = best_score[row, column] != -np.inf
    row, column = row[some], column[some]
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": best_id[row, column], "score": best_score[row, column].astype(np.int64)})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` vectors of highest inner product.

    Both inputs have the columns of :func:`integer_vectors`.  Vectors of other
    dimensions than the query's take no part; ties go to the smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.withColumns({"block": part(blocks), "shard": every(shards)}).groupBy("dims", "shard", "block")
    right = vectors.withColumns({"shard": part(shards), "block": every(blocks)}).groupBy("dims", "shard", "block")
    matrix = lambda f: np.frombuffer(b"".join(f["vector"]), "<f8").reshape(len(f), -1)

    def meet(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        return best_in_shard(asked["vec_id"].to_numpy(), matrix(asked), there["vec_id"].to_numpy(), matrix(there), k)

    # What each shard found is at most k rows a query: the best of them are the best of all.
    ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score").cast("decimal(20,0)")).alias("minus"), "vec_id", "score"))), 1, k)
    return (
        left.cogroup(right)
        .applyInPandas(meet, FOUND)
        .groupBy("query_id")
        .agg(ranked.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "one"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "one.vec_id", "one.score")
    )
