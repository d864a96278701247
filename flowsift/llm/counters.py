"""Sum counters of fixed size over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.text_arrays import portions

_SLICES = 256
_SCHEMA = "at int, counts binary"


def corpus_counts(documents: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``count(part)`` over all parts of ``documents``' texts, ``size`` counters (a multiple of 256).

    Tasks add up their own parts; the cluster adds up the tasks slice by slice,
    and the caller receives one array whose size does not depend on the corpus.
    """

    def slices(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(parts), pa.int32()), pa.array([x.astype("<i8").tobytes() for x in parts.values()], pa.binary())], names=["at", "counts"])

    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for part in portions(batches, "text"):
            total += count(part)
        yield slices(dict(enumerate(total.reshape(_SLICES, -1))))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, "<i8")
        yield slices(sums)

    total = np.zeros((_SLICES, size // _SLICES), np.int64)
    texts = documents.select(F.col("text").cast("string").alias("text"))
    for at, counts in texts.mapInArrow(own, _SCHEMA).repartition("at").mapInArrow(add, _SCHEMA).collect():
        total[at] = np.frombuffer(counts, "<i8")
    return total.ravel()
