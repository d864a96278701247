"""Encode and decode a table's texts with byte-level BPE."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.bpe import codec
from flowsift.llm.text_arrays import portions


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every text; ``ids`` are little-endian 32-bit ids, a null text is empty."""
    with open(tokenizer_file, "rb") as f:
        definition = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(definition)
        for part in portions(batches, "text"):
            ids = [bpe.encode(text) for text in part.column("text").to_pylist()]
            decoded = [bpe.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pa.record_batch([part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                  names=["doc_id", "n_tokens", "ids", "decoded"])

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
