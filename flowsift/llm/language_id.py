"""Identify the language of texts: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.labelled import SAMPLE, labelled_sample
from flowsift.llm.text_arrays import code_points, mix, portions, utf8

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_SMOOTHING = 0.5


@cache
def _letters() -> np.ndarray:
    """Each code point in lower case, or 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def letter_grams(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every n-gram with a letter; all other characters are alike."""
    data, offsets = utf8(part.column("text"))
    chars = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")]
    rows = np.repeat(np.arange(part.num_rows), np.diff(np.concatenate([[0], np.cumsum(code_points(data))])[offsets]))
    buckets, where = [], []
    for n in ORDERS:
        size = max(0, len(chars) - n + 1)
        grams, some = np.full(size, n, np.uint64), np.zeros(size, bool)
        for k in range(n):
            c = chars[k : k + size]
            grams = grams * np.uint64(0x100000001B3) + c
            some |= c > 0
        some &= rows[:size] == rows[n - 1 : n - 1 + size]
        buckets.append((mix(grams[some]) & np.uint64(BUCKETS - 1)).astype(np.int64))
        where.append(rows[:size][some])
    return np.concatenate(buckets), np.concatenate(where)


def fit_languages(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability for each bucket, from at most ``bound`` labelled texts (doc_id, label)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in portions(batches, "text"):
            buckets, rows = letter_grams(part)
            named = np.array(part.column("label").to_pylist(), object)[rows]
            for language in set(part.column("label").to_pylist()):
                totals[language] = totals.get(language, 0) + np.bincount(buckets[named == language], minlength=BUCKETS)
        yield pa.record_batch([pa.array(list(totals), pa.string()), pa.array([t.astype("<i8").tobytes() for t in totals.values()], pa.binary())], names=["label", "counts"])

    totals: dict[str, np.ndarray] = {}
    sample = labelled_sample(documents, labels, bound).select("text", "label").repartition(8)
    for language, counts in sample.mapInArrow(count, "label string, counts binary").collect():
        totals[language] = totals.get(language, 0) + np.frombuffer(counts, "<i8")
    languages = sorted(totals)
    if not languages:
        return [], np.zeros((BUCKETS, 0), np.float32)
    table = np.stack([totals[x] for x in languages], 1) + _SMOOTHING
    return languages, np.log(table / table.sum(0)).astype(np.float32)


def identify_languages(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; ``score`` is the language's probability given the text's mean n-gram.

    Texts that are null or have no letter get ``und`` and 0, as does every text when no language was learned.
    """
    languages, table = fit_languages(documents, labels, bound)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value
        for part in portions(batches, "text"):
            buckets, rows = letter_grams(part)
            n = np.bincount(rows, minlength=part.num_rows)
            if languages:
                # Sparse counts times the matrix, language by language.
                means = np.stack([np.bincount(rows, logs[buckets, k], part.num_rows) for k in range(len(languages))], 1) / np.maximum(n, 1)[:, None]
                odds = np.exp(8 * (means - means.max(1, keepdims=True)))
                best, score = means.argmax(1), odds.max(1) / odds.sum(1)
                names = [languages[b] if some else UNKNOWN for b, some in zip(best, n)]
            else:
                names, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            yield pa.record_batch([part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(n > 0, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(predict, "doc_id long, lang_pred string, score double")
