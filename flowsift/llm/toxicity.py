"""Score texts for toxicity after undoing disguises such as ``1d10t``, ``i d i o t`` or ``idioooot``.

A disguised word is seen as the output of a noisy channel: letters were swapped
for look-alikes, repeated, or set apart.  Its characters span a lattice of the
letters they may stand for and of the gaps between words, and a Viterbi search
finds the reading that is likeliest under a model of five letters in a row,
counted over all documents: with fewer, ``y o u i d i o t`` does not fall into
its words.  The restored text is scored by a logistic regression over its words
and their beginnings.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flowsift.llm.counters import corpus_counts
from flowsift.llm.labelled import SAMPLE, labelled_sample
from flowsift.llm.text_arrays import find_words, mix, portions, span_hashes, utf8
from flowsift.session import stored_once

# Letters that a character may stand for in a disguised word.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
SEPARATORS = " .-_~*"
# Costs are negative log-probabilities in sixteenths, so that one byte holds each of the model's.
_UNIT = 16
# Costs of the channel: a look-alike, a separator (in a word or between words), a repeated letter, a look-alike that stands for itself.
_SWAPPED, _SET_APART, _REPEATED, _PLAIN = (round(-_UNIT * math.log(p)) for p in (0.2, 0.3, 0.3, 0.01))
_SPACED = 4
_REMEMBERED = 40  # longer words are restored each time, to save memory
SYMBOLS = 28
_FOURS = SYMBOLS**4
_FIVES_BITS = 20
MODEL_SIZE = _FOURS + (1 << _FIVES_BITS)
_PRIOR = 5  # how many sightings the estimate from one letter less counts for

BUCKETS = 1 << 20
THRESHOLD = 0.3  # a text is toxic from this score on
_BEGINNINGS = (4, 6, 8)
_LEAST_DOCUMENTS = 3
_STEPS, _RATE, _PENALTY = 300, 0.3, 1e-4
_TASKS = 8

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_ALIKE = np.zeros(256, bool)
_ALIKE[list("".join(LOOKALIKES).encode())] = True
_APART = np.zeros(256, bool)
_APART[list(SEPARATORS.strip().encode())] = True
# a-z are 1 to 26, bytes of other letters 27, all else 0.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27


def _five_slots(fives: np.ndarray) -> np.ndarray:
    """The counter of each run of five symbols; runs may share one."""
    return _FOURS + (fives.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _FIVES_BITS)).astype(np.int64)


def letter_model(documents: DataFrame) -> np.ndarray:
    """Cost of each symbol after the four before it, from all texts; the index has the five as digits, the oldest first."""

    def count(part: pa.RecordBatch) -> np.ndarray:
        data = utf8(part.column("text"))[0]
        s = _SYMBOL[data[data & 0xC0 != 0x80]]
        # A gap of any width is one symbol, and a letter counts twice in a row at most: more are a disguise, not a spelling.
        more = np.append(False, s[1:] == s[:-1])[: len(s)]
        s = s[~more | (s > 0) & ~np.append(False, more[:-1])[: len(s)]]
        fours = ((s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]) * SYMBOLS + s[3:]
        return np.bincount(np.concatenate([fours, _five_slots(fours[:-1] * SYMBOLS + s[4:])]), minlength=MODEL_SIZE)

    counts = corpus_counts(documents, count, MODEL_SIZE)
    fours = counts[:_FOURS]
    chance = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for n in range(1, 5):
        seen = fours.reshape(-1, SYMBOLS**n).sum(0).reshape(-1, SYMBOLS)
        chance = (seen + _PRIOR * np.tile(chance, (len(seen) // len(chance), 1))) / (seen.sum(1, keepdims=True) + _PRIOR)
    model = np.empty((SYMBOLS, *chance.shape), np.uint8)
    for oldest, before in enumerate(fours.reshape(SYMBOLS, -1, 1)):
        seen = counts[_five_slots(oldest * _FOURS + np.arange(_FOURS))].reshape(chance.shape)
        likely = np.minimum(np.minimum(seen, before), fours.reshape(chance.shape)) + _PRIOR * chance
        model[oldest] = np.minimum(255, np.rint(-_UNIT * np.log(likely / likely.sum(1, keepdims=True))))
    return model.ravel()


def restore_word(word: str, model: Sequence[int]) -> str:
    """The likeliest reading of a disguised word or row of letters, in lower case; what parts two words in it stays."""
    # By the last four symbols: the cost so far and the characters read, as (those before, the last).
    best: dict[int, tuple[int, tuple | None]] = {0: (0, None)}
    last = ""
    for c in word.lower():
        readings = [(x, ord(x) - 96, _SWAPPED) for x in LOOKALIKES.get(c, "")]
        silent = _REPEATED if c == last else _SET_APART if c in SEPARATORS else None if readings or c.isalpha() else _SWAPPED
        if c.isalpha():
            readings.append((c, ord(c) - 96 if "a" <= c <= "z" else 27, 0))
        else:
            readings.append((c, 0, _PLAIN if readings else _SET_APART))
        after: dict[int, tuple[int, tuple | None]] = {}
        for state, (cost, text) in best.items():
            for letter, n, extra in readings:
                found, to = cost + extra, state
                if n or state % SYMBOLS:  # else the gap goes on
                    found += model[state * SYMBOLS + n]
                    to = (state * SYMBOLS + n) % _FOURS
                if to not in after or found < after[to][0]:
                    after[to] = found, (text, letter)
            if silent is not None and (state not in after or cost + silent < after[state][0]):
                after[state] = cost + silent, text
        best, last = after, c
    _, text = min(((cost + (model[state * SYMBOLS] if state % SYMBOLS else 0), text) for state, (cost, text) in best.items()), key=lambda x: x[0])
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters)) or word


def disguised_spans(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """Words of letters that also have a look-alike, a separator before a letter or a letter three times over, and rows of single letters."""
    starts, ends, rows = find_words(data, offsets)
    letter, alike, apart = _LETTER[data], _ALIKE[data], _APART[data]
    odd = alike.copy()
    odd[:-1] |= apart[:-1] & letter[1:]
    odd[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    hits, letters = (np.concatenate([[0], np.cumsum(x)]) for x in (odd, letter))
    found = (hits[ends] > hits[starts]) & (letters[ends] > letters[starts])
    spans = list(zip(starts[found].tolist(), ends[found].tolist()))
    single = (ends - starts == 1) & (letter | alike | apart)[starts]
    # A row of letters ends with its text.
    first = np.flatnonzero(single & ~np.append(False, single[:-1] & (rows[1:] == rows[:-1]))[: len(single)])
    last = np.flatnonzero(single & ~np.append(single[1:] & (rows[1:] == rows[:-1]), False)[: len(single)])
    for a, b in zip(first, last):
        if b - a + 1 >= _SPACED and letters[ends[b]] > letters[starts[a]]:
            spans.append((int(starts[a]), int(ends[b])))
    return sorted(spans)


def restore_texts(part: pa.RecordBatch, model: Sequence[int], known: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of the batch's texts with every disguised word restored."""
    data, offsets = utf8(part.column("text"))
    if len(data) < 3:
        return data, offsets
    pieces, at, moved = [], 0, np.zeros(len(offsets), np.int64)
    raw = data.tobytes()
    for start, end in disguised_spans(data, offsets):
        if start < at:
            continue
        word = raw[start:end]
        restored = known.get(word)
        if restored is None:
            restored = restore_word(word.decode("utf-8", "replace"), model).encode()
            if len(known) > 200_000:
                known.clear()
            if len(word) <= _REMEMBERED:
                known[word] = restored
        pieces += raw[at:start], restored
        at = end
        moved[np.searchsorted(offsets, start, "right")] += len(restored) - (end - start)
    return np.frombuffer(b"".join([*pieces, raw[at:]]), np.uint8), offsets + np.cumsum(moved)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word of letters and of its beginnings."""
    letter = np.concatenate([[False], _LETTER[data], [False]])
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | cuts))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | cuts))
    rows = np.searchsorted(offsets, starts, "right") - 1
    buckets, where = [span_hashes(data, starts, ends)], [rows]
    for n in _BEGINNINGS:
        long = ends - starts > n
        buckets.append(mix(span_hashes(data, starts[long], starts[long] + n) + np.uint64(n)))
        where.append(rows[long])
    return (np.concatenate(buckets) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(where)


def fit_weights(sample: pd.DataFrame) -> np.ndarray:
    """Weight of each bucket and, last, the constant, from (label, buckets, counts) of labelled texts."""
    weights = np.zeros(BUCKETS + 1, np.float32)
    label = sample["label"].to_numpy(np.float64)
    if len(set(label)) < 2:
        weights[-1] = 5 if len(label) and label[0] == 1 else -5
        return weights
    some = sample[sample["buckets"].notna()]
    none = np.zeros(0, np.int32)
    rows = np.repeat(some.index.to_numpy(), [len(b) for b in some["buckets"]])
    names, bucket = np.unique(np.concatenate([none, *some["buckets"]]), return_inverse=True)
    value = np.log1p(np.concatenate([none, *some["counts"]]))
    w, bias = np.zeros(len(names)), math.log(label.mean() / (1 - label.mean()))
    speed_w, speed_b = np.full(len(names), 1e-8), 1e-8
    for _ in range(_STEPS):
        z = bias + np.bincount(rows, w[bucket] * value, len(label))
        error = (1 / (1 + np.exp(-z)) - label) / len(label)
        slope, slope_b = np.bincount(bucket, error[rows] * value, len(names)) + _PENALTY * w, error.sum()
        speed_w += slope**2
        speed_b += slope_b**2
        w = np.maximum(0, w - _RATE * slope / np.sqrt(speed_w))
        bias -= _RATE * slope_b / math.sqrt(speed_b)
    weights[names] = w
    weights[-1] = bias
    return weights


def telling_features(sample: DataFrame) -> pd.DataFrame:
    """(label, buckets, counts) of every text of a sample, with only the buckets that can tell toxic texts.

    These are the ones that toxic texts have clearly more often than others.  The
    cluster finds them, so the caller never holds all words of the sample.
    """
    stored = stored_once(sample.withColumn("row", F.monotonically_increasing_id()), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in stored.groupBy("label").count().collect()}
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    words = stored.select("row", "label", F.explode(F.arrays_zip("buckets", "counts")).alias("word")).select("row", "label", "word.*")
    telling = (
        words.groupBy("buckets").agg(toxic.alias("toxic"), clean.alias("clean"))
        .where((F.col("toxic") >= _LEAST_DOCUMENTS) & (F.col("toxic") * sizes.get(0, 0) > 2 * F.col("clean") * sizes.get(1, 0)))
    )
    kept = words.join(telling.select("buckets"), "buckets").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("buckets", "counts"))).alias("word"))
    rows = stored.select("row", "doc_id", "label").join(kept, "row", "left")
    found = rows.select("row", "doc_id", "label", F.col("word.buckets").alias("buckets"), F.col("word.counts").alias("counts")).toArrow().to_pandas()
    return found.sort_values(["doc_id", "row"], ignore_index=True)


def _scored(rows: DataFrame, key: StructField, documents: DataFrame, labels: DataFrame, bound: int) -> DataFrame:
    """``rows`` (key, text) as (key, score), under a model learned from ``documents`` and ``labels``."""
    model = documents.sparkSession.sparkContext.broadcast(letter_model(documents).tobytes())

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for part in portions(batches, "text"):
            bucket, row = word_features(*restore_texts(part, model.value, known))
            found, times = np.unique(row * BUCKETS + bucket, return_counts=True)
            ends = np.searchsorted(found, np.arange(part.num_rows + 1) * BUCKETS)
            cut = lambda x: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
            yield pa.record_batch([part.column("doc_id"), part.column("label").cast(pa.int32()), cut(found % BUCKETS), cut(times)], names=["doc_id", "label", "buckets", "counts"])

    sample = labelled_sample(documents, labels, bound).repartition(_TASKS)
    weights = fit_weights(telling_features(sample.mapInArrow(features, "doc_id long, label int, buckets array<int>, counts array<int>")))
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        w = shared.value
        for part in portions(batches, "text"):
            bucket, row = word_features(*restore_texts(part, model.value, known))
            told = w[bucket] > 0
            found, times = np.unique(row[told] * BUCKETS + bucket[told], return_counts=True)
            z = w[-1] + np.bincount(found // BUCKETS, w[found % BUCKETS] * np.log1p(times), part.num_rows)
            yield pa.record_batch([part.column(0), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], names=[key.name, "score"])

    return rows.mapInArrow(score, StructType([key, StructField("score", DoubleType())]))


def score_toxicity(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) of every document; ``predicted`` is 1 from a score of ``threshold`` on.

    Learns from at most ``bound`` labelled documents (doc_id, label; 1: toxic).
    Null and empty texts get the score of a text without telling words.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _scored(rows, rows.schema["doc_id"], documents, labels, bound).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents``, all columns, whose toxicity score is under ``threshold``."""
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"), F.col("text").cast("string").alias("text"))
    return _scored(rows, rows.schema["row"], documents, labels, bound).where(F.col("score") < threshold).select("row.*")
