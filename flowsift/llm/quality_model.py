"""Classify document quality by attention-based multiple-instance learning.

A document is a bag of passages of :data:`PASSAGE` words, and only the document
has a label.  Every passage is encoded by what its characters and words are
like.  A gated attention layer learns which passages decide, and the mean of
the passages under those weights is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.labelled import labelled_sample, sample_features
from flowsift.llm.text_arrays import find_words, mix, portions, span_hashes, utf8

PASSAGE = 64
# Labelled documents to learn from, at most.
SAMPLE = 4_000
_HIDDEN = 16
_STEPS, _RATE, _PENALTY = 200, 0.02, 1e-4

# Kinds of characters counted in a passage: capitals, other letters, digits, sentence marks, exclamation marks, bars and brackets, other ASCII signs.
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:?'\"-", "!", "|<>[]{}()\\/=_", "#*$%&@^~+`")
_KIND = np.full(256, 1)
_KIND[:33] = len(_KINDS)
for _k, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _k
# Shares of the kinds, then: new words, words like the one before, word length, words in the passage.
WIDTH = len(_KINDS) + 4


def encode_passages(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A row of :data:`WIDTH` numbers for every passage of every text, and the text it is from."""
    data, offsets = utf8(part.column("text"))
    starts, ends, rows = find_words(data, offsets)
    if not len(starts):
        return np.zeros((0, WIDTH), np.float32), np.zeros(0, np.int64)
    first = np.searchsorted(rows, rows)
    place = (np.arange(len(rows)) - first) // PASSAGE
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (place[1:] != place[:-1])])
    begins = np.flatnonzero(new)
    passage = np.cumsum(new) - 1
    n = len(begins)
    sizes = np.diff(np.append(begins, len(rows)))
    # The bytes from a passage's first word to its last one.
    last = ends[np.append(begins[1:], len(rows)) - 1]
    of_byte = np.repeat(np.arange(n), last - starts[begins])
    inside = np.concatenate([data[a:b] for a, b in zip(starts[begins].tolist(), last.tolist())])
    kinds = np.bincount(of_byte * (len(_KINDS) + 1) + _KIND[inside], minlength=n * (len(_KINDS) + 1)).reshape(n, -1)[:, : len(_KINDS)]
    words = span_hashes(data, starts, ends)
    distinct = np.unique(mix(words + mix(passage.astype(np.uint64))), return_index=True)[1]
    same = np.concatenate([[False], (words[1:] == words[:-1]) & ~new[1:]])
    length = np.bincount(passage, ends - starts, n)
    columns = [*(kinds / np.maximum(1, kinds.sum(1, keepdims=True))).T, np.bincount(passage[distinct], minlength=n) / sizes, np.bincount(passage[same], minlength=n) / sizes, np.log1p(length / sizes), np.log1p(sizes)]
    return np.stack(columns, 1).astype(np.float32), rows[begins]


class AttentionModel:
    """Gated attention over passages: ``softmax(w . (tanh(V h) * sigmoid(U h)))`` weighs the encoded passages h."""

    def __init__(self) -> None:
        rng = np.random.default_rng(7)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.spread = np.zeros(WIDTH), np.ones(WIDTH)
        # Encoder E, attention V, U and w, output c; the last entry is the constant.
        self.p = {"E": draw(WIDTH, _HIDDEN), "V": draw(_HIDDEN, _HIDDEN), "U": draw(_HIDDEN, _HIDDEN), "w": draw(_HIDDEN), "c": np.zeros(_HIDDEN), "b": np.zeros(1)}

    def forward(self, passages: np.ndarray, bag: np.ndarray, n: int) -> dict[str, np.ndarray]:
        """Every layer's values; ``bag`` is the sorted document number of each passage."""
        p, x = self.p, (passages - self.mean) / self.spread
        h = np.tanh(x @ p["E"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        s = np.exp(np.clip((t * g) @ p["w"], -30, 30))
        a = s / np.bincount(bag, s, n)[bag]
        z = np.stack([np.bincount(bag, a * h[:, k], n) for k in range(_HIDDEN)], 1)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))}

    def fit(self, passages: np.ndarray, bag: np.ndarray, label: np.ndarray) -> "AttentionModel":
        """Gradient descent (Adam) on the documents' log-loss."""
        n = len(label)
        if len(set(label.tolist())) < 2:
            self.p["b"][:] = 5 if n and label[0] == 1 else -5 if n else 0
            return self
        self.mean, self.spread = passages.mean(0), passages.std(0) + 1e-3
        p = self.p
        m, v = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))
        for step in range(1, _STEPS + 1):
            f = self.forward(passages, bag, n)
            error = (f["p"] - label) / n
            to_z = np.outer(error, p["c"])[bag]
            gain = (to_z * f["h"]).sum(1)
            score = f["a"] * (gain - np.bincount(bag, f["a"] * gain, n)[bag])
            gated = np.outer(score, p["w"])
            to_t, to_g = gated * f["g"] * (1 - f["t"] ** 2), gated * f["t"] * f["g"] * (1 - f["g"])
            to_h = (f["a"][:, None] * to_z + to_t @ p["V"].T + to_g @ p["U"].T) * (1 - f["h"] ** 2)
            slope = {"E": f["x"].T @ to_h, "V": f["h"].T @ to_t, "U": f["h"].T @ to_g, "w": (f["t"] * f["g"]).T @ score, "c": f["z"].T @ error, "b": error.sum(keepdims=True)}
            for k, g in slope.items():
                g = g + _PENALTY * p[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                p[k] = p[k] - _RATE * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self


def score_quality(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, predicted) of every document; ``predicted`` is 1 from a score of ``threshold`` on.

    Learns from at most ``bound`` labelled documents (doc_id, label; 1: good).
    Texts without words have no passage, so only the model's constant scores them.
    """

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            passages, rows = encode_passages(part)
            ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
            found = pa.array([passages[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.record_batch([part.column("doc_id"), part.column("label").cast(pa.int32()), found], names=["doc_id", "label", "passages"])

    model = fit_quality(sample_features(labelled_sample(documents, labels, bound), features, "doc_id long, label int, passages binary"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            p = model.forward(*encode_passages(part), part.num_rows)["p"]
            yield pa.record_batch([part.column("doc_id"), pa.array(p), pa.array((p >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(score, "doc_id long, score double, predicted int")


def fit_quality(sample: pd.DataFrame) -> AttentionModel:
    """A model from (label, passages) of labelled documents; those without a passage teach nothing."""
    sample = sample[sample["passages"].str.len() > 0]
    bags = [np.frombuffer(x, "<f4").reshape(-1, WIDTH) for x in sample["passages"]]
    if not bags:
        return AttentionModel()
    return AttentionModel().fit(np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags]), sample["label"].to_numpy(np.float64))
