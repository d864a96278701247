"""Text statistics, and quality rules learned from them as a decision list.

The rules are conjunctions of thresholds such as ``symbol_share >= 0.31 and
n_words >= 25``, learned by sequential covering: a rule grows by the condition
that gains most information, is pruned on rows held back from growing, and the
rows it covers are set aside before the next one.  The list becomes one ordered
Spark ``CASE`` expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowsift.llm.labelled import SAMPLE, labelled_sample
from flowsift.llm.text_arrays import code_points, find_words, mix, portions, span_hashes, utf8

SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_known_words", "n_lines"]
# The statistics that rules test, each a count and what it is divided by.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "known_word_share": ("n_known_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
# A rule must be right this often, on the rows it grew on and on those held back.
PRECISION = 0.97
_LEAST_COVERED = 8
_MOST_CONDITIONS = 4


def text_statistics(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """(``key``, the counts named in :data:`COUNTS`) of every whole text; a null text has only zeros.

    Words are runs of characters other than ASCII white space.  ``n_dup_lines``
    counts lines with a word that equal an earlier one, ``n_repeat_words`` the
    words in runs of eight that occur twice or more, ``n_known_words`` the words
    that occurred before in the text, ``n_lines`` lines with a word.
    """
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS.encode())] = True

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            n = part.num_rows
            data, offsets = utf8(part.column("text"))
            starts, ends, rows = find_words(data, offsets)
            per_row = lambda where: np.bincount(where, minlength=n)
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            chars = np.concatenate([[0], np.cumsum(code_points(data))])
            word_chars = np.bincount(rows, chars[ends] - chars[starts], n).astype(np.int64)
            words = span_hashes(data, starts, ends, fold=False)
            seen = _seen_before(words, rows)
            # Lines: cut at line feeds and at the ends of texts.
            breaks = np.flatnonzero(data == 10)
            line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
            line_starts = line_starts[line_starts < len(data)]
            line_ends = np.append(line_starts[1:], len(data))
            line_ends = line_ends - (data[line_ends - 1] == 10) if len(data) else line_ends
            full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
            line_starts, line_ends = line_starts[full], line_ends[full]
            line_rows = np.searchsorted(offsets, line_starts, "right") - 1
            again = _seen_before(span_hashes(data, line_starts, line_ends, fold=False), line_rows)
            columns = [per_row(rows), word_chars, total(symbols[data]), per_row(line_rows[again]), per_row(rows[_in_repeated_runs(words, rows)]), total((data >= 65) & (data <= 90)), per_row(rows[seen]), per_row(line_rows)]
            yield pa.record_batch([part.column(key), *(pa.array(c.astype(np.int64)) for c in columns)], names=[key, *COUNTS])

    chosen = documents.select(key, F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(measure, StructType([chosen.schema[key], *(StructField(c, LongType()) for c in COUNTS)]))


def _keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1)))


def _seen_before(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which items equal an earlier one of their row."""
    later = np.ones(len(hashes), bool)
    later[np.unique(_keys(hashes, rows), return_index=True)[1]] = False
    return later


def _in_repeated_runs(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which words lie in a run of :data:`WINDOW` words that occurs twice or more in their row."""
    n = len(words) - WINDOW + 1
    inside = np.zeros(len(words) + 1, np.int64)
    if n > 0:
        runs = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            runs = mix(runs + words[k : k + n])
        at = np.flatnonzero(rows[:n] == rows[WINDOW - 1 :])
        _, which, times = np.unique(_keys(runs[at], rows[at]), return_inverse=True, return_counts=True)
        at = at[times[which] > 1]
        np.add.at(inside, at, 1)
        np.add.at(inside, at + WINDOW, -1)
    return np.cumsum(inside[:-1]) > 0


@dataclass(frozen=True)
class Condition:
    """One threshold on one statistic."""

    name: str
    at_least: bool
    value: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        x = rows[self.name].to_numpy()
        return x >= self.value if self.at_least else x <= self.value

    def expression(self) -> Column:
        share = F.try_divide(*FEATURES[self.name])
        return share >= self.value if self.at_least else share <= self.value

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.at_least else '<='} {self.value:.4g}"


def _covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def _grow(rows: pd.DataFrame, bad: np.ndarray) -> list[Condition]:
    """Add the condition of highest information gain until the rule covers bad rows only."""
    rule: list[Condition] = []
    inside = np.ones(len(rows), bool)
    while len(rule) < _MOST_CONDITIONS and (~bad & inside).any():
        now = np.log2(bad[inside].mean())
        best, chosen = 0.0, None
        for name in FEATURES:
            x, y = rows[name].to_numpy()[inside], bad[inside]
            order = np.argsort(x, kind="stable")
            x, y = x[order], y[order]
            hits, n = np.cumsum(y), np.arange(1, len(y) + 1)
            cut = np.flatnonzero(x[1:] > x[:-1])
            for at_least in (False, True):
                p, t = (hits[-1] - hits[cut], len(y) - n[cut]) if at_least else (hits[cut], n[cut])
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where((p > 0) & (t >= _LEAST_COVERED), p * (np.log2(p / t) - now), 0)
                if len(gain) and gain.max() > best:
                    k = cut[gain.argmax()]
                    best, chosen = gain.max(), Condition(name, at_least, float((x[k] + x[k + 1]) / 2))
        if chosen is None:
            break
        rule.append(chosen)
        inside &= chosen.holds(rows)
    return rule


def _prune(rule: list[Condition], rows: pd.DataFrame, bad: np.ndarray) -> list[Condition]:
    """Drop last conditions while that makes the rule no worse on rows it has not seen."""

    def worth(some: list[Condition]) -> float:
        inside = _covered(some, rows)
        return ((bad & inside).sum() - (~bad & inside).sum()) / max(1, inside.sum())

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)))


def learn_rules(rows: pd.DataFrame, bad: np.ndarray) -> list[list[Condition]]:
    """An ordered list of rules; a row that any of them covers is bad. Every third row is held back for pruning."""
    rules: list[list[Condition]] = []
    held = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while (bad & left & ~held).sum() >= _LEAST_COVERED:
        grown = _grow(rows[left & ~held], bad[left & ~held])
        if not grown:
            break
        rule = _prune(grown, rows[left & held], bad[left & held]) if (left & held).any() else grown
        inside = _covered(rule, rows) & left
        if not inside.any() or bad[inside].mean() < PRECISION:
            rule = grown
            inside = _covered(rule, rows) & left
            if not inside.any() or bad[inside].mean() < PRECISION:
                break
        rules.append(rule)
        left &= ~inside
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> list[list[Condition]]:
    """Rules for bad documents from at most ``bound`` labelled ones (doc_id, label; 0: bad).

    Without labels of both kinds there are no rules, and every document is good.
    """
    sample = labelled_sample(documents, labels, bound)
    rows = text_statistics(sample.repartition(8)).select("doc_id", *(F.try_divide(*f).alias(n) for n, f in FEATURES.items())).toPandas()
    known = sample.select("doc_id", "label").toPandas().drop_duplicates("doc_id")
    rows = rows.merge(known, on="doc_id").dropna().sort_values(["doc_id"], kind="stable", ignore_index=True)
    return learn_rules(rows, rows["label"].to_numpy() == 0)


def passes(rules: list[list[Condition]]) -> Column:
    """The decision list over the columns of :func:`text_statistics`: the first rule that holds rejects."""
    verdict = None
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & F.coalesce(condition.expression(), F.lit(False))
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def base_failed() -> Column:
    """Texts of under 20 words, or with over 30 % of their words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge_documents(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> DataFrame:
    """(doc_id, statistics, base_failed, kept) of every document; ``kept`` is false if the base rule fails, else the learned rules' verdict."""
    verdict = passes(fit_rules(documents, labels, bound))
    return text_statistics(documents).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict)


def without_poor(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> DataFrame:
    """The rows of ``documents``, all columns, that :func:`judge_documents` keeps."""
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"), "text")
    return text_statistics(rows, "row").where(~base_failed() & passes(fit_rules(documents, labels, bound))).select("row.*")
