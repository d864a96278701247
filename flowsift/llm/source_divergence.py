"""How far the sources of a language differ in the words they use.

Every source has a smoothed probability for each term of its language, in whole
billionths.  Two sources differ by the chi-square-like sum of ``(p - q)^2 / q``
over all terms; a source's telling terms are those it uses more than its language.

The sum over all terms and all pairs of sources is not computed term by term.  Terms
that both sources lack add a constant, and most terms occur in few sources.  So each
term becomes a row of its sources' probabilities, in a fixed order of sources, and
the rows are inserted into frequent-pattern trees: terms with the same beginning
share its nodes, which count how many terms pass through them.  Each node then
corrects the sum once for each of its ancestors, for all its terms together.
Corrections add up, so any part of the rows can have a tree of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.llm.text_arrays import portions
from flowsift.session import stored_once

UNIT = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Entries that one task holds before it passes its counts or its tree on.
_HELD_TERMS = 400_000
_TREE_NODES = 200_000

# Letters stay (A-Z as a-z, and every byte of a character beyond ASCII); all else separates terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents that hold it, as partial sums."""

    def flush(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, docs) in held.items():
            size = len(total)
            terms = pa.array(list(total), pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), terms, pa.array(list(total.values()), pa.int64()), pa.array([docs[t] for t in total], pa.int64())],
                                  names=["lang", "source", "term", "n", "docs"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for part in portions(batches, "text"):
            for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                terms = text.translate(_LETTERS).split()
                total, docs = held.setdefault((lang, source), (Counter(), Counter()))
                total.update(terms)
                docs.update(set(terms))
            if sum(len(total) for total, _ in held.values()) > _HELD_TERMS:
                yield from flush(held)
                held = {}
        yield from flush(held)

    return documents.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _probability(n: str, total: str, terms: str) -> Column:
    return F.expr(f"1 + (cast({n} + 1 as decimal(28, 0)) * {UNIT}) div ({total} + {terms})")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class TermTree:
    """A frequent-pattern tree: paths of (source, probability) with the number of terms that take them."""

    def __init__(self) -> None:
        self.nodes: dict[tuple[int, int, int], int] = {}
        self.terms: list[int] = []
        self.sources: dict[str, int] = {}
        self.absent: list[int] = []

    def insert(self, path: list[tuple[str, int, int]], terms: int) -> None:
        """Add ``terms`` terms with the same ``path`` of (source, its probability of an absent term, its probability)."""
        parent = -1
        for name, absent, p in path:
            source = self.sources.setdefault(name, len(self.sources))
            if source == len(self.absent):
                self.absent.append(absent)
            node = self.nodes.setdefault((parent, source, p), len(self.terms))
            if node == len(self.terms):
                self.terms.append(0)
            self.terms[node] += terms
            parent = node

    def corrections(self) -> Iterator[tuple[str, str, int]]:
        """(source, other source, value): what the terms that both hold add to the sums that treat the two apart.

        Every node meets each of its ancestors once, for all terms below it.
        """
        parent, source, p = np.array(list(self.nodes), np.int64).reshape(-1, 3).T
        terms, absent, n = np.array(self.terms, np.int64), np.array(self.absent, np.int64), len(self.sources)
        sums = np.zeros(n * n, np.int64)
        node, up = np.arange(len(parent)), parent
        while (more := up >= 0).any():
            node, up = node[more], up[more]
            for a, b in ((node, up), (up, node)):
                p_absent, q_absent = absent[source[a]], absent[source[b]]
                joint = _gap(p[a], p[b]) - _gap(p[a], q_absent) - _gap(p_absent, p[b]) + _gap(p_absent, q_absent)
                np.add.at(sums, source[a] * n + source[b], joint * terms[node])
            up = parent[up]
        names = list(self.sources)
        for at in np.flatnonzero(sums).tolist():
            yield names[at // n], names[at % n], int(sums[at])


def _joint_corrections(paths: DataFrame) -> DataFrame:
    """(lang, source, item, value) from trees over parts of ``paths``; paths with the same beginning meet in one part."""

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, TermTree] = {}

        def results() -> pa.RecordBatch:
            rows = [(lang, *r) for lang, tree in trees.items() for r in tree.corrections()]
            columns = list(zip(*rows)) or [(), (), (), ()]
            return pa.record_batch([pa.array(c, pa.int64() if k == 3 else pa.string()) for k, c in enumerate(columns)], names=["lang", "source", "item", "value"])

        for batch in batches:
            for lang, path, terms in zip(*(batch.column(c).to_pylist() for c in ("lang", "path", "terms"))):
                trees.setdefault(lang, TermTree()).insert([(s["source"], s["absent"], s["p"]) for s in path], terms)
                if sum(len(t.terms) for t in trees.values()) > _TREE_NODES:
                    yield results()
                    trees.clear()
        yield results()

    return paths.repartitionByRange("lang", "path").mapInArrow(grow, "lang string, source string, item string, value long")


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``documents`` (lang, source, text).

    Part ``pair`` has a row for each other source of the language: how far the source's
    probabilities are from the other's, over all terms in at least ``least_documents``
    documents of the language.  Part ``term`` has the ``top`` terms that a source uses more than
    its language does.  Ranks start at 1, highest value first, ties by the item's bytes.

    Nulls count as empty text.  A source without terms has pairs but no terms; a
    language without kept terms has pairs of value 0; an empty table gives no rows.
    Sums fit a long because the probabilities of a source add up to about one.
    """
    plain = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Both sums below find a term's rows together.
    counts = count_terms(plain).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
    kept = stored_once(by_term.where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"))
    held = kept.select("lang", "term", "n_lang", F.inline("held"))
    groups = (
        plain.select("lang", "source").distinct()
        .join(held.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "total_lang")])
        .withColumn("absent", F.when(F.col("terms") > 0, _probability("0", "total", "terms")))
    )
    groups = stored_once(groups, "term-totals")

    used = held.join(groups, ["lang", "source"]).withColumns({"p": _probability("n", "total", "terms"), "q": _probability("n_lang", "total_lang", "terms")})
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence("p", "q").alias("value"))
    telling = telling.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    # Small sources first: their few different counts make for shared beginnings.
    path = F.array_sort(F.collect_list(F.struct("total", "source", "absent", "p")))
    paths = stored_once(used.groupBy("lang", "term").agg(path.alias("path")).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")), "term-paths")
    single = paths.select("lang", F.col("terms").alias("n"), F.inline("path")).groupBy("lang", "source", "absent", "p").agg(F.sum("n").alias("n"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"), "terms")
    pairs = groups.select("lang", "source", "absent").join(others, "lang").where("source <> item")
    lone = single.join(others, "lang").where("source <> item")
    value = F.coalesce(_divergence("absent", "other") * F.col("terms"), F.lit(0))
    parts = (
        pairs.select("lang", "source", "item", value.alias("value"))
        .unionByName(lone.select("lang", "source", "item", (F.col("n") * (_divergence("p", "other") - _divergence("absent", "other"))).alias("value")))
        .unionByName(lone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("n") * (_divergence("other", "p") - _divergence("other", "absent"))).alias("value")))
        .unionByName(_joint_corrections(paths))
    )
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    apart = summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return apart.unionByName(telling)
