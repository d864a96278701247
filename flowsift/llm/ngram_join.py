"""Link documents whose sets of word n-grams are similar, by a grouped prefix join.

Two sets with a Jaccard similarity of at least t share one of their first
``n - ceil(t * n) + 1`` members under any order that both follow.  The order
here puts n-grams with a rare word first (word counts come from a fixed-size
sketch over all documents), so prefixes hold what is peculiar to a document.

1. Documents with the same set are one from here on, and documents with the
   same size and prefix are one *group*.
2. Groups that share an n-gram of their prefixes, and are of sizes and positions
   that leave room for enough others, are connected; connected groups form a
   *family*.  Every similar pair lies within one family.
3. Families are expanded to their documents, in blocks, and every pair of
   documents in a family is verified exactly.

Nothing is dropped, and no step lists the pairs of a group: a block reports one
row per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.counters import corpus_counts
from flowsift.llm.text_arrays import find_words, mix, portions, row_bounds, sorted_groups, span_hashes, utf8
from flowsift.operators.graph import connected_components
from flowsift.session import run_folder, stored_once

COUNTERS = 1 << 20
# Groups that share one n-gram are compared pair by pair up to this number.
SHORT_RUN = 32
# A block of a family holds about so many documents at most, and so many n-grams.
BLOCK = 512
BLOCK_NGRAMS = 1 << 20
# Families are dealt to so many tasks each while they are cut into blocks.
_SPREAD = 64
_COLUMNS = 2048
# Bits that tell which documents a join needs; with so many, few others are taken along.
MARKS = 1 << 26
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def word_levels(documents: DataFrame) -> np.ndarray:
    """For each of :data:`COUNTERS` word hashes, eight times the binary logarithm of its count in all texts."""

    def count(part: pa.RecordBatch) -> np.ndarray:
        data, offsets = utf8(part.column("text"))
        starts, ends, _ = find_words(data, offsets)
        return np.bincount(span_hashes(data, starts, ends) & np.uint64(COUNTERS - 1), minlength=COUNTERS)

    return np.minimum(255, np.round(8 * np.log2(1 + corpus_counts(documents, count, COUNTERS)))).astype(np.uint8)


def shingle_sets(part: pa.RecordBatch, words: int, levels: np.ndarray | None = None) -> list[np.ndarray]:
    """Each row's distinct ``words``-word shingles as sorted 64-bit numbers, those with a rare word first.

    A text with fewer words is one shingle as a whole; without words there is none.
    """
    data, offsets = utf8(part.column("text"))
    starts, ends, rows = find_words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    level = levels[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)] if levels is not None else np.zeros(len(hashes), np.uint8)
    n = max(0, len(hashes) - words + 1)
    sums, least = np.zeros(n, np.uint64), np.full(n, 255, np.uint8)
    for k in range(words):
        sums += hashes[k : k + n] * _PLACES[k]
        np.minimum(least, level[k : k + n], out=least)
    shingles = (mix(sums) >> np.uint64(8)) | (least.astype(np.uint64) << np.uint64(56))
    bounds = row_bounds(rows, part.num_rows)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(shingles[a : b - words + 1]))
        elif b > a:
            whole = mix((hashes[a:b] * _PLACES[: b - a]).sum(keepdims=True) + _PLACES[words + b - a])
            sets.append((whole >> np.uint64(8)) | (level[a:b].min().astype(np.uint64) << np.uint64(56)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(documents: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, group, prefix) of every document; the set's two keys make up 128 bits."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, group long, prefix array<long>"

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            sets = shingle_sets(part, words, levels)
            n = np.array([len(s) for s in sets], np.int64)
            prefixes = [s[: len(s) - -(-percent * len(s) // 100) + 1] if len(s) else s for s in sets]
            total = lambda s, seed: mix(s ^ np.uint64(seed)).sum(dtype=np.uint64)
            keys = [np.array([total(s, seed) for s in x], np.uint64) for x, seed in ((sets, 1), (sets, 2), (prefixes, 3))]
            group = mix(keys[2] + n.astype(np.uint64))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            flat = np.concatenate([*prefixes, np.zeros(0, np.uint64)]).view(np.int64)
            columns = [part.column("doc_id"), pa.array(n), *(pa.array(k.view(np.int64)) for k in (*keys[:2], group)), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "group", "prefix"])

    return _texts(documents).mapInArrow(sign, schema)


def _needed(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The least common n-grams of similar sets of these sizes."""
    return -(-percent * (n + m) // (100 + percent))


def _run_links(run: np.ndarray, n: np.ndarray, at: np.ndarray, group: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of groups in rows sorted by run (one n-gram's groups) and size.

    In a short run every pair is tried: if this is their first common n-gram, at
    most what follows it in both can be common too.  In a long run each group is
    linked to the next larger one, unless they differ too much in size for any
    pair across that gap.
    """
    starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    length = np.repeat(np.diff(np.append(starts, len(run))), np.diff(np.append(starts, len(run))))
    found = []
    several = np.flatnonzero(length > 1)
    for k in range(1, SHORT_RUN):
        several = several[several + k < len(run)]
        several = several[run[several] == run[several + k]]
        if not len(several):
            break
        x, y = several, several + k
        close = 100 * n[x] >= percent * n[y]
        first = np.minimum(n[x] - at[x], n[y] - at[y]) >= _needed(n[x], n[y], percent)
        wanted = close & np.where(length[x] > SHORT_RUN, k == 1, first)
        found.append(np.stack([group[x][wanted], group[y][wanted]]))
    pairs = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
    return np.unique(np.sort(pairs[:, pairs[0] != pairs[1]], 0), axis=1)


def prefix_links(signed: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) that connect all groups which may hold similar sets, through common n-grams of their prefixes."""

    def one_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(np.unique(batch.column("group").to_numpy(), return_index=True)[1]))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4  # the last run, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.concatenate([h, batch.column(c).to_numpy().astype(np.int64)]) for h, c in zip(held, ("token", "n", "at", "group"))]
            begin = int(np.argmax(rows[0] == rows[0][-1]))
            # Of a long run only its end matters to what follows.
            keep = max(begin, len(rows[0]) - SHORT_RUN - 1)
            held = [r[keep:] for r in rows]
            yield table(_run_links(*(r[: begin if keep == begin else len(r)] for r in rows), percent))
        yield table(_run_links(*held, percent))

    def table(pairs: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    lists = signed.where("n_shingles > 0").select("group", F.col("n_shingles").cast("int").alias("n"), "prefix")
    postings = lists.mapInArrow(one_each, lists.schema).select("group", "n", F.posexplode("prefix").alias("at", "token"))
    return postings.repartition("token").sortWithinPartitions("token", "n").mapInArrow(link, "a long, b long").distinct()


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Which sets of ``left`` are similar to which of ``right`` (or of ``left``), by exact intersection sizes."""
    sets = left + (right or [])
    n = np.array([len(s) for s in sets], np.float64)
    row = np.repeat(np.arange(len(sets)), n.astype(np.int64))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    split = len(left) if right else 0
    common = np.zeros((len(left), len(sets) - split))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [at, at + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        common += has[: len(left)] @ has[split:].T
    return 100 * common >= percent * (n[: len(left), None] + n[None, split:] - common)


def _verify(words: int, percent: int):
    """Per cell of a family: every document's links in it, and a link to the first document it hangs together with."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, ["family", "i", "j"]):
            sets = [s for part in portions(cell.to_batches(), "text") for s in shingle_sets(part, words)]
            ids, copies, block = (cell.column(c).to_numpy() for c in ("doc_id", "copies", "block"))
            i, j = cell.column("i")[0].as_py(), cell.column("j")[0].as_py()
            a = np.flatnonzero(block == i)
            b = a if i == j else np.flatnonzero(block == j)
            if not len(a) or not len(b):
                continue
            linked = similar_pairs([sets[k] for k in a], None if i == j else [sets[k] for k in b], percent)
            if i == j:
                np.fill_diagonal(linked, False)
            counts = np.zeros(len(ids), np.int64)
            counts[a] += linked @ copies[b]
            if i != j:
                counts[b] += linked.T @ copies[a]
            # The least position reached by links, spread until it settles.
            root = np.arange(len(ids))
            while True:
                to_a = np.where(linked, root[b][None, :], len(ids)).min(1)
                to_b = np.where(linked, root[a][:, None], len(ids)).min(0)
                new = root.copy()
                np.minimum.at(new, a, to_a)
                np.minimum.at(new, b, to_b)
                new = new[new]
                if (new == root).all():
                    break
                root = new
            yield pa.record_batch([pa.array(ids), pa.array(ids[root]), pa.array(counts)], names=["doc_id", "root", "links"])

    return check


def with_marks(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``marked``: true if ``column`` is among the one column of ``ids``, and for very few others.

    A join with ``ids`` then needs to shuffle only the marked rows, not every text.  The
    marks take 8 MB at most, however many ids there are.
    """
    place = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(MARKS)) + 1
    found = place(F.col(ids.columns[0]))
    bits = ids.groupBy(F.bitmap_bucket_number(found).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(found)).alias("_bits"))
    at = F.bitmap_bit_position(place(F.col(column)))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(place(F.col(column))) == F.col("_bucket"), "left").select(*rows.columns, marked.alias("marked"))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every document.

    Two documents link when their sets of ``words``-word shingles (ASCII letters
    folded) have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest doc_id that links reach; ``n_links`` counts
    direct links.  Texts without words link with nothing.  Rows without a doc_id
    are returned unlinked, with a null component_id; of rows that share a doc_id,
    each is returned.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "similar-documents")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(signatures(documents, words, percent, word_levels(documents)), "signatures")
    sets = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.min("group").alias("group"), F.min("n_shingles").alias("n")),
        "sets",
    )
    links = stored(prefix_links(signed.where("doc_id is not null"), percent), "prefix-links")
    groups = links.select(F.col("a").alias("v")).union(links.select(F.col("b").alias("v"))).distinct()
    both = links.union(links.select("b", "a"))
    family = connected_components(groups, both).select(F.col("ip").alias("group"), F.col("component").alias("found"))
    share = F.pmod(F.xxhash64("rep"), F.lit(_SPREAD)).alias("share")
    members = sets.join(family, "group", "left").select("rep", "copies", "n", F.coalesce("found", "group").alias("family"), share)
    shares = members.groupBy("family", "share").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("n"))
    families = shares.groupBy("family").agg(F.sum("size").alias("size"), F.sum("n").alias("ngrams"), F.collect_list("share").alias("shares"))
    sizes = families.where("size > 1").select("family", "size", "ngrams", F.explode("shares").alias("share"))
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK), F.least("size", F.ceil(F.col("ngrams") / BLOCK_NGRAMS))).cast("int")
    placed = stored(
        members.join(sizes, ["family", "share"])
        .withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("rep", "copies", "family", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")),
        "placed",
    )
    needed = with_marks(_texts(documents).where("doc_id is not null"), "doc_id", placed.select("rep")).where("marked").drop("marked")
    texts = needed.join(placed, F.col("doc_id") == F.col("rep")).drop("rep")
    checked = stored(
        texts.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "doc_id").mapInArrow(_verify(words, percent), "doc_id long, root long, links long"),
        "checked",
    )
    edges = checked.where("doc_id != root").select(F.col("doc_id").alias("a"), F.col("root").alias("b")).distinct()
    vertices = edges.select(F.col("a").alias("v")).union(edges.select(F.col("b").alias("v"))).distinct()
    component = connected_components(vertices, edges.union(edges.select("b", "a"))).select(F.col("ip").alias("rep"), "component")
    counted = checked.groupBy(F.col("doc_id").alias("rep")).agg(F.sum("links").alias("links"))
    result = sets.join(counted, "rep", "left").join(component, "rep", "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("found"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    known = F.col("doc_id").isNotNull()
    return signed.drop("group", "prefix").join(result, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(known, F.coalesce("found", "doc_id")).alias("component_id"), F.when(known, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links")
    )


def one_per_component(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stay when each group of near copies keeps one, that of smallest doc_id; all columns are kept.

    Every row counts as a document of its own: of rows that share a doc_id, equal
    and similar texts leave one and others stay.  A row without a doc_id stays only
    if its group has none with one.  Texts without words all stay.
    """
    row = F.struct(*(documents[c] for c in documents.columns)).alias("row")
    numbered = stored_once(documents.select(row, F.monotonically_increasing_id().alias("number")), "numbered-documents")
    texts = numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))
    linked = similar_documents(texts, words, percent).where("n_links > 0").select(F.col("doc_id").alias("number"), "component_id")
    linked = stored_once(linked, "linked-documents")
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id").cast("long"), "number")
    first = linked.join(numbered.select("number", order.alias("place")), "number").groupBy("component_id").agg(F.min("place").alias("place"))
    copies = stored_once(linked.join(first.select("place.number"), "number", "left_anti").select("number"), "near-copies")
    marked = with_marks(numbered, "number", copies)
    return marked.where("not marked").select("row.*").unionByName(marked.where("marked").join(copies, "number", "left_anti").select("row.*"))
