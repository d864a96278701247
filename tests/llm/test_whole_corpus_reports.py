"""Exact copies, vector clusters and source differences against plain versions that compare everything."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pytest

from flowsift.llm import exact_dedup, pivot_clustering, queries, source_divergence
from flowsift.session import ship_package

DOCUMENTS = "doc_id long, text string, lang string, source string, shared string, total int, row string"
# Made-up rows: nulls in every column, equal texts under other spaces, one prefix with two ends, repeated rows and ids, clashing column names.
LONG = "same beginning " * 40
ODD = [
    (1, None, None, None, "a", 1, "r"), (2, "", "en", "web", None, None, None), (3, " \n", "en", "web", "", 0, ""), (4, "\t", "en", "book", "", 0, ""),
    (5, LONG + "end a", "en", "web", "", 0, ""), (6, LONG + "end b", "en", "book", "", 0, ""), (7, LONG.replace(" ", "\r\n") + "end b", "en", "web", "", 0, ""),
    (8, "Twice, twice", "fr", "web", "", 0, ""), (8, "Twice, twice", "fr", "web", "", 0, ""), (8, "other", "fr", "mail", "", 0, ""), (None, "other", "fr", "web", "", 0, ""),
    (None, "nameless", "fr", "web", "", 0, ""), (None, "nameless", "fr", None, "", 0, ""), (9, "é É straße x other", "fr", "mail", "", 0, ""), (10, "x" * 200_000, "de", "web", "", 0, ""),
]


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture(scope="module", params=["odd rows", "empty", "odd", "sf0.01"])
def documents(request, spark):
    if " " in request.param or request.param == "empty":
        return spark.createDataFrame(ODD if " " in request.param else [], DOCUMENTS)
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], request.param, "documents.parquet"))


@pytest.mark.parametrize("hash_all", [True, False])
def test_exact_copies_are_the_equal_texts(documents, hash_all, monkeypatch):
    if not hash_all:
        monkeypatch.setattr(exact_dedup, "BITMAP_BITS", 1 << 15)  # a crowded bitmap only costs more hashes
    groups = collections.defaultdict(list)
    for r in documents.select("doc_id", "text").collect():
        groups[re.sub("[\x20\x09-\x0d]+", " ", r.text or "")].append(r.doc_id)
    want = collections.Counter()
    for text, ids in groups.items():
        stays = min((i for i in ids if i is not None), default=None)
        want.update((i, stays, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    got = exact_dedup.exact_copies(documents, hash_all).collect()
    named = {(r[0], r[1], r[2], r[3]) for r in want.elements()}
    if hash_all:
        assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    else:
        assert all((r.doc_id, r.keep_id, r.group_size) in {n[:3] for n in named} for r in got) and len(got) == sum(want.values())
        assert all(r.text_sha256 for r in got if r.group_size > 1)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_exact_copies_of_a_large_group_and_many_small_ones(spark):
    rows = [(i, "copied" if i % 3 == 0 else f"text {i // 2}") for i in range(6000)]
    got = exact_dedup.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = collections.defaultdict(list)
    for i, text in rows:
        texts[text].append(i)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == sorted((i, min(texts[t]), len(texts[t]), i == min(texts[t])) for i, t in rows)


def plain_clusters(vectors, clusters, rounds):
    """Whole-number k-means that measures every distance."""
    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in vectors if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    start = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in start[:clusters]]
    x = np.array([v for _, v in kept], object).reshape(-1, 64)

    def nearest():
        squares = np.stack([((x - np.array(c, object)) ** 2).sum(1) for c in centroids], 1)
        return [min(range(len(centroids)), key=lambda c: (row[c], c)) for row in squares], squares

    for _ in range(rounds):
        best, _ = nearest()
        for c in set(best):
            members = x[[b == c for b in best]]
            centroids[c] = [int(t) // len(members) for t in members.sum(0)]
    best, squares = nearest()
    return [(i, b, min(int(s[b]), (1 << 63) - 1)) for (i, _), b, s in zip(kept, best, squares)], centroids


def odd_vectors():
    rng = np.random.default_rng(4)
    good = [(i, rng.normal(size=64).round(2).tolist()) for i in range(60)]
    bad = [(60, None), (61, []), (62, [1.0] * 63), (63, [None] + [1.0] * 63), (64, [float("nan")] * 64), (65, [float("inf")] * 64)]
    return [*good, *bad, good[0], (None, good[1][1]), (66, [1e12] * 64), (67, [-1e12] * 64), (68, [0.0] * 64)]


@pytest.mark.parametrize("source", ["made up", "few", "sf0.01", "odd"])
def test_clusters_equal_those_of_all_distances(spark, source):
    if source in ("made up", "few"):
        table = spark.createDataFrame(odd_vectors() if source == "made up" else odd_vectors()[:3], "vec_id long, embedding array<double>")
    else:
        table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], source, "embeddings.parquet"))
    clusters = 12 if source == "made up" else 40
    found, centroids = pivot_clustering.cluster_vectors(table, clusters=clusters)
    want, final = plain_clusters([tuple(r) for r in table.select("vec_id", "embedding").collect()], clusters, 5)
    assert centroids == final
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(want)


def test_pivots_spare_distances():
    """Separate groups of vectors: the pivot table rules most centroids out."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (30, 16))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-20, 20, (1500, 16))
    pivots = pivot_clustering.choose_pivots(centres)
    table = np.sqrt(((vectors[:, None] - pivots[None]) ** 2).sum(2).astype(float))
    best, distance, computed = pivot_clustering.nearest_centroids(vectors, table, centres, pivots)
    squares = ((vectors[:, None] - centres[None]) ** 2).sum(2)
    assert (best == squares.argmin(1)).all() and (distance == squares.min(1)).all()
    assert computed < squares.size / 5


def test_no_vectors_give_no_clusters(spark):
    found, centroids = pivot_clustering.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>"))
    assert not found.collect() and not centroids


def plain_differences(rows, least=3, top=200):
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs, counts = collections.defaultdict(collections.Counter), collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    for lang, source, text in rows:
        found = [t.translate(fold) for t in terms.findall(text or "")]
        docs[lang or ""].update(set(found))
        counts[lang or ""][source or ""].update(found)
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum(sources.values(), collections.Counter())

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // total for t in kept}

        p, q = {s: share(c) for s, c in sources.items()}, share(whole)
        gap = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            telling = [(-gap(p[s][t], q[t]), t.encode(), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return out


@pytest.mark.parametrize("nodes", [source_divergence._TREE_NODES, 7])
def test_source_differences_equal_sums_over_all_terms(documents, nodes, monkeypatch):
    monkeypatch.setattr(source_divergence, "_TREE_NODES", nodes)  # trees of any size give the same sums
    least = 1 if "shared" in documents.columns else 3
    want = plain_differences([tuple(r) for r in documents.select("lang", "source", "text").collect()], least)
    got = [tuple(r) for r in source_divergence.source_divergence(documents, least).collect()]
    assert sorted(got) == sorted(want)


def test_shared_beginnings_share_nodes():
    tree = source_divergence.TermTree()
    tree.insert([("a", 1, 5), ("b", 1, 9), ("c", 1, 4)], 3)
    tree.insert([("a", 1, 5), ("b", 1, 9)], 2)
    tree.insert([("a", 1, 5), ("b", 1, 8)], 1)
    assert tree.terms == [6, 5, 3, 1]


def test_registered_results_add_up(spark, tables_dir):
    clusters = queries.vector_clusters(spark, tables_dir).toPandas()
    assert clusters.groupby("cluster").distance.sum().to_dict() == clusters.groupby("cluster").cluster_inertia.first().to_dict()
    assert set(clusters.inertia) == {clusters.distance.sum()}
    _, centroids = plain_clusters([tuple(r) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding").collect()], 40, 5)
    named = {i: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for i, c in enumerate(centroids)}
    assert all(named[c] == s for c, s in zip(clusters.cluster, clusters.centroid_sha256))
    copies = queries.exact_copies(spark, tables_dir)
    assert copies.where("text_sha256 is null").count() == 0 and copies.count() == spark.read.parquet(f"{tables_dir}/documents.parquet").count()
