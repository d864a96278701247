"""Operators over whole tables and over odd rows, against plain brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from flowsift.llm import bpe_text, chat_format, html_extract, language_id, ngram_join, packing, quality_model, quality_rules, queries, toxicity, vector_search
from flowsift.session import ship_package

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCUMENTS = "doc_id long, text string, lang string, score string"
# Made-up rows: null, empty and very long texts, no letters, ties, repeated rows, foreign letters and a column whose name an operator also uses.
ODD = [
    (1, None, None, "a"), (2, "", "en", None), (3, " \n\t ", "en", "b"), (4, "12 34 !!", None, "c"), (5, "One two", "en", "d"), (5, "One two", "en", "d"),
    (6, "one  TWO", "en", "e"), (7, "straße <|endoftext|> 日本語 é \x1c it's", "de", "f"), (8, "word " * 60_000, "en", "g"), (None, "no id here", "en", "h"),
    (9, "x" * 200_000, "en", "i"), (10, "a b c d e f g h a b c d e f g h\nz\n\nz\r\nz", "fr", "j"),
]


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture(scope="module", params=["odd rows", "odd", "sf0.01"])
def documents(request, spark):
    if request.param == "odd rows":
        return spark.createDataFrame(ODD, DOCUMENTS)
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], request.param, "documents.parquet"))


def texts(documents):
    return [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]


def tokenizer(name):
    return queries.tokenizer_path(name)


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_packing_holds_every_token_once(documents):
    packed = packing.pack_documents(documents, tokenizer("word_bpe_49k.json")).toPandas()
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = collections.defaultdict(dict)
    for p in packed.itertuples():
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length
        pieces[None if math.isnan(p.doc_id) else int(p.doc_id)].setdefault(p.start, []).append(ids)
    once = dict(texts(documents))
    for doc_id, text in once.items():
        copies = sum(d == doc_id for d, _ in texts(documents)) if len(once) < 20 else 1
        if copies == 1:
            got = np.concatenate([pieces[doc_id][k][0] for k in sorted(pieces[doc_id])])
            assert got.tolist() == library.encode(text or "", add_special_tokens=False).ids + [packing.SEPARATOR]
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        used = int(group["length"].sum())
        assert group["offset"].tolist() == [0, *np.cumsum(group["length"])[:-1]]
        assert used == packing.CAPACITY or used & (used - 1) == 0 and used < packing.CAPACITY


def test_word_ids_of_all_letters():
    """Every letter, alone and after another, before signs and in contractions; some lower-case to two characters."""
    with open(tokenizer("word_bpe_49k.json"), "rb") as f:
        encoder = packing.WordEncoder(f.read(), packing.SEPARATOR)
    letters = [c for c in map(chr, range(1, 0x30000)) if c.isalpha()]
    texts = [f"{c}, a{c}. {c}b'{c} {c}## {c}'s" for c in letters] + ["CUMHURİYETİ, İ.", "it's 'll we'", "a\tb,\r\n,c", "<|endoftext|>,", ""]
    ids, bounds = encoder.encode(pa.array([*texts, None]))
    want = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode_batch_fast([*texts, ""], add_special_tokens=False)
    assert all(ids[bounds[i] : bounds[i + 1]].tolist() == [*w.ids, packing.SEPARATOR] for i, w in enumerate(want))


def test_known_words_stay_few():
    """A stream of ever new words (made up for the test) does not fill the worker's memory."""
    with open(tokenizer("word_bpe_49k.json"), "rb") as f:
        encoder = packing.WordEncoder(f.read(), packing.SEPARATOR)
    words = map("".join, itertools.product("abcdefghijklmnopqrst", repeat=5))
    for _ in range(7):
        encoder.encode(pa.array([" ".join(itertools.islice(words, 80_000))]))
        assert len(encoder.known) < 400_000


def test_first_fit_decreasing_equals_a_plain_scan():
    sizes = np.random.default_rng(3).integers(1, 101, 300)
    bins, room = [], []
    for i in sorted(range(300), key=lambda i: -sizes[i]):
        at = next((k for k, free in enumerate(room) if free >= sizes[i]), len(bins))
        if at == len(bins):
            bins.append([])
            room.append(100)
        bins[at].append(i)
        room[at] -= sizes[i]
    assert packing.first_fit_decreasing(sizes, 100) == bins


def test_bpe_equals_the_library_and_decodes(documents):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    given = collections.Counter()
    for doc_id, text in texts(documents):
        ids = library.encode(text or "", add_special_tokens=False).ids
        given[doc_id, len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert collections.Counter((r[0], r[1], bytes(r[2]), r[3]) for r in bpe_text.encode_and_decode(documents, tokenizer("byte_bpe_50k.json")).collect()) == given


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_linked_documents_equal_brute_force(documents, words, percent):
    sets, where = {}, collections.defaultdict(list)
    for n, (_, text) in enumerate(texts(documents)):
        found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[n] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
        for s in sets[n]:
            where[s].append(n)
    ids = [d for d, _ in texts(documents)]
    component, links = list(range(len(ids))), collections.Counter()

    def find(x):
        while component[x] != x:
            x = component[x]
        return x

    for n in sets:
        for m, common in collections.Counter(m for s in sets[n] for m in where[s] if m < n).items():
            if None not in (ids[n], ids[m]) and 100 * common >= percent * (len(sets[n]) + len(sets[m]) - common):
                links[n] += 1
                links[m] += 1
                component[find(n)] = find(m)
    least = {}
    for n, d in enumerate(ids):
        if d is not None:
            least[find(n)] = min(d, least.get(find(n), d))
    expected = collections.Counter((ids[n], len(sets[n]), None if ids[n] is None else least[find(n)], links[n]) for n in sets)
    assert rows(ngram_join.similar_documents(documents, words, percent)) == expected


@pytest.mark.parametrize("limit, value", [("BLOCK", 7), ("BLOCK_NGRAMS", 200)])
def test_large_family_in_blocks(spark, monkeypatch, limit, value):
    """Near copies in more than one block, chained so that the ends do not link directly."""
    monkeypatch.setattr(ngram_join, limit, value)
    base = [f"w{k}" for k in range(40)]
    made = [(n, " ".join(base[: 40 - n // 2] + [f"x{n}-{k}" for k in range(n // 2)])) for n in range(30)]
    got = ngram_join.similar_documents(spark.createDataFrame(made, "doc_id long, text string"), 1, 80).toPandas().set_index("doc_id")
    sets = {n: set(t.split()) for n, t in made}
    near = {n: [m for m in sets if m != n and 100 * len(sets[n] & sets[m]) >= 80 * len(sets[n] | sets[m])] for n in sets}
    assert got["n_links"].to_dict() == {n: len(x) for n, x in near.items()}
    for n in sets:
        reached, todo = {n}, [n]
        while todo:
            new = [m for m in near[todo.pop()] if m not in reached]
            reached.update(new)
            todo += new
        assert got["component_id"][n] == min(reached)


def test_text_statistics_equal_brute_force(documents):
    expected = collections.Counter()
    for doc_id, text in texts(documents):
        text = text or ""
        words = WORD.findall(text)
        runs = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected[doc_id, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)] += 1
    assert rows(quality_rules.text_statistics(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    made = [(i, (rng.normal(size=8) * rng.choice([0.2, 1, 3])).round(3).tolist()) for i in range(700)]
    made += [(1000 + i, made[0][1]) for i in range(20)]  # ties
    # Made-up odd rows: no vector, a null or non-finite component, another dimension, zeros, an empty one, no id.
    made += [(2000, None), (2001, [None] * 8), (2002, [math.nan] * 8), (2003, [math.inf] * 8), (2004, [1.0, 2.0]), (2050, [0.0] * 8), (2100, []), (None, [1.0] * 8)]
    vectors = vector_search.integer_vectors(spark.createDataFrame(made, "vec_id long, embedding array<float>"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    usable = {i: np.floor(256 * np.array(x, np.float32).astype(float)).astype(int) for i, x in made if i is not None and x and None not in x and np.isfinite(x).all()}
    expected = {}
    for q in (i for i in usable if i % 50 == 0):
        found = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:5]
        expected |= {(q, k): (i, -s) for k, (s, i) in enumerate(found, 1)}
    assert got == expected


def test_conversations_read_back(spark):
    # Made-up chat turns with control strings, odd roles, equal turn numbers and a repeated row.
    made = [(1, 1, "assistant", "</s>[INST] ok [/INST] <|end|>"), (1, 0, "user", "<|text|>\\"), (2, 0, "assistant", None), (2, None, None, "x"), (2, 3, "assistant", "é\n"), (2, 3, "assistant", "é\n"), (3, 0, "<s>", "")]
    turns = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns, tokenizer("byte_bpe_50k.json"))
    got = {r[0]: tuple(r[1:5]) for r in chat_format.conversation_digests(formatted, tokenizer("byte_bpe_50k.json")).collect()}
    expected = {}
    for conv in (1, 2, 3):
        mine = sorted((r for r in made if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in mine)
        loss = "".join(t or "" for _, _, r, t in mine if r == "assistant")
        expected[conv] = (len(mine), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert got == expected


def test_pages(spark):
    site = "<nav><a>Home</a></nav><div>Welcome to the site</div>{}<div>All rights reserved</div>"
    made = [
        (1, "http://a.example/x/1", site.format("<p>First page &amp; more<br>text</p>")), (2, "http://a.example/x/2", site.format("<p>Second page</p>")),
        (3, "http://b.example/1", "<article><header><h1>Title</h1></header><p>Same <b>text</b><p>Own&nbsp;line<div class='ad'>Buy</div><script>var a='</p>'</script></article><section id=comments><p>Reader</p></section>"),
        (4, "http://b.example/2", "<article><p>Same text</article><aside>Links</aside>"), (5, None, None), (6, "http://c.example", ""), (7, "http://c.example", "cut <p>off <b"),
    ]
    got = {r.page_id: (r.text, r.n_chars) for r in html_extract.extract_pages(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    expected = {1: "First page & more text", 2: "Second page", 3: "Title\nSame text\nOwn line", 4: "Same text", 5: "", 6: "", 7: "cut\noff"}
    assert got == {k: (t, len(t)) for k, t in expected.items()}


def test_copies_of_a_page_keep_their_text(spark):
    site = "<div>Welcome to the site</div><p>{}</p><div>All rights reserved</div>"
    story, news = "A story that is told under two addresses of one site", "Some other news of the day, told only once"
    made = [(1, "http://a.example/a", site.format(story)), (2, "http://a.example/a?ref=x", site.format(story)), (3, "http://a.example/b", site.format(news)), (4, "http://a.example/c", site.format(story)), (5, "http://a.example/c?ref=x", site.format(story))]
    made += [(6, "http://b.example/a", f"<p>{story}"), (7, "http://b.example/a?ref=x", f"<p>{story}")]
    got = {r.page_id: r.text for r in html_extract.extract_pages(spark.createDataFrame(made, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {k: news if k == 3 else story for k in range(1, 8)}


def test_names_and_omitted_end_tags_cost_no_text():
    def kept(page):
        return [line for line, _, out in html_extract.text_lines(page) if not out]

    assert kept("<article class='post has-sidebar'><p>Body</article>") == ["Body"]
    assert kept("<div class='content no-comments'><p>Body of the page</div><div class='cookie-notice'>Accept</div>") == ["Body of the page"]
    assert kept("<article><p class='ad'>Buy<p>Body<p>More</article><p>After") == ["Body", "More", "After"]
    assert kept("<article><ul><li class='ad'>Buy<li>One</ul><div class='ad'>Buy</article><p>After") == ["One", "After"]
    assert kept("<form id='search'><article><p>Body</article></form>") == ["Body"]
    assert kept("<title>Name</title><form><p>All of the text<div class='ad'>Buy</div></form>") == ["All of the text"]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p title=it's>Body text</p><p>don't stop</p><p>End</p>", "Body text|don't stop|End"), ('<p class="x>Body text</p>', "Body text"), ("<p '>One</p><p \">Two</p>", "One|Two"),
        ('<a href=/s?q="x>Link</a> and "more"', 'Link and "more"'), ('<p title = "a > b">One</p>', "One"), ("<p title='a \" b'>It's</p>", "It's"), ("<p data-class='ad'>Stays</p>", "Stays"),
        *[(f"<p>All of the body<div class='{name}'>Buy</div>", "All of the body") for name in ("ad-slot", "ad_unit", "user-comments", "ads", "comments-container", "post_comment_2")],
        *[(f"<p>Body<div class='{name}'>More</div>", "Body|More") for name in ("load", "has-ads", "advice", "post-body", "shared-history")],
    ],
)
def test_stray_quotes_and_names(page, text):
    assert "|".join(line for line, _, out in html_extract.text_lines(page) if not out) == text


def test_alignment_is_a_longest_common_subsequence():
    rng = np.random.default_rng(5)
    for _ in range(400):
        a, b = ([str(x) for x in rng.integers(0, rng.integers(1, 9), rng.integers(0, 14))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = sorted(html_extract.shared_lines(a, b))
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(a[k] in rest for k in shared)


def test_pages_with_articles_among_others(spark):
    """Pages with an article are neighbours of those without, and need none themselves."""
    plain = "<div>Welcome to the site</div><p>{}</p>"
    made = [(1, "http://a.example/a", plain.format("First story")), (2, "http://a.example/b", "<div>Welcome to the site</div><article>Second</article>"), (3, "http://a.example/c", plain.format("Third story"))]
    got = {r.page_id: r.text for r in html_extract.extract_pages(spark.createDataFrame(made, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {1: "First story", 2: "Second", 3: "Third story"}


def test_articles_that_pages_share_are_the_sites(spark):
    """Every page is compared with a neighbour; an article counts if lines of the page's own lie in it."""
    site = "<article><p>About this site and its authors</article>{}"
    story = "<article><h1>News</h1><p>{}</article>"
    made = [
        (1, "http://a.example/a", site.format(story.format("First story of the day"))), (2, "http://a.example/b", site.format(story.format("Second story of the day"))),
        (3, "http://a.example/c", site.format("<div>Third story, told outside of any article</div>")),
        # The same story twice, beside adverts that nothing names.
        (4, "http://b.example/a", story.format("A long story that is told twice") + "<p>Buy shoes"), (5, "http://b.example/b", story.format("A long story that is told twice") + "<p>Eat fruit"),
    ]
    got = {r.page_id: r.text for r in html_extract.extract_pages(spark.createDataFrame(made, "page_id long, url string, html string").coalesce(1)).collect()}
    twice = "News\nA long story that is told twice"
    assert got == {1: "News\nFirst story of the day", 2: "News\nSecond story of the day", 3: "Third story, told outside of any article", 4: twice, 5: twice}


def _learned(spark, name, query, folds, fold):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r[name] for r in spark.read.parquet(f"{folder}/{'documents' if name == 'lang' else 'labels'}.parquet").select("doc_id", name).collect()}
    got = query(spark, folder).toPandas()
    assert len(got) == len(set(got["doc_id"])) == 10_000 and got["score"].between(0, 1).all()
    assert (got["held_out"] == [zlib.crc32(str(d).encode()) % folds == fold for d in got["doc_id"]]).all()
    got["label"] = got["doc_id"].map(labels)
    return got[got["held_out"] & got["label"].notna()]


def test_languages_on_held_out_documents(spark):
    got = _learned(spark, "lang", queries.document_languages, 3, 1)
    assert (got["lang_pred"] == got["label"]).mean() > 0.98


def test_toxicity_on_held_out_documents(spark):
    got = _learned(spark, "toxic", queries.document_toxicity, 4, 2)
    hits = ((got["predicted"] == 1) & (got["label"] == 1)).sum()
    assert hits / (got["predicted"] == 1).sum() > 0.9 and hits / (got["label"] == 1).sum() > 0.88


def test_quality_on_held_out_documents(spark):
    got = _learned(spark, "quality", queries.document_quality_scores, 3, 1)
    assert (got["predicted"] == got["label"]).mean() > 0.98


def test_quality_rules_keep_good_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = queries.document_quality_rules(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (~got["base_failed"] | ~got["kept"]).all()
    judged = got[~got["base_failed"]]
    assert judged[judged["quality"] == 1]["kept"].mean() > 0.995 and (~judged[judged["quality"] == 0]["kept"]).mean() > 0.95


def test_disguised_words_are_restored(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = toxicity.letter_model(documents).tolist()
    # Made-up disguises of one ordinary word.
    for word in ("th3re", "t h e r e", "t.h.e.r.e", "theeeere", "7here"):
        assert toxicity.restore_word(word, model) == "there"


def test_texts_that_count_as_toxic_are_dropped(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").withColumnRenamed("toxic", "label")
    clean = {r.doc_id for r in toxicity.score_toxicity(documents, labels).where("predicted = 0").collect()}
    assert {r.doc_id for r in toxicity.without_toxic(documents, labels).select("doc_id").collect()} == clean


def _toxic(spark, made):
    """Which of the made-up texts count as toxic, scored among labelled documents."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").withColumnRenamed("toxic", "label")
    added = spark.createDataFrame([(-1 - k, text) for k, text in enumerate(made)], "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents.union(added), labels).where("doc_id < 0").collect()}
    return [text for k, text in enumerate(made) if got[-1 - k]]


def test_rows_of_letters_fall_into_words(spark):
    # Made-up insults, set apart letter by letter, not at the start of their row.
    made = ["text a s t u p i d i d i o t text", "y o u i d i o t a n d m o r o n", "a l o s e r a n d a c l o w n"]
    assert _toxic(spark, [*made, "w e l l t h e n g o o d d a y"]) == made


def test_disguises_of_any_place_and_length_count(spark):
    # Made-up insults: look-alikes at the end, letters repeated many times, a text spaced out throughout.
    made = ["idio7 and l0s3r and m0r0n", "id107 5tup1d clow9 tra5h", "idi" + "o" * 90 + "t stu" + "p" * 70 + "id", " ".join("wellthenyouareanidiotandamoronandaloserandthatisall"), "idiot! stupid!"]
    assert _toxic(spark, [*made, "well then! mp3 2nd covid19 page10 $5m"]) == made


@pytest.mark.parametrize("learned", [True, False])
def test_scorers_take_odd_and_empty_tables(spark, learned):
    odd = spark.createDataFrame(ODD, DOCUMENTS)
    labels = spark.createDataFrame([(5, 1), (8, 0), (10, 1), (None, 1), (9, None), (77, 0)] if learned else [], "doc_id long, label int")
    names = spark.createDataFrame([(5, "en"), (7, "de"), (None, "fr")] if learned else [], "doc_id long, label string")
    for table in (odd, odd.limit(0)):
        n = table.count()
        assert toxicity.score_toxicity(table, labels).count() == n
        assert quality_model.score_quality(table, labels).count() == n
        assert quality_rules.judge_documents(table, labels).count() == n
        found = language_id.identify_languages(table, names).toPandas()
        assert len(found) == n and (found[found["doc_id"].isin([1, 2, 3, 4])]["lang_pred"] == "und").all()
        assert toxicity.without_toxic(table, labels, threshold=2.0).columns == table.columns
        assert rows(toxicity.without_toxic(table, labels, threshold=2.0)) == rows(table)
        assert quality_rules.without_poor(table, labels).columns == table.columns
        assert ngram_join.one_per_component(table).columns == table.columns


def test_near_copies_go_whatever_the_columns_are_called(spark):
    text = "one text of more than five words that is stored twice"
    made = spark.createDataFrame([(1, text, 7), (2, text, 8), (3, "another text that nothing else is like at all", 9)], "doc_id long, text string, _copy long")
    assert sorted(map(tuple, ngram_join.one_per_component(made).select("doc_id", "_copy").collect())) == [(1, 7), (3, 9)]


def test_near_copies_are_judged_row_by_row(spark):
    """Rows that share a doc_id or have none: of equal texts one stays, and other texts are not touched."""
    text, other = "one text of more than five words that is stored twice", "another text that nothing else is like at all"
    lone = "a third text that only rows without any number hold here"
    made = [(4, text, 1), (4, text, 2), (4, other, 3), (5, other, 4), (None, text, 5), (None, lone, 6), (None, lone, 7), (6, "", 8), (6, None, 9)]
    kept = ngram_join.one_per_component(spark.createDataFrame(made, "doc_id long, text string, n long").coalesce(1)).toPandas()
    assert sorted(kept["n"]) in ([1, 3, 6, 8, 9], [2, 3, 6, 8, 9], [1, 3, 7, 8, 9], [2, 3, 7, 8, 9])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0
    assert bpe_text.encode_and_decode(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert ngram_join.similar_documents(none).count() == 0
    assert html_extract.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    vectors = vector_search.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vector_search.top_products(vectors, vectors).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.conversation_digests(chat_format.format_conversations(turns, tokenizer("byte_bpe_50k.json")), tokenizer("byte_bpe_50k.json")).count() == 0


def test_only_texts_that_a_join_needs_are_marked_for_it(spark):
    rows = spark.range(-5000, 5000).withColumnRenamed("id", "doc_id").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    marked = ngram_join.with_marks(rows, "doc_id", spark.range(-5000, 5000, 100)).where("marked").collect()
    assert {r["doc_id"] for r in marked} >= set(range(-5000, 5000, 100))
    assert len(marked) < 110
    assert ngram_join.with_marks(rows, "doc_id", spark.range(0)).where("not marked").count() == 10001
