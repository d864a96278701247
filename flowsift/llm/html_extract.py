"""Extract the main text of web pages by differencing each page with its neighbour on the same host.

Pages are sorted by host and URL path, so a page's neighbour is the one with
the nearest path whose text is not a copy of its own.  The text lines of both are aligned by their longest common
subsequence: lines that both have are the site's, not the page's.

The markup then corrects what differencing cannot tell.  Adverts, notices and
footers may change from page to page, so elements that are named as such are
left out.  And articles may have lines in common, so an ``article`` or ``main``
element in which lines of the page's own lie stays whole, and the rest goes.  An
article that says the same on the neighbour is the site's, like a shared line.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRACTED = "page_id long, url string, text string, n_chars long"

# Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead title tr ul".split()
)
# Elements whose text is never part of an article.
LEFT_OUT = frozenset("aside audio button canvas datalist dialog footer form iframe menu nav noscript object select svg template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LANDMARKS = frozenset(("article", "main"))
# Elements left out for good; others stay if the page's text is in them.
NO_TEXT = LEFT_OUT - {"aside", "dialog", "form"}
# What an element's start closes when its end tag was omitted, and the parents at which to stop looking.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_PARENTS = frozenset("ul ol menu dl select table".split())
_INSIDE_P = frozenset(("body", "center", "head", "html", "legend", "option"))
# A class, id or role that as a whole names what surrounds an article: "ad" and "cookie-notice", but not "has-sidebar".
_WORD = (
    r"(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|login|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo|promoted|recommended|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)"
)
_BEFORE = r"(?:site|page|main|user|reader|visitor|post|article|blog|top|bottom|left|right)"
_AFTER = r"(?:area|bar|block|box|container|form|holder|list|panel|section|slot|space|thread|unit|wrap|wrapper|\d+)"
_NAMED = re.compile(rf"(?:^|\s)(?:{_BEFORE}[_-]+)?{_WORD}(?:[_-]+(?:{_WORD}|{_AFTER}))*(?:$|\s)", re.I)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|xmp)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    # A quote opens a value only directly after "="; one that never closes is an ordinary character.
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*)|[^=>])*+)(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


def text_lines(page: str) -> list[tuple[str, int, bool]]:
    """(line, number of the article around it or 0, left out) for every block of text, in page order."""
    lines: list[tuple[str, int, int]] = []
    n_articles = 0
    parts: list[str] = []
    # Open elements: the tag, the outermost article around its text and the innermost element left out (0: none).
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    still_open: Counter[str] = Counter()
    # Of each element left out: the one around it, and whether it is left out for good.
    around, for_good = [0], [False]
    at = 0

    def end_line() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            lines.append((sys.intern(line), stack[-1][1], stack[-1][2]))
        parts.clear()

    def close(tag: str) -> None:
        """End the innermost ``tag`` and all that is open in it."""
        while still_open[tag]:
            ended = stack.pop()[0]
            still_open[ended] -= 1
            if ended == tag:
                break

    for m in _MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS or tag in LEFT_OUT:
            end_line()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if m[2]:
            close(tag)
            continue
        if tag in VOID or m[4].endswith("/") or tag in ("html", "body"):
            continue
        if tag in BLOCKS and tag not in _INSIDE_P:
            close("p")
        if tag in _SIBLINGS and any(still_open[x] for x in _SIBLINGS[tag]):
            for x, _, _ in reversed(stack):
                if x in _SIBLINGS[tag]:
                    close(x)
                    if tag != "tr" or x == "tr":
                        break
                elif x in _PARENTS:
                    break
        _, article, out = stack[-1]
        named = _is_named(m[4])
        if tag in LEFT_OUT or tag == "header" and not article or named or tag not in LANDMARKS and _HIDDEN.search(m[4]):
            around.append(out)
            for_good.append(for_good[out] or tag in NO_TEXT)
            out = len(around) - 1
        if not article and tag in LANDMARKS and not named:
            n_articles += 1
            article = n_articles
        stack.append((tag, article, out))
        still_open[tag] += 1
    parts.append(page[at:])
    end_line()
    stay = _holding_text(lines, around, for_good)
    left_out = [False]
    for k in range(1, len(around)):
        left_out.append(left_out[around[k]] or k not in stay)
    return [(line, article, left_out[out]) for line, article, out in lines]


def _holding_text(lines: list[tuple[str, int, int]], around: list[int], for_good: list[bool]) -> set[int]:
    """Elements that would be left out but hold the page's only article or, on a page without one, most of its text."""
    if any(article and not out for _, article, out in lines):
        return set()
    size, articles = [0] * len(around), [False] * len(around)
    for line, article, out in lines:
        if not for_good[out]:
            size[out] += len(line)
            articles[out] |= article > 0
    for k in range(len(around) - 1, 0, -1):
        size[around[k]] += size[k]
        articles[around[k]] |= articles[k]
    return {k for k in range(1, len(around)) if (articles[k] if articles[0] else 2 * size[k] > size[0])}


def _is_named(attributes: str) -> bool:
    return any(_NAMED.search("".join(x)) for x in _NAMES.findall(attributes))


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Each row of the alignment table is one integer with a bit per line of ``b``.
    Lines that both begin or end with, or that only one has, need no row.
    """
    same = min(len(a), len(b))
    start = next((k for k in range(same) if a[k] != b[k]), same)
    end = next((k for k in range(same - start) if a[-1 - k] != b[-1 - k]), same - start)
    in_a, in_b = set(a), set(b)
    inner = [k for k in range(start, len(a) - end) if a[k] in in_b]
    found = _aligned([a[k] for k in inner], [line for line in b[start : len(b) - end] if line in in_a])
    return {*range(start), *(inner[k] for k in found), *range(len(a) - end, len(a))}


def _aligned(a: list[str], b: list[str]) -> set[int]:
    where: dict[str, int] = {}
    for k, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << k
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        v = rows[-1]
        u = v & where.get(line, 0)
        rows.append(((v + u) | (v - u)) & full)
    # A zero bit marks where the common length grows; walk back along them.
    shared: set[int] = set()
    length = len(b) - rows[-1].bit_count()
    below = full
    for k in range(len(a), 0, -1):
        if not length:
            break
        now, before = ~rows[k] & below, ~rows[k - 1] & below
        if now.bit_count() > before.bit_count():
            at = now.bit_length() - 1
            match = where.get(a[k - 1], 0) & below
            match &= -1 << at if match >> at else -1
            shared.add(k - 1)
            below = (1 << (match & -match).bit_length() - 1) - 1 if match >> at else (1 << at) - 1
            length -= 1
    return shared


def are_copies(page: list[tuple[str, int, bool]], other: list[tuple[str, int, bool]]) -> bool:
    """Whether one of the pages has next to no text that the other lacks, so that what they share may be an article."""
    a, b = ([line for line, _, out in x if not out] for x in (page, other))
    shared = sum(len(a[k]) for k in shared_lines(a, b))
    return 10 * (min(sum(map(len, a)), sum(map(len, b))) - shared) <= shared


def main_text(page: list[tuple[str, int, bool]], neighbour: list[tuple[str, int, bool]]) -> str:
    """The lines of ``page`` that are its own, joined by line feeds; lines shared with a copy are its own, too.

    Where own lines lie in articles, these are the text, with all their lines.
    """
    shared = set() if are_copies(page, neighbour) else shared_lines([x[0] for x in page], [x[0] for x in neighbour])
    own = [(line, article) for k, (line, article, out) in enumerate(page) if not out and k not in shared]
    articles = {article for _, article in own if article}
    if not articles:
        # Nothing in an article is new: it is a copy's if it is most of what the page says.
        told = [(line, article) for line, article, out in page if article and not out]
        if sum(len(x[0]) for x in told) > sum(len(x[0]) for x in own):
            articles = {article for _, article in told}
    if articles:
        return "\n".join(line for line, article, out in page if article in articles and not out)
    return "\n".join(line for line, _ in own)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text.  Pages without a URL are neighbours
    of each other.  A host's pages may lie in many partitions; a page is compared
    with the last one before it that is no copy, the first pages of a partition or
    host with the first one after them, and a page with nothing but copies around
    it keeps all its lines.
    """

    def difference(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None  # the page last read
        other: tuple | None = None  # the last page of its host that is no copy of it
        waiting: list[tuple] = []  # pages that have only copies before them

        def row(page: tuple, neighbour: tuple | None) -> tuple:
            text = main_text(page[3], neighbour[3] if neighbour else [])
            return page[1], page[2], text, len(text)

        for batch in batches:
            done = []
            for host, page_id, url, source in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "url", "html"))):
                page = (host, page_id, url, text_lines(source or ""))
                if before and before[3] == page[3]:
                    page = (host, page_id, url, before[3])  # equal pages that wait hold their lines once
                if before and before[0] != host:
                    done += [row(x, None) for x in waiting]
                    before, other, waiting = None, None, []
                if before and page[3] is not before[3] and not are_copies(page[3], before[3]):
                    done += [row(x, page) for x in waiting]
                    other, waiting = before, []
                if other:
                    done.append(row(page, other))
                else:
                    waiting.append(page)
                before = page
            if done:
                yield _table(done)
        if waiting:
            yield _table([row(x, None) for x in waiting])

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.int64() if k in (0, 3) else pa.string()) for k, c in enumerate(zip(*rows))], names=["page_id", "url", "text", "n_chars"])

    address = F.coalesce(F.col("url").cast("string"), F.lit(""))
    chosen = pages.select(
        F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"),
    )
    near = chosen.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id", "url")
    return near.drop("path").mapInArrow(difference, EXTRACTED)
