"""The main text of web pages: the article without what the site puts around it.

Pages of a site share their furniture, and those with neighbouring addresses share
most of it.  So the pages of each host are put in the order of their paths, and
every page is held against the one before and the one after it.  The longest
common subsequence of their lines shows what they share.  Where most of the text
in a part of the page is shared, the shared lines there are furniture and go;
elsewhere they stay, as two articles may well quote the same paragraph.  Two
pages that share the most part of their largest part are copies of each other,
from which nothing follows.

Differencing cannot see furniture that changes from page to page, such as adverts,
so what the markup itself names as such goes first, and a page that marks its
article has no other text.
"""

from __future__ import annotations

import html
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import stored

#: A comment, a tag or a declaration.  A tag ends before the next "<" at the latest, so that broken ones cost no more than others.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+)>|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>|<[!?/][^<>]*+>", re.S
)
#: Elements whose content is no text, up to their end tag.
RAW = frozenset("script style template noscript iframe object svg canvas title textarea select audio video".split())
#: Elements that stand by themselves in a page.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header"
    " hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody tfoot thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that part words, not blocks.
SPACES = frozenset("br td th".split())
#: What an open element ends that was left without an end tag.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "option": {"option"}}
FURNITURE = frozenset("nav footer aside form button dialog menu search head".split())
#: Words in the class, id or role of elements that are no part of the article.
NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments commentlist complementary consent contentinfo"
    " cookie cookies copyright dialog disqus discussion footer gdpr login menu modal nav navbar navigation newsletter notice notices notification outbrain overlay pager"
    " pagination paywall popup promo promotion recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription"
    " taboola toolbar".split()
)
#: Such words that articles use for their own parts, too.
OUTSIDE = frozenset("header masthead topbar".split())
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
#: Part of the text from which on lines are shared by design.
MOSTLY = 0.5


@lru_cache(1 << 14)
def named(attributes: str) -> tuple[bool, bool, str]:
    """Whether attributes name furniture, or do so outside articles, and class and id as they are."""
    labels, hidden, words = [], False, set()
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            hidden = True
        elif name in ("class", "id", "role"):
            labels.append(value)
            for label in value.split():
                if not re.match("(has|no|with|without)[-_]", label, re.I):  # tells of another part of the page
                    words.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", label).lower()))
    return hidden or not words.isdisjoint(NAMES), not words.isdisjoint(OUTSIDE), " ".join(labels)


def page_lines(page: str) -> tuple[list[str], list[int]]:
    """The blocks of text in a page that its markup does not rule out, and a number for the part of the page that each stands in.

    A part is an element with all like it in the same place; paragraphs without
    a class and all headings count to the element around them.
    """
    # Open elements: name, what leaves it out (1: a form, 2: anything else), whether it is inside an article, part of the page.
    stack, opened = [("", 0, False, 0)], Counter()
    found, buffer, at = [], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(buffer)).split())
        buffer.clear()
        if text and not stack[-1][1]:
            found.append((text, stack[-1][3], stack[-1][2]))

    while token := TOKEN.search(page, at):
        buffer.append(page[at : token.start()])
        at = token.end()
        tag = (token[2] or token[5] or "").lower()
        if tag in SPACES:
            buffer.append(" ")
        if tag in RAW and not (token[1] or token[4]):
            end = re.compile(rf"</{tag}\b[^<>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        if tag not in BLOCKS:
            continue
        end_block()
        if token[1] or token[4]:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
            continue
        if tag == "hr":
            continue
        while stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ()):
            opened[stack.pop()[0]] -= 1
        _, out, article, part = stack[-1]
        furniture, outside, label = named(token[3] or token[6] or "")
        if tag in ("html", "body"):
            furniture = outside = False
        elif tag in ("article", "main"):
            out = out if out > 1 else 0  # some sites wrap the whole page in a form
            article = article or not (out or furniture)
        if furniture or tag in FURNITURE or (outside or tag == "header") and not article:
            out = max(out, 1 if tag == "form" and not furniture else 2)
        if tag not in HEADINGS and (tag != "p" or label):
            part = zlib.crc32(f"{tag} {label}".encode("utf-8", "replace"), part)
        stack.append((tag, out, article, part))
        opened[tag] += 1
    buffer.append(page[at:])
    end_block()
    if any(article for *_, article in found):
        found = [line for line in found if line[2]]
    return [text for text, *_ in found], [part for _, part, _ in found]


def shared_lines(own: list[int], other: list[int]) -> list[bool]:
    """Which of one page's lines are in the longest common subsequence with another's.

    The n-th of several equal lines matches only the n-th of the other page, so
    lines match in one way and the subsequence is a longest increasing one.
    """

    def numbered(lines: list[int]) -> Iterator[tuple[int, int]]:
        seen = Counter()
        for line in lines:
            seen[line] += 1
            yield line, seen[line]

    places = {line: i for i, line in enumerate(numbered(other))}
    ends, last, before = [], [], [-1] * len(own)
    for i, line in enumerate(numbered(own)):
        if (place := places.get(line)) is not None:
            k = bisect_left(ends, place)
            ends[k : k + 1], last[k : k + 1] = [place], [i]
            before[i] = last[k - 1] if k else -1
    shared, i = [False] * len(own), last[-1] if last else -1
    while i >= 0:
        shared[i], i = True, before[i]
    return shared


def furniture(texts: list[str], parts: list[int], own: list[int], others: list[list[int]]) -> list[bool]:
    """Which lines of a page are furniture, by the pages next to it."""
    out, size = [False] * len(texts), Counter()
    for text, part in zip(texts, parts):
        size[part] += len(text)
    largest = max(size, key=size.get, default=0)
    for other in others:
        shared, both = shared_lines(own, other), Counter()
        for text, part in compress(zip(texts, parts), shared):
            both[part] += len(text)
        if both[largest] < MOSTLY * size[largest]:
            out = [o or s and both[p] >= MOSTLY * size[p] for o, s, p in zip(out, shared, parts)]
    return out


def parse(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, path, texts, parts, lines, digest``; ``lines`` holds a hash of each text, ``digest`` one of them all."""
    address = re.compile(r"\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)([^#]*)", re.I)
    shape = "page_id long, url string, host string, path string, texts array<string>, parts array<long>, lines array<long>, digest long"
    names = [column.split()[0] for column in shape.split(", ")]
    kinds = [pa.int64(), *[pa.string()] * 3, pa.list_(pa.string()), *[pa.list_(pa.int64())] * 2, pa.int64()]

    def digest(text: str) -> int:
        return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for page_id, url, page in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    texts, parts = page_lines(page or "")
                    found = address.match(url or "")
                    rows.append((page_id, url, found and found[1].lower(), found and found[2], texts, parts, [digest(t) for t in texts], digest("\n".join(texts))))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return pages.selectExpr("cast(page_id as long)", "cast(url as string)", "cast(html as string)").mapInArrow(run, shape)


def neighbours(pages: DataFrame) -> DataFrame:
    """``row, near``: the rows before and after each row (``row, host, path``) in the order of its host's paths.

    The order is made by ranges, so a large host is spread over many tasks; the
    first and last rows of each range join it to the next.
    """
    ordered = pages.where("host != ''").select("host", "path", "row").repartitionByRange("host", "path", "row")
    ordered = stored(ordered.withColumn("range", F.spark_partition_id()))
    place = F.struct("path", "row")
    edges = ordered.groupBy("host", "range").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    by_range = Window.partitionBy("host").orderBy("range")
    edges = edges.select("host", "range", F.lag("last.row").over(by_range).alias("earlier"), F.lead("first.row").over(by_range).alias("later"))
    inside = Window.partitionBy("host", "range").orderBy("path", "row")
    rows = ordered.withColumns({"before": F.lag("row").over(inside), "after": F.lead("row").over(inside)}).join(edges, ["host", "range"])
    near = F.array_compact(F.array(F.coalesce("before", "earlier"), F.coalesce("after", "later")))
    return rows.select("row", F.explode(near).alias("near"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page (``page_id, url, html``).

    Blocks of text are joined by an empty line; a page without any, or without
    html, has an empty text.  A page without a host in its address has no
    neighbours and is judged by its markup alone.  Rows that repeat give repeated
    results.
    """
    parsed = parse(pages)
    # The texts stay out of the intermediate table; parsing a page again costs less than keeping them.
    known = parsed.where("host is not null").select("host", "path", "digest", "lines")
    known = stored(known.withColumn("row", F.monotonically_increasing_id()))
    # Pages of a host with the same text have the neighbours of the first one, as copies tell nothing about each other.
    firsts = known.groupBy("host", "digest").agg(F.min(F.struct("path", "row")).alias("at"))
    firsts = stored(firsts.select("host", "digest", "at.path", "at.row"))
    sent = known.select(F.col("row").alias("near"), "lines").join(neighbours(firsts), "near").groupBy("row").agg(F.collect_list("lines").alias("others"))
    sent = firsts.join(sent, "row").select("host", "digest", "others")
    names = ["page_id", "url", "text", "n_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = []
                for lines, parts, own, others in zip(*(c.to_pylist() for c in part.columns[2:])):
                    out = furniture(lines, parts, own, others or [])
                    texts.append("\n\n".join(t for t, o in zip(lines, out) if not o))
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names)

    joined = parsed.join(sent, ["host", "digest"], "left").select("page_id", "url", "texts", "parts", "lines", "others")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every landed page."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))
