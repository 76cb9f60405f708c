"""Main text of pages that were made up for the test, with and without marked articles."""

from __future__ import annotations

import random
from functools import lru_cache

from barsmith.llm import maintext

PAGE = """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var a = "</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><h2>Daily</h2></header><nav><ul><li><a href="/">Home</a><li>News</ul></nav><form action="/s"><p>Find</p></form>
<div id="cookieBar"><p>We use cookies {n}</p></div><!-- <p>gone</p> --><div class="ad">Buy {n} now</div>
<article><header><h1>{title}</h1></header><p>First &amp; <b>best</b>
 part<br>goes on<p class=lead title="a > b">&lt;p&gt; is a tag<div hidden>Unseen</div><section class="comments"><p>Nice!</p></section></article>
<aside><p>More</p></aside><footer>&copy; Daily</footer>"""


def test_marked_articles():
    texts, _ = maintext.page_lines(PAGE.format(title="On   pages", n=3))
    assert texts == ["On pages", "First & best part goes on", "<p> is a tag"]
    assert maintext.page_lines("<form><main>a<p>b<footer>c</footer></form>d")[0] == ["a", "b"]
    assert maintext.page_lines("a < b<table><tr><td>c<td>d<tr><td>e</table><ul><li>f<li class=advert>g<li>h</ul>i")[0] == ["a < b", "c d", "e", "f", "h", "i"]
    assert maintext.page_lines("<script>a")[0] == maintext.page_lines("<!-- a")[0] == maintext.page_lines("")[0] == []


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.sample(range(12), rng.randint(0, 10)) for _ in range(2))

        @lru_cache(None)
        def longest(i: int, j: int) -> int:
            if i == len(a) or j == len(b):
                return 0
            return 1 + longest(i + 1, j + 1) if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

        kept = [x for x, s in zip(a, maintext.shared_lines(a, b)) if s]
        assert len(kept) == longest(0, 0) and kept == [x for x in b if x in kept]
    assert maintext.shared_lines([1, 1, 2, 1], [1, 2, 1]) in ([True, False, True, False], [True, True, False, False])


def test_furniture_that_only_neighbours_show(spark):
    """The site marks nothing; its furniture changes halfway through, as between two sections."""
    rng = random.Random(2)
    story = lambda: " ".join(rng.choice("one two three four five six seven".split()) for _ in range(40))
    rows, want = [], {}
    for i in range(300):
        host = rng.choice(["a.example", "A.example", "b.example"])
        section = "x" if i % 2 else "y"
        body = [f"Story {i}", story(), "All rights to quote are free.", story()]
        page = f"<div class=top-{section}><p>Welcome to {section}</p><p>Today</p></div><div class=text>" + "".join(f"<p>{b}</p>" for b in body) + f"</div><div>Write to {section}</div>"
        rows.append((i, f"https://{host}/{section}/{i:04}?q=1#top", page))
        want[i] = "\n\n".join(body)
    rows += [(1000 + i, f"https://a.example/x/{i:04}b", rows[1][2]) for i in range(3)]  # copies next to each other
    rows += [(2000, None, "<p>a"), (2001, "https://a.example/x", None), (None, "no address", ""), (2002, "mailto:x", "<p>b"), (2002, "mailto:x", "<p>b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as row", "'x' as text").repartition(7)
    found = maintext.main_text(pages).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert {i: texts[i] for i in want} == want
    assert [texts[i] for i in (2000, 2001, None, 2002)] == ["a", "", "", "b"]
    assert maintext.main_text(pages.limit(0)).collect() == []


def test_neighbours_are_next_in_order(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "", None]), f"/{rng.randint(0, 99)}") for i in range(500)]
    pages = spark.createDataFrame(rows, "row long, host string, path string")
    want = set()
    for host in "abc":
        order = [r for _, r in sorted((p, r) for r, h, p in rows if h == host)]
        want |= {(a, b) for a, b in zip(order, order[1:])} | {(b, a) for a, b in zip(order, order[1:])}
    assert {tuple(r) for r in maintext.neighbours(pages).collect()} == want
