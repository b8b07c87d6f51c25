"""Vector search against brute force, and main text of built pages."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest

from fleetscope.llm import vector_search
from fleetscope.llm.html_text import extract_text, main_text


@pytest.mark.parametrize("block", [4096, 16])
def test_top_k(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=12).round(2)]) for i in range(90)]
    rows += [(100 + i, rows[20][1]) for i in range(30)]
    odd = [(200, None), (201, [None] * 12), (202, [math.nan] * 12), (203, [math.inf] + [0.0] * 11)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = vector_search.integer_vectors(table)
    got = {tuple(r) for r in vector_search.top_k(vectors, vectors.where("vec_id % 10 = 0"), 20).collect()}
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert got == expected
    few = vectors.where("vec_id < 3")
    assert vector_search.top_k(few, few.where("vec_id = 0"), 20).count() == 2
    none = vectors.where("vec_id < 0")
    assert vector_search.top_k(none, none).collect() == []


ARTICLE = "<h1>On rivers</h1><p>Water runs &amp; falls,\n  and it <i>never</i>&nbsp;rests for long.</p><p>So.</p>"
EXPECTED = "On rivers\nWater runs & falls, and it never rests for long.\nSo."


@pytest.mark.parametrize(
    "html",
    [
        f"<body><nav><a href=x>Home</a></nav><article>{ARTICLE}</article><footer>Terms apply to all of this</footer></body>",
        f"<div class='menu'><ul><li>A<li>B</ul></div><main>{ARTICLE}</main><div id='comments'><p>I liked this very much, thank you</p></div>",
        f"<script>var a='<p>no</p>'</script><div class='cookie-notice'>We use cookies</div><article>{ARTICLE}<form>Name</form></article>",
        f"<!-- <p>hidden</p> --><header>Site</header><article>{ARTICLE}",
    ],
)
def test_main_text(html):
    assert main_text(html) == EXPECTED


@pytest.mark.parametrize(
    "html",
    [
        f"<div class='has-sidebar'><article>{ARTICLE}</article></div><div class='sidebar'><p>Other rivers of this land</p></div>",
        f"<div class='no-sidebar'><div>{ARTICLE}</div></div><div>© 2026 The river site, all rights reserved</div>",
        f"<article><p class='share'>Share this{ARTICLE}</article>",
        f"<article><ul><li class='ad'>Buy now<li>{ARTICLE}</ul></article>",
        f"<body><select><option>x</select>{ARTICLE}",
        f"<form action='/all'><nav>Home and more</nav><article>{ARTICLE}</article><div class='footer'>The end of the page</div></form>",
        "<body><div><h1>On rivers</h1></div><div>Water runs &amp; falls, and it never rests for long.</div><div>So.</div>"
        "<div class='comments'><p>" + "I liked this very much. " * 40 + "</p></div>",
        f"<div><article>{ARTICLE}</article></div></div></p></span><div class='top-banner'>Our newest offers for you</div>",
    ],
)
def test_ordinary_pages_keep_their_whole_article(html):
    assert main_text(html) == EXPECTED


def test_time_grows_in_line_with_what_is_left_open():
    started = time.process_time()
    for tag in ("p", "div", "li", "span class=ad", "td", "form"):
        assert main_text(f"<article>{ARTICLE}</article>" + f"<{tag}>" * 100_000).startswith("On rivers")
        main_text(f"<{tag}>a" * 50_000 + "</b></i></p>" * 50_000)
    assert time.process_time() - started < 60


def test_pages_without_text(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<nav>x</nav>"), (4, "u", "<p" * 50), (5, "u", f"<article>{ARTICLE}</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    assert found[1] == found[2] == found[3] == ("", 0)
    assert found[5] == (EXPECTED, len(EXPECTED)) and len(found) == 5
    assert extract_text(pages.limit(0)).collect() == []
