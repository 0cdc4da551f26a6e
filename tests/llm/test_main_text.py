"""Main text of invented web pages."""

from __future__ import annotations

import time

import pytest

from txrisk.llm import main_text

PAGE = """<!DOCTYPE html><html class="no-js ads"><head><title>T &amp; U</title><style>p{}</style><script>var t="</p>";</script></head>
<body><header><h2>Site</h2></header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<article class="post"><h1>Head&eacute;r</h1><p>One <b>two</b>\n three<br>four<p>Five &lt;b&gt; 5 &gt; 4
<div class="related-links"><div>More</div></div><aside>Side</aside><p class="newsletter">Sign up<p>Six<a title="a > b">seven</a>
<form><p>Name</p><input name="x"></form><section id="comments"><article>Nice!</article></section><div>Last</div></article>
<footer>&copy; 2020</footer></body>"""


def test_marked_article():
    inside, outside = main_text.blocks_of(PAGE)
    assert inside == ["Headér", "One two three four", "Five <b> 5 > 4", "Sixseven", "Last"] and not outside


@pytest.mark.parametrize(
    ("html", "want"),
    [("", []), ("plain  text", ["plain text"]), ("<p>a<p>b", ["a", "b"]), ("a < b <3 c", ["a < b <3 c"]), ("<div>x<!-- open", ["x"]),
     ("<script>x", []), ("<nav>a<nav>b</nav>c</nav>d", ["d"]), ("<b><p>a</b>b</p>c", ["ab", "c"])],
)
def test_unmarked_text(html, want):
    assert main_text.blocks_of(html) == ([], want)


def test_host_boilerplate(spark):
    words = "all the pages of this site carry these very words here"
    rows = [
        (1, "http://a.example/1", f"<p>first page has its own text<p>{words} now<p>Home"),
        (2, "http://a.example/2", f"<p>{words} then<p>Home<p>second page differs"),
        (3, "http://b.example/", f"<p>{words} then<p>Home"),
        (3, "http://b.example/", f"<p>{words} then<p>Home"),
        (4, None, None), (5, "x", ""), (6, "http://a.example/3", PAGE), (7, "http://a.example/4", PAGE),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as open")
    got = sorted((r.page_id, r.text) for r in main_text.extract_main_text(pages).collect())
    assert got[:4] == [(1, "first page has its own text\n\nnow"), (2, "then\n\nsecond page differs"), (3, f"{words} then\n\nHome"), (3, f"{words} then\n\nHome")]
    assert got[4:6] == [(4, ""), (5, "")] and got[6][1] == got[7][1] and got[6][1].endswith("Last")
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("html", ["<a" * 500_000, "<!" * 500_000, '<p title="' * 100_000, "<script " * 100_000])
def test_unclosed_tags_take_linear_time(html):
    started = time.monotonic()
    main_text.blocks_of(html)
    assert time.monotonic() - started < 20


def test_quotes_inside_tags():
    inside, outside = main_text.blocks_of("<p title=it's>Hello <b class=\"a>b\" id='>'>you</b></p>")
    assert outside == ["Hello you"] and not inside
