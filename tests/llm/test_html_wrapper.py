"""Main text of pages that are odd, deep, long or few.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from retentia.llm import html_wrapper as hw


def _texts(spark, pages):
    df = spark.createDataFrame([(i, "https://a.example/x", p, "clash") for i, p in enumerate(pages)], "page_id long, url string, html string, host string")
    return {r.page_id: r.text for r in hw.main_text(df).collect()}


@pytest.mark.parametrize("page, text", [
    ("<p title='it's'>First paragraph</p><p>Second isn't lost</p>", "First paragraph Second isn't lost"),
    ('<p title="5" tall" id=x>Five inches</p><p a = "1 > 0">More</p>', "Five inches More"),
    ("<p class=a'b>One</p><p =>Two</p><p", "One Two <p"),
    ('<div a="open>lost?</div><p>kept</p>', "lost? kept"),
    ("<b>bold</b>ly <br>next&nbsp;&amp; last", "boldly next & last"),
])
def test_quotes_open_values_only_after_equals_signs(page, text):
    assert hw.text_of(hw.parse(page)) == text


def test_deep_pages_keep_text_and_structure(spark):
    deep = "<div>" * 3000 + "inner" + "</div>" * 3000
    page = f"<body><article><p>before</p>{deep}<p>after</p></article><p>beside</p></body>"
    spans = "<span>x" * 2000
    assert _texts(spark, [page, page]) == {0: "before inner after", 1: "before inner after"}
    assert _texts(spark, [spans]) == {0: "x" * 2000}


def test_long_pages_are_aligned_fast():
    pages = ["<body>" + "".join(f"<h2 class=c{i % k}>h</h2><p>text {i}</p>" for i in range(400)) + "</body>" for k in (7, 5)]
    a, b = (hw.places([hw.parse(p)]) for p in pages)
    began = time.perf_counter()
    pairs = hw.align(a, b)
    assert time.perf_counter() - began < 2 and len(pairs) > 400
    assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs)


@pytest.mark.parametrize("n", [5, 9, 30])
def test_one_odd_page_doesnt_bring_the_template_back(spark, n):
    page = "<html><body><div class=top>Our site since 1999</div><div class=text><p>Story {0} about {0}</p><p>It goes on {0}</p></div></body></html>"
    got = _texts(spark, ["<html><body><h1>Moved</h1></body></html>", *(page.format(i) for i in range(1, n))])
    assert {i: got[i] for i in range(1, n)} == {i: f"Story {i} about {i} It goes on {i}" for i in range(1, n)}
