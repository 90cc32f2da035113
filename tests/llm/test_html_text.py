"""Tests for extracting visible text from HTML. The pages are synthetic and many are malformed."""

from __future__ import annotations

import html

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tillhouse.llm.html_text import extract_text, render

TAGS = "p div b ul ol li table tr td tbody caption pre br h1 dd a".split()
PAGES = {
    "blocks": (
        "<h1>A</h1>b<div>c</div><div>d<br>e</div><p>f<p>g",
        "A\n\nb\nc\nd\ne\n\nf\n\ng",
    ),
    "white space": (" a \n <b> b</b><i>c </i> d&nbsp;e ", "a bc d e"),
    "references": ("1 < 2 &amp;&lt;p&gt; &copy; &#233;", "1 < 2 &<p> © é"),
    "head": (
        "<!DOCTYPE html><head><title>t</title><meta x=1><style>p{}</style><p>a",
        "a",
    ),
    "script": ('a<script>var t="</p>";</SCRIPT >b<!-- <p>c -->d', "abd"),
    "attributes": (
        "<a title='x > y' href=/hidden>a</a><p class=\"hidden\">b",
        "a\n\nb",
    ),
    "hidden": ('<p hidden>a<p>b<span style="DISPLAY: none !important">c</span>', "b"),
    "visibility": (
        '<p style="visibility:hidden">a<b style="visibility: visible">b</b>c',
        "b",
    ),
    "never shown": (
        "<template><p>a</template><dialog>b</dialog><dialog open>c</dialog>",
        "c",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d<li value=3>e</ol><li><p>f<li></ul>g",
        "* a\n  9. b\n  10. c\n      d\n  3. e\n\n* f\n\ng",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": ("<pre>a  b\n\n <b>c</b></pre>d", "a  b\n\n c\n\nd"),
    "table": (
        "<table><caption>c<tr><th>name<th>n<tbody><tr><td>a<br>b<td>1<tr hidden><td>x</table>",
        "c\nname  n\na     1\nb",
    ),
    "spans": (
        "<table><td colspan=2>wide cell<td>z<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>",
        "wide cell  z\na  b       c\n   d       e",
    ),
    "nested table": (
        "<table>x<tr><td>a<td><table><td>b<td>c<tr><td>d</table></table>",
        "x\na  b  c\n   d",
    ),
    "stray end tags": ("</div>a</td></b><p>b</body></html>c<a href='", "a\n\nbc"),
}


@pytest.mark.parametrize("case", PAGES)
def test_renders_expected_layout(case):
    page, expected = PAGES[case]
    assert render(page) == expected


@given(st.lists(st.sampled_from(TAGS)), st.data())
def test_malformed_html_renders_each_word_exactly_once(tags, data):
    words = [f"w{n}<&" for n in range(len(tags))]
    slashes = [data.draw(st.sampled_from(["", "/"])) for _ in tags]
    page = "".join(
        f"<{s}{tag}> {html.escape(word)} " for s, tag, word in zip(slashes, tags, words)
    )
    assert sorted(word for word in render(page).split() if word[0] == "w") == sorted(
        words
    )


@pytest.mark.parametrize("unit", ["<div>x ", "<table><td>x ", "<b>x ", "<ul><li>x "])
def test_deeply_nested_pages_are_not_truncated(unit):
    assert render(unit * 5000).count("x") == 5000


@pytest.mark.parametrize("unit", ["<a ", "<!--", "<a b='", "<", "&#1", "<script>", "9"])
def test_terminates_on_long_malformed_markup(unit):
    assert render("ok &#" + unit * 100_000).startswith("ok")


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<p>w" * 50_000),
    ]
    result_df = extract_text(
        with_conflicting_columns(documents(spark, rows, "page_id long, html string"))
    )
    long_text = "\n\n".join("w" * 50_000)
    assert [row.text for row in result_df.collect()] == [
        None,
        "",
        "a",
        "b",
        "b",
        long_text,
    ]
    assert preserves_conflicting_columns(result_df)
    assert extract_text(documents(spark, [], "html string")).isEmpty()
