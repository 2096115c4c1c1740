"""Test visible text extraction from HTML. All markup, valid or malformed, is synthetic."""

from __future__ import annotations

import random
import re
from html import unescape

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrate.llm.html_text import extract_visible_text, with_visible_text
from reelrate.llm.queries import page_text
from reelrate.operators.frames import small_table
from tests.llm.plain_html import STYLESHEET, to_html, random_nodes, render_text

TAGS = "a b blockquote br caption dd div h1 h2 i li ol p pre span table tbody td tfoot th thead tr ul".split()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>t</title><meta charset=x>one<p>two<P>three</p>four",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        ("<div>a</div><div> b \n <i> c</i>d </div><h1>e<h2>f", "a\nb cd\n\ne\n\nf"),
        ("a<br>b<br/><br>c</br>d<p>e<br><p>f", "a\nb\n\nc\nd\n\ne\n\nf"),
        ("a</p>b", "a\n\nb"),
        (
            "1 < 2 &amp; 3&nbsp;&gt; 2 &copy &#x41;<a title='>' href=\"<p>\">!</a>",
            "1 < 2 & 3 > 2 © A!",
        ),
        (
            "<!DOCTYPE x>a<!-- <p>b -->c<script>if (a<b) '</p>'</SCRIPT >d<style>e",
            "acd",
        ),
        ("<pre>\n  a  b\n\n    c</pre>d", "  a  b\n\n    c\n\nd"),
        ("<textarea><b>x</b> &lt;</textarea>", "<b>x</b> <"),
        (
            "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span><template><p>d</template>",
            "b",
        ),
        (
            "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>",
            "b",
        ),
        (
            "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
            "a\nc",
        ),
        ("<svg><path/><title>icon</title></svg>a<svg/>b", "ab"),
        (
            "<span style='display:block'>a</span><div style='display:inline'>b</div>c",
            "a\nbc",
        ),
        ("x<ul><li>a<li hidden>no<li>b</ul>y", "x\n\n* a\n* b\n\ny"),
        (
            "<ul><li>b<ol start=9><li>c<br>d<li>e</ol><li>f",
            "* b\n  9. c\n     d\n  10. e\n* f",
        ),
        (
            "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
            "a\n  b\nc\n\n  d\n  e",
        ),
        (
            "<table><tr><th>name<th>n<tr><td>a<td>100<tr><td><td>7</table>",
            "name  n\na     100\n      7",
        ),
        ("<table><td>中文<td>x<tr><td>abc<td>y", "中文  x\nabc   y"),
        (
            "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d<tr><td>e<br>f<td>g",
            "a  b  c\n   d\ne  g\nf",
        ),
        (
            "<table>stray<caption>cap<tfoot><td>z<thead><td>a<tr hidden><td>no</table>",
            "stray\n\ncap\na\nz",
        ),
        (
            "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
            "a  b   c  f\n   dd  e",
        ),
        ("<td>a</td></table></div>b<a href=", "ab"),
        ("<div style='display:none'><b>SECRET</b></div>ok", "ok"),
        (
            "<table><tr><td><b>a</b><td>b<tr><td>c<td>d</table><ol><li>e<li>f",
            "a  b\nc  d\n\n1. e\n2. f",
        ),
        ("<span><div hidden>x</span>SECRET</div>ok", "ok"),
        ("<font><b><div hidden>x</font></b>SECRET</div>ok", "ok"),
        ("<b hidden>x<i><div>y<p>z</b>a</p>b</div>c", "a\n\nb\nc"),
        (
            "<p>a<b hidden>x<p>SECRET</b>b<ul><li><i hidden>x<li>SECRET</i>c",
            "a\n\nb\n\n* c",
        ),
        ("<table><td>a<b hidden>x<td>b</table>c<a hidden>x<div>y<a>d", "a  b\n\nc\nd"),
        ("<svg><text>shown</text></svg>", "shown"),
        (
            "<svg>x<desc>y</desc><defs><text>z</text></defs><text>a<tspan>b</tspan></text><text>c</svg>",
            "ab c",
        ),
        ("<svg><foreignObject><p>a</p></foreignObject>x<path><p>b", "a\n\nb"),
        (
            "<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><td>d<td>e",
            "a  b\n   c\nd  e",
        ),
        (
            "<table><td colspan=900>a<td>b<tr><td colspan=899>c<td>d<td>e",
            "a     b\nc  d  e",
        ),
    ],
)
@pytest.mark.parametrize("opening", ["", "<font>", "<section><span>"])
def test_extracts_visible_text(html, text, opening):
    assert extract_visible_text(opening * 2000 + html) == text


@pytest.mark.parametrize("width", [16, 80])
def test_generated_pages_match_reference_renderer(width):
    for seed in range(1500):
        nodes = random_nodes(random.Random(seed), 4)
        assert extract_visible_text(STYLESHEET + to_html(nodes), width) == render_text(
            nodes, width
        ), seed


def test_large_rowspan_offsets_all_spanned_rows():
    lines = extract_visible_text(
        "<table><tr><td rowspan=70>tall" + "<td>x<tr>" * 71
    ).splitlines()
    assert lines == ["tall  x", *["      x"] * 69, "x"]


def test_long_cells_wrap_within_column_unless_last_in_row():
    words = " ".join(["ninechars"] * 9)
    wide_chars = "中" * 45
    lines = extract_visible_text(
        f"<table><td>{words}<td>a<tr><td>{'x' * 90}<td>{words}<tr><td>{wide_chars}<td>c"
    ).splitlines()
    assert lines == [
        f"{words[:79]}   a",
        "ninechars",
        f"{'x' * 80}  {words}",
        "x" * 10,
        f"{wide_chars[:40]}  c",
        wide_chars[40:],
    ]


@pytest.mark.parametrize(
    ("level", "last"),
    [
        ("<div class=a>w", "w"),
        ("<ol><li>w", " " * 80 + "1. w"),
        ("<dl><dd>w", " " * 80 + "w"),
        ("<table><td>w", "w"),
    ],
)
def test_deeply_nested_pages_preserve_words_and_styles(level, last):
    text = extract_visible_text(
        f"<style>body * .x {{display: none}}</style>{level * 10_000}<i class=x>SECRET"
    )
    assert text.count("w") == 10_000 and text.splitlines()[-1] == last


@pytest.mark.parametrize(
    ("css", "text"),
    [
        (".x {display: none}", "a"),
        ("I, .other {display: none}", "a b"),
        (".X, #x, b.z, div > i, p i {display: none}", "a b c"),
        ("html body > div i {display: none}", "a b"),
        ("div > * > #y {display: block}", "a b\nc"),
        (".x.on {display: inline} .x {display: none}", "a b c"),
        (".x {display: none} .on {display: inline}", "a b c"),
        ("#y {visibility: visible} .x, .x i {visibility: hidden}", "a c"),
        ("div {display: none}", "a b c"),
        ("div {display: none !important}", ""),
        ("body {display: none} i:hover, b + i, :not(p, i, a) {display: none}", "a b c"),
        (
            "@import 'x'; i {display: none} @media print { b {display: none} } /* b {display: none} */",
            "a b",
        ),
        ("@media screen{.x{display:none}}", "a"),
        (
            "@MEDIA print, only screen { @media all { i {display: block} } } b {white-space: pre}",
            "a b\nc",
        ),
        (
            "@media screen and (max-width: 9px) { b {display: none} } @media not screen { i {display: none} }",
            "a b c",
        ),
        ("} , > , . {display: none} i {display: none} b {", "a b"),
    ],
)
def test_applies_css_cascade(css, text):
    body = "<div style='display: block'>a <b class='x on'>b <i id=y>c</i></b></div>"
    assert extract_visible_text(f"{body}<style>{css}</style>") == text


def test_only_active_stylesheets_apply_to_table_cells():
    stylesheet = "td.x {display: none}</style>"
    table = "<table><td class=x>a<td>b"
    assert extract_visible_text(f"<style>{stylesheet}{table}") == "b"
    assert (
        extract_visible_text(
            f"<style media=print>{stylesheet}<template><style>{stylesheet}</template>{table}"
        )
        == "a  b"
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"{}>,.#*@; b", "/*", "*/", "{display:block}"]), max_size=20
    )
)
def test_malformed_stylesheet_does_not_drop_words(css_fragments):
    assert extract_visible_text(
        f"<style>{''.join(css_fragments)}</style>one <b>two</b>"
    ).split() == ["one", "two"]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS), st.booleans()),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tag_specs):
    html = "".join(
        f"<{slash}{tag}>" + f" w{i} " * has_word
        for i, (slash, tag, has_word) in enumerate(tag_specs)
    )
    assert sorted(re.findall(r"w\d+", extract_visible_text(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<a x=' ", "&#" + "9" * 5000 + "<i>"],
)
def test_deeply_nested_or_adversarial_markup_preserves_last_word(opening):
    assert extract_visible_text(opening * 2000 + "'>end").endswith("end")


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, "<p>word " * 150_000)]
    pages = small_table(spark, rows, "page_id BIGINT, html STRING").selectExpr(
        "*", "0 AS text"
    )
    expected_texts = ["", "", "a", "a", "\n\n".join(["word"] * 150_000)]
    assert with_visible_text(pages).collect() == [
        (*row, text) for row, text in zip(rows, expected_texts)
    ]
    assert with_visible_text(pages.limit(0)).collect() == []


def test_query_matches_body_text_ignoring_whitespace(spark, small_dir):
    pages = pd.read_parquet(f"{small_dir}/pages.parquet").merge(
        page_text(spark, small_dir).toPandas(), "left"
    )
    for page in pages.itertuples():
        body = unescape(
            re.sub("<[^>]*>", "", page.html.partition("<body>")[2].replace("<li>", "*"))
        )
        assert "".join(page.text.split()) == "".join(body.split())
