"""Tests for HTML text extraction. The pages are synthetic and many are deliberately malformed."""

import html
import time
from html.entities import html5

from pyspark.sql.functions import array, col, lit

from feedlake.functions import markup
from feedlake.functions.entities import decode_entities
from tests.rows import assert_expression_results, evaluate_expression


def test_extracts_page_text(spark):
    cases = {
        "<p>a <b>b</b></p><p> c  &amp;&nbsp;d</p>": "a b c & d",
        "<p>a</p><p></p><p>b</p>": "a  b",
        "<P class='x>y'>a<br>b</P>": "ab",
        "<div><p>a<p>b</div>c<p>d": "a b d",
        "<pre>x</pre><picture>y</picture><!-- <p>z</p> -->": "",
        "<p>a<script>'</p><!--'</script>b<style>p{}</style>c</p>-->": "abc",
        "<p>a<!-- <script> -->b</p></script>": "ab",
        '<a title="<p>">x</a><p>1 < 2 &lt;b&gt;</p>': "1 < 2 <b>",
        "<p>a</link>b</li>c": "ab",
        "<p>a<script>cut off": "a",
        "<p>a<img src='cut off": "a",
        "<p>a <<b>p> b <<!-- -->/p> c</p>": "a <p> b </p> c",
        "plain text": "",
        None: None,
    }
    assert_expression_results(spark, markup.page_text("value"), cases)


def test_last_paragraph_preserves_whitespace(spark):
    cases = {
        "<p>a</p><p> c  &amp; d</p>": " c  & d",
        "<p>a</p><p></p>": "",
        "text": "",
        None: "",
    }
    assert_expression_results(spark, markup.last_paragraph("value"), cases)


def test_extracts_page_title(spark):
    cases = {
        "<TITLE lang=en> A &amp; <b>B</b> </TITLE><title>C</title>": " A & B ",
        "<!-- <title>old</title> --><title></title>": "",
        "<title>cut off": None,
        "<h1>Heading</h1>": None,
    }
    assert_expression_results(
        spark, markup.page_title("value", lit("https://news.example"), ["forum"]), cases
    )


def test_forum_pages_use_headings_as_title(spark):
    page = "<title>Forum</title><h1>A <i>b</i></h1><H1>c</H1><h1>open"
    cases = {page: "A bc", "": "", None: None}
    assert_expression_results(
        spark,
        markup.page_title("value", lit("https://a.example?forum"), ["forum"]),
        cases,
    )


def test_entity_decoding_matches_standard_library(spark):
    code_points = [
        0,
        9,
        38,
        65,
        128,
        129,
        150,
        159,
        160,
        0xD800,
        0xFEFF,
        0x1F6A7,
        0x110000,
        10**30,
    ]
    texts = [
        " ".join(f"&{name}" for name in html5),
        "".join(
            f"&#{code_point};&#x{code_point:x}.&#X000{code_point:X};"
            for code_point in code_points
        ),
        "&amp;lt; &#38;amp; &notit; &ampx &bogus; &; &# &#x; & AT&T &",
        "",
    ]
    assert_expression_results(
        spark,
        decode_entities(col("value")),
        {text: html.unescape(text) for text in texts},
    )


def test_extracts_text_from_very_long_page(spark):
    page = "<p>" + "<b a='1'>x</b> < &amp; " * 50_000 + "<script>" + "<p>" * 50_000
    assert evaluate_expression(spark, markup.page_text("value"), [page]) == [
        ("x < & " * 50_000).strip()
    ]


def test_unclosed_markup_does_not_take_quadratic_time(spark):
    pages = [
        fragment * 100_000
        for fragment in ("<title>x", "<p ", "x<y ", "<!-- ", "<script>")
    ]
    text_and_title = array(
        markup.page_text("value"), markup.page_title("value", lit(""), ())
    )
    start = time.monotonic()
    assert evaluate_expression(spark, text_and_title, pages) == [["", None]] * len(
        pages
    )
    assert time.monotonic() - start < 60
