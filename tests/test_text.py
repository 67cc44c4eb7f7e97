from hypothesis import strategies as st
from pyspark.sql.functions import array, array_size, length

from feedlake.functions import text
from feedlake.functions.urls import url_host
from tests.rows import assert_expression_results, evaluate_expression

PREFIXES = ("Town board.", "Town board. Hi", "a(\\E.")
TEXT_FRAGMENTS = [*PREFIXES, *"\n\r \xa0\x1c\u200b-\\'é𠀠_7"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=7).map("".join),
    min_size=80,
    max_size=80,
)


def test_clean_title(spark):
    cases = {
        "Road closed - ": "Road closed",
        "a - b -- - ": "a - b",
        "Grade A-": "Grade A",
        "a -\t": "a -",
        "two\nlines\r\n": "twolines",
        "It\\'s open": "It's open",
        "It\\\n's": "It's",
        "It\\\\'s": "It\\'s",
        "\u2003x\x1f": "x",
    }
    assert_expression_results(spark, text.clean_title("value"), cases)


def test_clean_content_strips_first_matching_prefix_once(spark):
    cases = {
        "Town board. Hello": "Hello",
        "Town board. Hi there": "Hi there",
        "Town board.Town board. Hi": "Town board. Hi",
        " Town board. Hi": "Town board. Hi",
        "\nTown board. Hi": "Hi",
        "town board. Hi": "town board. Hi",
        "Town board! Hi": "Town board! Hi",
        "Town board. \t": "",
        None: None,
    }
    assert_expression_results(spark, text.clean_content("value", PREFIXES), cases)


def test_cleaning_without_prefixes(spark):
    assert_expression_results(
        spark, text.clean_content("value", ()), {" a ": "a", "": ""}
    )
    assert_expression_results(
        spark, text.has_content("value", ()), {" a ": True, "\xa0": False, None: False}
    )


def test_terms_are_tokenized_before_lowercasing(spark):
    terms = text.split_terms(text.normalize_terms("value"))
    assert_expression_results(
        spark, terms, {"İzmir ΟΔΟΣ.Α": ["İzmir".lower(), "οδος", "α"]}
    )


def test_normalize_words_preserves_case_and_distinguishes_whitespace_from_punctuation(
    spark,
):
    cases = {
        "Ann\xa0\nLee": "Ann Lee",
        "Ann_Lee": "Ann  Lee",
        "a, b": "a   b",
        "…": "",
        None: None,
    }
    assert_expression_results(spark, text.normalize_words("value"), cases)


def test_truncate_to_words(spark):
    assert_expression_results(
        spark,
        text.truncate_to_words("value", 2),
        {"“ab, cd” ef": "“ab, cd", "ab.": "ab", "…": ""},
    )


def test_long_texts_do_not_overflow_regex_stack(spark):
    texts = ["Ab.é" * 200_000, " " * 500_000 + "x"]
    sizes_expr = array(
        length(text.normalize_terms("value")),
        array_size(text.split_sentences("value")),
        length(text.truncate_to_words("value", 100_000)),
        length(text.collapse_spaces("value")),
    )
    dense_sizes, whitespace_sizes = evaluate_expression(spark, sizes_expr, texts)
    assert (dense_sizes, whitespace_sizes) == (
        [800_000, 1, 399_998, 800_000],
        [500_001, 1, 500_001, 1],
    )


def test_url_host(spark):
    cases = {
        "https://a.example/x y": "a.example",
        "HTTP://WWW.A_b.example:8080?q#f": "www.a_b.example:8080",
        "ftp://h": "h",
        "//a.example/x": None,
        "http:///x": None,
        " https://a.example": None,
        "\nhttps://a.example": None,
        "mailto:a@b.example": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, url_host("value"), cases)
