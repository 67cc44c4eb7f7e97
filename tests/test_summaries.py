import itertools
import random

import pytest
from pyspark.sql.functions import array, col

from feedlake.functions.extracts import extract
from feedlake.operators import grouping
from feedlake.operators import summaries as operators
from feedlake.operators.extractive import ExtractiveSummarizer
from feedlake.operators.grouping import GroupPacker
from feedlake.operators.summaries import SummaryPipeline, summary_route
from feedlake.session import write_down
from feedlake.settings import SummaryLimits
from tests.comparing import rows_of
from tests.fakes import make_sql_summarizer
from tests.rows import evaluate_expression, make_df

PARTS_SCHEMA = "key string, part_no int, text string"


def make_extractive_summarizer(max_words):
    return ExtractiveSummarizer(frozenset({"the"}), max_words)


def test_sentence_selection(spark):
    cases = {
        "Rain falls. The the the! Rain, rain again?\nSun": "Rain falls. Rain, rain again? Sun",
        "Aa aa aa aa. Bb bb cc. Dd.": "Aa aa aa aa.",
        "One two three. Four five six. Seven.": "One two three. Four five six.",
        " (a a a a a, a) a a. b": "(a a a a a, a",
        "3.5 m.\xa0\r\n... \u2028Yes?! No": "3.5 m. Yes?! No",
        "The. The": "The. The",
        "The the the the. The. The the": "The the the the. The.",
        "?! …": "",
        "": "",
        None: None,
    }
    texts_df = make_df(spark, "key int, text string", enumerate(cases))
    requests_df = texts_df.selectExpr("*", "text AS kept", "'article' AS stage")
    summaries_df = make_extractive_summarizer(6)(requests_df, ["key"])
    assert {row["kept"]: row["summary"] for row in rows_of(summaries_df)} == cases


def test_summary_route_switches_at_context_limit(spark):
    sizes = [0, 16_284, 16_285, 16_384, 16_385]
    routes_expr = array(
        summary_route(col("value")),
        summary_route(col("value"), SummaryLimits(reserve=100)),
    )
    actual = evaluate_expression(spark, routes_expr, sizes, "bigint")
    assert [routes.count("stuff") for routes in actual] == [2, 2, 1, 1, 0]


@pytest.mark.parametrize(
    "limits", [{"overlap": 1_000}, {"collapse": 0}, {"reserve": 16_300}]
)
def test_rejects_invalid_limits(limits):
    with pytest.raises(ValueError):
        SummaryLimits(**limits)


def test_non_shrinking_summary_fails_only_affected_key(spark):
    parts_df = make_df(
        spark,
        PARTS_SCHEMA,
        [("long", 0, "a b c"), ("long", 1, "d e f"), ("short", 0, "a")],
    )
    pipeline = SummaryPipeline(
        make_sql_summarizer("text"), limits=SummaryLimits(collapse=4)
    )
    collapsed = rows_of(pipeline.collapsed(parts_df, ["key"]))
    assert {row["key"]: row["text"] for row in collapsed} == {
        "long": None,
        "short": "a",
    }


def test_failed_chunk_fails_entire_article(spark):
    texts = ["a", "a b c", "a b c\n\nd e f", "a b c\n\nd broken f"]
    summarizer = make_sql_summarizer(
        "if(text LIKE '%broken%', NULL, stage || ':' || left(text, 5))"
    )
    pipeline = SummaryPipeline(
        summarizer, limits=SummaryLimits(6, chunk=3, overlap=0, min_words=2)
    )

    routed_df = pipeline.routed(
        make_df(spark, "table_id bigint, content string", enumerate(texts))
    )

    actual = routed_df.sort("table_id").select("route", "status", "summary").collect()
    assert actual == [
        ("stuff", "too_short", None),
        ("stuff", "ok", "article:a b c"),
        ("map_reduce", "ok", "reduce:map:a"),
        ("map_reduce", "failed", None),
    ]


def test_two_round_collapse_converges_when_another_key_diverges(spark):
    parts = [("healthy", part_no, "a b c") for part_no in range(8)] + [
        ("growing", 0, "a b c d e")
    ]
    summarizer = make_sql_summarizer("if(key = 'growing', repeat('x ', 1000), 'x')")
    pipeline = SummaryPipeline(summarizer, limits=SummaryLimits(collapse=4))
    collapsed = rows_of(
        pipeline.collapsed(make_df(spark, PARTS_SCHEMA, parts), ["key"])
    )
    assert {row["key"]: (row["n_rounds"], row["text"]) for row in collapsed} == {
        "healthy": (2, "x\n\nx"),
        "growing": (1, None),
    }


def test_joined_texts_handle_nulls_and_sort_key_ties(spark):
    parts = [("tied", 0, "b"), ("tied", 0, "a a"), ("tied", 1, "c"), ("null", 0, None)]
    parts += [("unplaced", 0, "y"), ("unplaced", None, "z"), (None, 0, "word " * 200)]
    pipeline = SummaryPipeline(
        make_sql_summarizer("text"), limits=SummaryLimits(100, min_words=1)
    )

    actual_df = pipeline.joined(
        make_df(spark, PARTS_SCHEMA, parts), ["key"], ["part_no"]
    )

    assert dict(actual_df.collect()) == {
        "tied": "a a\n\nb\n\nc",
        "null": "",
        "unplaced": "z\n\ny",
    }
    assert pipeline.joined(
        make_df(spark, PARTS_SCHEMA, []), ["key"], ["part_no"]
    ).isEmpty()


def test_joined_texts_are_materialized_as_chunks_not_paragraphs(spark, monkeypatch):
    materialized_columns = []

    def write_down_spy(df):
        materialized_columns.append(df.columns)
        return write_down(df)

    monkeypatch.setattr(operators, "write_down", write_down_spy)
    parts_df = make_df(
        spark, PARTS_SCHEMA, [("long", part_no, "word " * 40) for part_no in range(5)]
    )
    limits = SummaryLimits(100, chunk=15, overlap=2, collapse=1_000, min_words=1)
    SummaryPipeline(make_sql_summarizer("'x'"), limits=limits).joined(
        parts_df, ["key"], ["part_no"]
    )

    assert [
        "chunk_no" in columns for columns in materialized_columns if "text" in columns
    ] == [True]


@pytest.mark.parametrize(
    ("sizes", "last_block"),
    [([], None), ([5, 5], None), ([5, 6], 0), ([3, 3, 4], None), ([3, 3, 5], 1)],
)
def test_stored_blocks_returns_last_block_to_pack(
    spark, monkeypatch, sizes, last_block
):
    monkeypatch.setattr(grouping, "BLOCK_PARTS", 2)
    parts = [("a", part_no, "part", size) for part_no, size in enumerate(sizes)]
    packer = GroupPacker(["key"], limit=10)
    _, actual = packer.stored_blocks(
        make_df(spark, f"{PARTS_SCHEMA}, n_tokens bigint", parts)
    )
    assert actual == last_block
