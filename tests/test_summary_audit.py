"""Tests for auditing summaries against their articles. All texts and model replies are synthetic."""

import pytest

from feedlake.reports import summaries as reports
from feedlake.schemas import LANDING_SCHEMA, MODEL_REPLIES_SCHEMA
from feedlake.session import write_down
from tests.rows import NOON, article, make_df, make_summary_body


def run_audit(spark, contents, summaries):
    """Audit (`table_id`, content) and (`table_id`, stage, `chunk_no`, summary) tuples; return sorted rows."""
    landing_rows = [
        article(table_id, content=content) for table_id, content in contents
    ]
    replies = [
        {
            "reply_id": reply_id,
            "table_id": table_id,
            "stage": stage,
            "chunk_no": chunk_no,
        }
        | {"received_at": NOON, "status": 200, "body": make_summary_body(summary)}
        for reply_id, (table_id, stage, chunk_no, summary) in enumerate(summaries)
    ]
    audit_df = reports.summary_audit(
        make_df(spark, LANDING_SCHEMA, landing_rows),
        make_df(spark, MODEL_REPLIES_SCHEMA, replies),
    )
    return sorted(map(tuple, audit_df.collect()), key=repr)


def test_handles_nulls_duplicate_ids_and_texts_without_words(spark):
    contents = [
        (1, "Rain, rain; SUN"),
        (2, None),
        (3, "fog"),
        (3, "fog"),
        (None, "rain"),
    ]
    summaries = [
        (1, "article", 0, "rain sun sun hail"),
        (1, "map", None, "!"),
        (1, None, 0, "Sun"),
    ]
    summaries += [
        (2, "article", 0, ""),
        (2, "map", 0, "a b"),
        (3, "map", 0, "fog hail"),
    ]
    summaries += [(4, "article", 0, "no such article"), (None, "article", 0, "rain")]

    assert run_audit(spark, contents, summaries) == [
        (1, "article", 0, 3, 4, "unwanted", 3 / 4, 1 / 3),
        (1, "map", None, 3, 0, None, None, None),
        (1, None, 0, 3, 1, "unwanted", 1.0, None),
        (2, "article", 0, 0, 0, "ok", None, None),
        (2, "map", 0, 0, 2, None, 0.0, 0.0),
        *[(3, "map", 0, 1, 2, None, 1.0, 0.0)] * 2,
    ]


@pytest.mark.usefixtures("distributed")
def test_every_chunk_bucket_is_compared_with_full_article(spark):
    chunk_nos = [-1_500, 1_000, 2_999, 3_000, 999]
    actual = run_audit(
        spark,
        [(1, "a b c")],
        [(1, "map", chunk_no, "b c a x") for chunk_no in chunk_nos],
    )
    assert actual == [
        (1, "map", chunk_no, 3, 4, None, 3 / 4, 1 / 3) for chunk_no in chunk_nos
    ]


@pytest.mark.usefixtures("distributed")
def test_unigrams_and_bigrams_are_not_shuffled(spark, monkeypatch):
    plan_lines = []

    def write_down_spy(df):
        plan_lines.extend(
            df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        return write_down(df)

    monkeypatch.setattr(reports, "write_down", write_down_spy)
    run_audit(spark, [(1, "a b c")], [(1, "article", 0, "a b")])

    shuffles = [line for line in plan_lines if "Exchange hashpartitioning" in line]
    assert shuffles and not any("gram" in line for line in shuffles)
