"""Tests for resuming batch jobs after a partial run."""

import datetime

import pytest

from feedlake.operators.pages import StoredPages
from feedlake.operators.summaries import SummaryPipeline
from feedlake.plans.daily import DailyRun
from feedlake.plans.summarize import backfill_summaries, summary_table
from feedlake.schemas import (
    FEED_DOCUMENTS_SCHEMA,
    FEEDS_SCHEMA,
    LANDING_SCHEMA,
    WEB_PAGES_SCHEMA,
)
from feedlake.settings import SummaryLimits
from feedlake.sources.table import Table
from tests.comparing import rows_of
from tests.fakes import Stop, annotate, make_sql_summarizer, fail_after_each_load
from tests.rows import (
    FEED_URL,
    TODAY,
    article,
    collect_sorted_column,
    make_document,
    entry,
    make_df,
)

LIMITS = SummaryLimits(min_words=1)


def test_daily_run_retries_only_failed_summaries(spark, tmp_path):
    feeds = make_df(spark, FEEDS_SCHEMA, [(FEED_URL,)])
    pages = StoredPages(make_df(spark, WEB_PAGES_SCHEMA, []))
    documents = make_df(spark, FEED_DOCUMENTS_SCHEMA, [make_document(1, entry(1))])

    def run_daily(summary_sql):
        pipeline = SummaryPipeline(make_sql_summarizer(summary_sql), limits=LIMITS)
        edition_df = DailyRun(spark, str(tmp_path), annotate, pipeline).run(
            feeds, documents, pages
        )
        return [(row["status"], row["summary"]) for row in rows_of(edition_df)]

    assert run_daily("string(NULL)") == [("failed", None)]
    assert (
        run_daily("'second run'") == run_daily("'third run'") == [("ok", "second run")]
    )


def test_second_run_on_same_day_processes_only_new_rows(spark, tmp_path):
    feeds = make_df(spark, FEEDS_SCHEMA, [(FEED_URL,)])
    pages = StoredPages(make_df(spark, WEB_PAGES_SCHEMA, []))
    for run_no in (1, 2):
        pipeline = SummaryPipeline(
            make_sql_summarizer(f"'run {run_no}'"), limits=LIMITS
        )
        documents = make_df(
            spark, FEED_DOCUMENTS_SCHEMA, [make_document(run_no, entry(run_no))]
        )
        edition_df = DailyRun(spark, str(tmp_path), annotate, pipeline).run(
            feeds, documents, pages
        )
    assert collect_sorted_column(edition_df, "summary") == ["run 1", "run 2"]
    assert Table.open(spark, f"{tmp_path}/annotations").read().count() == 2


def test_backfill_generates_only_missing_summaries(spark, tmp_path, monkeypatch):
    days = [TODAY + datetime.timedelta(days=i // 2) for i in range(4)]
    landing_df = make_df(
        spark,
        LANDING_SCHEMA,
        [article(n, extraction_date=day) for n, day in enumerate(days)],
    )
    target = summary_table(spark, str(tmp_path / "summaries"))

    def run_backfill(summary_sql):
        pipeline = SummaryPipeline(make_sql_summarizer(summary_sql), limits=LIMITS)
        backfill_summaries(landing_df, pipeline, target, articles_per_increment=2)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        fail_after_each_load(patch)
        run_backfill("if(table_id = 1, NULL, 'first run')")
    run_backfill("'second run'")
    loads_before = target.loads()
    run_backfill("'third run'")

    summaries = [row["summary"] for row in rows_of(target.read().sort("table_id"))]
    assert summaries == ["first run", "second run", "second run", "second run"]
    assert target.loads() == loads_before
