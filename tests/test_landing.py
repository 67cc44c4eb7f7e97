import datetime

import pytest

from feedlake.operators.admission import RequiredValueError
from feedlake.operators.pages import StoredPages
from feedlake.plans import loading
from feedlake.schemas import FEED_ENTRIES_SCHEMA, LANDING_SCHEMA, WEB_PAGES_SCHEMA
from feedlake.sources.landing import LandingTable
from tests.comparing import assert_same_rows, rows_of
from tests.rows import (
    NOON,
    TODAY,
    article,
    collect_sorted_column,
    entry,
    make_df,
    hours,
)

YESTERDAY = TODAY - datetime.timedelta(days=1)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingTable(spark, str(tmp_path / "landing"))


@pytest.fixture
def no_pages(spark):
    return StoredPages(make_df(spark, WEB_PAGES_SCHEMA, []))


def test_reloading_history_does_not_drop_or_duplicate_rows(spark, landing):
    history = [article(1, content=None), article(2**40, content="", url="")]
    landing.load_history(make_df(spark, LANDING_SCHEMA, history))
    landing.load_history(make_df(spark, LANDING_SCHEMA, [history[1], article(5)]))
    assert_same_rows(rows_of(landing.read()), [*history, article(5)])


def test_generated_keys_are_unique_and_greater_than_existing_keys(spark, landing):
    landing.load_history(make_df(spark, LANDING_SCHEMA, [article(2**40)]))
    landing.append(make_df(spark, LANDING_SCHEMA, [article(2**41)]))
    duplicates_df = make_df(
        spark, LANDING_SCHEMA, [article(0), article(0, extraction_date=YESTERDAY)] * 25
    )

    first_keys = collect_sorted_column(
        landing.insert(duplicates_df.drop("table_id").repartition(7), "first"),
        "table_id",
    )
    replay_keys = collect_sorted_column(
        landing.insert(duplicates_df.drop("table_id"), "first"), "table_id"
    )
    second_keys = collect_sorted_column(
        landing.insert(duplicates_df.drop("table_id")), "table_id"
    )

    stored_keys = collect_sorted_column(landing.read(), "table_id")
    assert replay_keys == []
    assert stored_keys == [2**40, 2**41, *first_keys, *second_keys]
    assert len(set(stored_keys)) == 102


def test_null_in_required_column_rejects_entire_write(spark, landing):
    df = make_df(
        spark,
        LANDING_SCHEMA,
        [article(1), article(2, title=None), article(3, author=None)],
    )
    with pytest.raises(RequiredValueError, match="author, title"):
        landing.insert(df.drop("table_id"))
    with pytest.raises(RequiredValueError, match="author, title"):
        landing.load_history(df)
    with pytest.raises(Exception, match="null in required column"):
        landing.append(df)
    assert landing.read().isEmpty()


def test_null_in_required_column_quarantines_entire_pull(spark, landing, tmp_path):
    entries = [
        entry(1),
        entry(2, link=None, published="soon"),
        entry(3, feed_url="b", title=""),
    ]
    quarantine = loading.row_quarantine_table(spark, str(tmp_path / "quarantine"))

    loading.insert_complete_pulls(
        make_df(spark, FEED_ENTRIES_SCHEMA, entries), landing, quarantine
    )

    assert collect_sorted_column(landing.read(), "url") == ["https://news.example/3"]
    null_columns_by_entry = {
        row["entry_id"]: row["null_columns"] for row in rows_of(quarantine.read())
    }
    assert null_columns_by_entry == {1: [], 2: ["published_date", "url"]}


def test_new_urls_and_unlinked_entries_are_inserted_once(
    spark, landing, no_pages, tmp_path
):
    landing.load_history(
        make_df(spark, LANDING_SCHEMA, [article(1), article(9, url="Unknown link")])
    )
    ledger = loading.unlinked_ledger_table(spark, str(tmp_path / "ledger"))
    # Simulate a run that failed after writing the ledger but before writing the landing table.
    ledger.append(make_df(spark, "entry_id bigint", [(3,)]), "stopped")

    def insert(*entries):
        entries_df = make_df(spark, FEED_ENTRIES_SCHEMA, entries)
        return collect_sorted_column(
            loading.insert_new_urls(entries_df, no_pages, landing, ledger), "entry_id"
        )

    entries = [entry(1), entry(2), entry(3, link=None), entry(3, link=None)]
    assert insert(*entries) == [2, 3]
    assert insert(*entries) == []
    assert insert(*entries, entry(9, link=None)) == [9]
    assert landing.read().count() == 5


def test_merge_preserves_keys_and_is_idempotent(spark, no_pages, tmp_path):
    article_table = loading.article_table(spark, str(tmp_path / "articles"))
    history = [article(1), article(2), article(3), article(50, url="Unknown link")]
    loading.initialize_article_table(
        make_df(spark, LANDING_SCHEMA, history), article_table
    )
    entries = [
        entry(1, content=[None]),
        entry(2, fetched_at=NOON - hours(24)),
        entry(4),
    ]

    def merge():
        merged_df = loading.merge_entries(
            make_df(spark, FEED_ENTRIES_SCHEMA, entries), no_pages, article_table
        )
        return sorted(rows_of(merged_df), key=lambda row: row["table_id"])

    first_run, second_run = merge(), merge()

    assert [row["action"] for row in first_run] == [
        "updated",
        "kept",
        "kept",
        "inserted",
    ]
    assert (first_run[0]["table_id"], first_run[0]["content"]) == (1, None)
    assert first_run[3]["table_id"] > 50
    assert second_run == [{**row, "action": "kept"} for row in first_run]
