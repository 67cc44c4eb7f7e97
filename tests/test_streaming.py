"""Tests for streaming queries with late-arriving data and a crash and restart after each write."""

import datetime
import shutil
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from feedlake.operators.pages import StoredPages
from feedlake.plans.enrich import annotation_table
from feedlake.plans.loading import unlinked_ledger_table
from feedlake.plans.repair import repair_landing
from feedlake.schemas import (
    FEED_DOCUMENTS_SCHEMA,
    FEED_ENTRIES_SCHEMA,
    LANDING_SCHEMA,
    WEB_PAGES_SCHEMA,
)
from feedlake.sources.landing import LandingTable
from feedlake.streaming import articles, bodies, gaps, links
from feedlake.streaming.increments import FileStreamSource, StreamConfig
from tests.comparing import rows_of
from tests.fakes import annotate, fail_after_each_load
from tests.rows import (
    NOON,
    TODAY,
    article,
    collect_sorted_column,
    make_document,
    entry,
    make_df,
    hours,
    response,
    write_parquet,
)


@pytest.fixture
def progress(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def arrive(tmp_path):
    """Return a helper that writes rows as one new file in the schema's source directory."""

    def write_source_file(schema, *rows):
        source_dir = tmp_path / "-".join(schema.names)
        write_parquet(source_dir / f"{uuid.uuid4().hex}.parquet", schema, rows)
        return FileStreamSource(str(source_dir))

    return write_source_file


@pytest.fixture
def with_stops(monkeypatch):
    """Return a helper that crashes a query after each of its first writes, then runs it to completion."""

    def run_with_crashes(start_query, n_crashes):
        with monkeypatch.context() as patch:
            fail_after_each_load(patch)
            for _ in range(n_crashes):
                with pytest.raises(StreamingQueryException, match="Stop"):
                    start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_crashes


def test_urls_are_deduplicated_across_micro_batches(
    spark, tmp_path, arrive, progress, with_stops
):
    landing = LandingTable(spark, str(tmp_path / "landing"))
    state_table = unlinked_ledger_table(spark, str(tmp_path / "ledger"))
    pages = StoredPages(make_df(spark, WEB_PAGES_SCHEMA, []))
    source = arrive(FEED_ENTRIES_SCHEMA, entry(1), entry(2, link=None))

    def start_query():
        return articles.insert_new_urls_stream(
            source, pages, landing, state_table, progress
        )

    with_stops(start_query, n_crashes=1)
    arrive(FEED_ENTRIES_SCHEMA, entry(1), entry(2, link=None), entry(3))
    start_query().awaitTermination()

    assert collect_sorted_column(landing.read(), "title") == [
        "Title 1",
        "Title 2",
        "Title 3",
    ]


def test_newer_date_replaces_latest_batch_even_if_empty(
    spark, tmp_path, arrive, progress, with_stops
):
    target = articles.latest_batch_table(spark, str(tmp_path / "latest"))
    tomorrow = {"extraction_date": TODAY + datetime.timedelta(days=1)}

    def process_batch(*rows, n_crashes=0):
        source = arrive(LANDING_SCHEMA, *rows)
        with_stops(
            lambda: articles.maintain_latest_batch(source, target, progress), n_crashes
        )
        return collect_sorted_column(target.read(), "table_id")

    assert process_batch(article(1), n_crashes=1) == [1]
    assert process_batch(article(2), n_crashes=1) == [1, 2]
    assert process_batch(article(3), article(4, content=" ", **tomorrow)) == []
    assert process_batch(article(5)) == []
    assert process_batch(article(6, **tomorrow)) == [6]


def test_annotations_are_appended_once_per_stream(
    spark, tmp_path, arrive, progress, with_stops
):
    target = annotation_table(spark, str(tmp_path / "annotations"))
    source = arrive(LANDING_SCHEMA, article(1), article(2, content=None))
    with_stops(
        lambda: articles.annotate_article_stream(source, annotate, target, progress),
        n_crashes=1,
    )
    assert collect_sorted_column(target.read(), "table_id") == [1]

    # A second stream also starts at batch ID 0, which must not be treated as a replay.
    write_parquet(tmp_path / "other" / "rows.parquet", LANDING_SCHEMA, [article(3)])
    other_source = FileStreamSource(str(tmp_path / "other"))
    other_config = StreamConfig(str(tmp_path / "fresh"))
    articles.annotate_article_stream(
        other_source, annotate, target, other_config
    ).awaitTermination()
    assert collect_sorted_column(target.read(), "table_id") == [1, 3]


def test_late_entry_replaces_first_seen_record(
    spark, tmp_path, arrive, progress, with_stops
):
    registry = links.link_registry_table(spark, str(tmp_path / "links"))
    source = arrive(FEED_ENTRIES_SCHEMA, entry(1, link="same"), entry(2))
    with_stops(lambda: links.upsert_links(source, registry, progress), n_crashes=1)
    arrive(
        FEED_ENTRIES_SCHEMA,
        entry(3, link="same", fetched_at=NOON - hours(500), title=None),
        entry(2),
    )
    with_stops(lambda: links.upsert_links(source, registry, progress), n_crashes=1)

    actual = rows_of(registry.read().sort("link"))
    assert [
        (r["entry_id"], r["title"], r["first_seen"], r["last_seen"]) for r in actual
    ] == [
        (2, "Title 2", NOON, NOON),
        (3, None, NOON - hours(500), NOON),
    ]


def test_publications_are_counted_once_across_micro_batches(
    spark, tmp_path, arrive, progress, with_stops
):
    state_table = links.publication_state_table(spark, str(tmp_path / "ledger"))
    volumes = links.volume_table(spark, str(tmp_path / "volumes"))

    def process_batch(*entries, n_crashes):
        source = arrive(FEED_ENTRIES_SCHEMA, *entries)
        with_stops(
            lambda: links.count_publications(source, state_table, volumes, progress),
            n_crashes,
        )
        return [
            row["n_publications"]
            for row in rows_of(volumes.read().sort("window_start"))
        ]

    assert process_batch(entry(1), entry(1), n_crashes=0) == [1, 1, 1, 1]
    previous_day_entry = entry(2, fetched_at=NOON - hours(18))
    assert process_batch(entry(1), previous_day_entry, n_crashes=2) == [
        1,
        1,
        1,
        2,
        1,
        1,
        1,
    ]


def test_late_pulls_update_coverage_gaps(spark, tmp_path, arrive, progress, with_stops):
    state_table = gaps.pull_status_table(spark, str(tmp_path / "ledger"))
    coverage = gaps.coverage_table(spark, str(tmp_path / "coverage"))

    def process_batch(successful=(), failed=(), n_crashes=0):
        pulls = [
            make_document(0, fetched_at=NOON + hours(offset)) for offset in successful
        ]
        pulls += [
            make_document(0, fetched_at=NOON + hours(offset), xml="")
            for offset in failed
        ]
        source = arrive(FEED_DOCUMENTS_SCHEMA, *pulls)
        with_stops(
            lambda: gaps.track_gaps(source, state_table, coverage, progress), n_crashes
        )
        return sorted(
            ((start - NOON) / hours(1), (end - NOON) / hours(1), n_failed)
            for _, start, end, n_failed in map(
                dict.values, rows_of(gaps.read_gaps(coverage))
            )
        )

    assert process_batch(successful=[0, 60], failed=[-5, 0, 10, 60, 70]) == [(0, 60, 1)]
    assert process_batch(successful=[30], failed=[40, 40], n_crashes=2) == [
        (0, 30, 1),
        (30, 60, 2),
    ]
    assert process_batch(successful=[24, 31], failed=[59]) == [(31, 60, 3)]
    assert process_batch(successful=[45]) == []


def test_pages_and_entries_join_regardless_of_arrival_order(
    spark, tmp_path, arrive, progress, with_stops
):
    state_table = bodies.timeline_state_table(spark, str(tmp_path / "ledger"))
    target = bodies.body_table(spark, str(tmp_path / "bodies"))
    url = "https://news.example/story"
    epsilon = datetime.timedelta(microseconds=1)

    def process_batch(entries=(), pages=(), n_crashes=0):
        pending_entries = (
            entry(key, link=url, content=None, fetched_at=ts) for key, ts in entries
        )
        responses = (
            response(key, url, f"<p>{key}</p>", fetched_at=ts) for key, ts in pages
        )
        sources = arrive(FEED_ENTRIES_SCHEMA, *pending_entries), arrive(
            WEB_PAGES_SCHEMA, *responses
        )
        with_stops(
            lambda: bodies.enrich_entry_bodies(*sources, state_table, target, progress),
            n_crashes,
        )
        return {row["entry_id"]: row["content"] for row in rows_of(target.read())}

    pages_outside_window = [
        (10, NOON - hours(24) - epsilon),
        (11, NOON + hours(1) + epsilon),
    ]
    assert process_batch(entries=[(1, NOON)], pages=pages_outside_window) == {1: ""}
    assert process_batch(pages=[(12, NOON - hours(24))], n_crashes=2) == {1: "12"}
    assert process_batch(entries=[(1, NOON), (2, NOON + hours(25))]) == {
        1: "12",
        2: "11",
    }
    assert process_batch(pages=[(14, NOON + hours(1)), (13, NOON + hours(1))]) == {
        1: "14",
        2: "11",
    }
    assert process_batch(pages=[(15, NOON - hours(2_000)), (16, NOON + hours(50))]) == {
        1: "14",
        2: "11",
    }


def test_table_stream_reads_only_committed_loads(spark, tmp_path, progress):
    landing = LandingTable(spark, str(tmp_path / "landing"))
    latest = articles.latest_batch_table(spark, str(tmp_path / "latest"))
    annotations = annotation_table(spark, str(tmp_path / "annotations"))

    def run_streams():
        source = FileStreamSource(landing.path)
        annotation_config = StreamConfig(str(tmp_path / "other"))
        articles.maintain_latest_batch(source, latest, progress).awaitTermination()
        articles.annotate_article_stream(
            source, annotate, annotations, annotation_config
        ).awaitTermination()
        return [
            collect_sorted_column(table.read(), "table_id")
            for table in (latest, annotations)
        ]

    landing.append(make_df(spark, LANDING_SCHEMA, [article(1)]), "first")
    (committed_dir,) = (tmp_path / "landing").glob("load=*")
    uncommitted_dir = committed_dir.with_name("load=000000002~add~second~")
    shutil.copytree(
        committed_dir, uncommitted_dir, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    assert run_streams() == [[1], [1]]
    landing.append(make_df(spark, LANDING_SCHEMA, [article(2)]), "second")
    assert run_streams() == [[1, 2], [1, 2]]


def test_repair_propagates_to_existing_and_new_streams(spark, tmp_path):
    landing = LandingTable(spark, str(tmp_path / "landing"))
    rows = [article(1), article(2, content=None), article(3, title="Unknown title")]
    landing.load_history(make_df(spark, LANDING_SCHEMA, rows))
    pages = [
        response(n, rows[n]["url"], "<title>Found</title><p>Text</p>") for n in (1, 2)
    ]

    def run_streams(name):
        source = FileStreamSource(landing.path)
        latest = articles.latest_batch_table(spark, f"{tmp_path}/{name}/latest")
        annotations = annotation_table(spark, f"{tmp_path}/{name}/annotations")
        latest_config, annotation_config = (
            StreamConfig(f"{tmp_path}/{name}/progress-{n}") for n in (1, 2)
        )
        articles.maintain_latest_batch(source, latest, latest_config).awaitTermination()
        articles.annotate_article_stream(
            source, annotate, annotations, annotation_config
        ).awaitTermination()
        return latest, annotations

    assert [
        collect_sorted_column(table.read(), "table_id")
        for table in run_streams("before")
    ] == [[1, 3]] * 2
    repair_landing(landing, StoredPages(make_df(spark, WEB_PAGES_SCHEMA, pages)))

    for name, newly_annotated in {"before": [2, 3], "after": [1, 2, 3]}.items():
        latest, annotations = run_streams(name)
        assert collect_sorted_column(latest.read(), "cleaned_title") == [
            "Found",
            "Title 1",
            "Title 2",
        ]
        assert collect_sorted_column(annotations.read(), "content_nouns") == [
            ["Found"],
            ["Title 1"],
            ["Title 2"],
        ]
        last_load_df = annotations.read_loads(annotations.loads()[-1].name)
        assert collect_sorted_column(last_load_df, "table_id") == newly_annotated


def test_very_late_row_does_not_scan_intermediate_partitions(
    spark, tmp_path, arrive, progress
):
    state_table = links.publication_state_table(spark, str(tmp_path / "ledger"))
    volumes = links.volume_table(spark, str(tmp_path / "volumes"))
    source = arrive(FEED_ENTRIES_SCHEMA, entry(1))
    links.count_publications(source, state_table, volumes, progress).awaitTermination()
    # Corrupt the existing date partition so the query fails unless that partition is pruned.
    for path in (tmp_path / "ledger").rglob("*.parquet"):
        path.write_bytes(b"ruined")
    arrive(
        FEED_ENTRIES_SCHEMA,
        *(entry(2, fetched_at=NOON + hours(offset)) for offset in (-500, 500)),
    )
    links.count_publications(source, state_table, volumes, progress).awaitTermination()
    assert collect_sorted_column(volumes.read(), "n_publications") == [1] * 12
