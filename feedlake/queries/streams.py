"""Queries that run the streaming jobs by replaying stored tables in several micro-batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.enrich import annotation_table, read_annotator
from feedlake.plans.ingest import Ingest
from feedlake.queries.landing import create_ingest_on_copy
from feedlake.session import new_scratch_path
from feedlake.sources.inputs import read_input
from feedlake.sources.page_store import PageStore
from feedlake.streaming import articles, bodies, gaps, links, unseen
from feedlake.streaming.increments import (
    FileStreamSource,
    StreamConfig,
    replay_as_stream,
    replay_in_order,
)

NUM_MICRO_BATCHES = 3


def _replay_input(spark: SparkSession, data: str, name: str) -> FileStreamSource:
    return replay_as_stream(
        read_input(spark, data, name), new_scratch_path(spark, name), NUM_MICRO_BATCHES
    )


def _create_progress(spark: SparkSession) -> StreamConfig:
    return StreamConfig(new_scratch_path(spark, "progress"))


def _create_ingest_with_page_store(spark: SparkSession, data: str) -> Ingest:
    """Create an ingest job with pre-extracted pages so each micro-batch reads only those it needs."""
    page_store = PageStore(spark, new_scratch_path(spark, "pages"))
    page_store.load(read_input(spark, data, "web_pages"))
    return replace(create_ingest_on_copy(spark, data), pages=page_store)


def ingest_stream(spark: SparkSession, data: str) -> DataFrame:
    """Ingest the feed documents as a stream and return the appended rows."""
    ingest = _create_ingest_with_page_store(spark, data)
    existing_loads = set(ingest.landing.loads())
    documents = _replay_input(spark, data, "feed_documents")
    articles.ingest_document_stream(
        documents, ingest, _create_progress(spark)
    ).awaitTermination()
    new_load_names = (
        load.name for load in ingest.landing.loads() if load not in existing_loads
    )
    return ingest.landing.read_loads(*new_load_names)


def stream_land_once(spark: SparkSession, data: str) -> DataFrame:
    """Stream overlapping feed pulls, deduplicating by URL, and return the appended rows."""
    ingest = _create_ingest_with_page_store(spark, data)
    stream_config = _create_progress(spark)
    documents = read_input(spark, data, "feed_documents")
    source_path = new_scratch_path(spark, "inbox")
    for source in replay_in_order(
        documents, "fetch_id", source_path, NUM_MICRO_BATCHES
    ):
        unseen.ingest_unseen_stream(source, ingest, stream_config).awaitTermination()
    return ingest.landing.read_traced()


def stream_clean_latest(spark: SparkSession, data: str) -> DataFrame:
    """Incrementally maintain the latest cleaned batch as landing rows arrive."""
    target = articles.latest_batch_table(spark, new_scratch_path(spark, "latest"))
    landing = _replay_input(spark, data, "landing")
    articles.maintain_latest_batch(
        landing, target, _create_progress(spark)
    ).awaitTermination()
    return target.read()


def stream_enrich(spark: SparkSession, data: str) -> DataFrame:
    """Append annotations for non-empty articles as they arrive."""
    target = annotation_table(spark, new_scratch_path(spark, "annotations"))
    landing = _replay_input(spark, data, "landing")
    annotator = read_annotator(spark, data)
    articles.annotate_article_stream(
        landing, annotator, target, _create_progress(spark)
    ).awaitTermination()
    return target.read()


def stream_new_links(spark: SparkSession, data: str) -> DataFrame:
    """Upsert streamed entries into a registry with one row per link."""
    registry = links.link_registry_table(spark, new_scratch_path(spark, "links"))
    entries = _replay_input(spark, data, "feed_entries")
    links.upsert_links(entries, registry, _create_progress(spark)).awaitTermination()
    return registry.read()


def stream_rolling_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count publications per feed over a 24-hour sliding window."""
    state_table = links.publication_state_table(
        spark, new_scratch_path(spark, "publications")
    )
    volumes = links.volume_table(spark, new_scratch_path(spark, "volumes"))
    entries = _replay_input(spark, data, "feed_entries")
    links.count_publications(
        entries, state_table, volumes, _create_progress(spark)
    ).awaitTermination()
    return volumes.read()


def stream_page_join(spark: SparkSession, data: str) -> DataFrame:
    """Join entries that need a page to the page stream, filling in bodies as pages arrive."""
    state_table = bodies.timeline_state_table(
        spark, new_scratch_path(spark, "timeline")
    )
    target = bodies.body_table(spark, new_scratch_path(spark, "bodies"))
    entries = _replay_input(spark, data, "feed_entries")
    pages = _replay_input(spark, data, "web_pages")
    bodies.enrich_entry_bodies(
        entries, pages, state_table, target, _create_progress(spark)
    ).awaitTermination()
    return target.read()


def stream_feed_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Detect gaps of more than 24 hours in which a feed had no parseable pull."""
    status_table = gaps.pull_status_table(spark, new_scratch_path(spark, "verdicts"))
    coverage = gaps.coverage_table(spark, new_scratch_path(spark, "coverage"))
    documents = _replay_input(spark, data, "feed_documents")
    gaps.track_gaps(
        documents, status_table, coverage, _create_progress(spark)
    ).awaitTermination()
    return gaps.read_gaps(coverage)
