"""Queries that load, read and clean the landing table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from feedlake.functions.dates import local_date
from feedlake.functions.text import unescape
from feedlake.operators import cleaning
from feedlake.operators.admission import assign_keys, get_max_key
from feedlake.operators.skew import adaptive_lookup
from feedlake.plans import clean, loading
from feedlake.plans.archive import Archive
from feedlake.plans.ingest import (
    Ingest,
    document_quarantine,
    ingest_into_database,
    screen_documents,
)
from feedlake.plans.repair import repair_landing
from feedlake.plans.replay import replay_quarantine, salvage_quarantine
from feedlake.queries.feeds import read_stored_pages
from feedlake.schemas import ARTICLE_COLUMNS
from feedlake.session import checkpoint, new_scratch_path, write_down
from feedlake.sources.database import LandingDatabase, embedded_database
from feedlake.sources.inputs import get_input_path, read_input
from feedlake.sources.landing import LandingTable, read_latest_batch
from feedlake.sources.sql import run_sql
from feedlake.sources.table import Table

LATEST_BATCH_STATEMENT = """
    SELECT table_id, extraction_date, published_date, url, author, title, content
    FROM landing
    WHERE extraction_date = (SELECT max(extraction_date) FROM landing)
"""
LATEST_BATCH_ALIASES = (
    "article_id",
    "batch_date",
    "published_at",
    "link",
    "byline",
    "headline",
    "body",
)

REPLY_LOG_COLUMNS = (
    "table_id bigint NOT NULL, reply_id bigint NOT NULL, note string, body string, status int,"
    " received_at timestamp NOT NULL, chunk_no int NOT NULL, stage string NOT NULL"
)


def _history(spark: SparkSession, data: str) -> DataFrame:
    return read_input(spark, data, "landing")


def _create_empty_landing(spark: SparkSession) -> LandingTable:
    landing = LandingTable(spark, new_scratch_path(spark, "landing"))
    landing.create()
    return landing


def create_landing_copy(spark: SparkSession, data: str) -> LandingTable:
    """Create a landing table loaded with the history from the data directory."""
    landing = _create_empty_landing(spark)
    landing.load_history(_history(spark, data))
    return landing


def create_ingest_on_copy(spark: SparkSession, data: str) -> Ingest:
    """Create an ingest job for the input feeds and pages, targeting a copy of the landing table."""
    return Ingest(
        feeds=read_input(spark, data, "feeds"),
        pages=read_stored_pages(spark, data),
        landing=create_landing_copy(spark, data),
        quarantine=document_quarantine(spark, new_scratch_path(spark, "quarantine")),
    )


def landing_create(spark: SparkSession, data: str) -> DataFrame:
    """Load the history into a new landing table and return its rows."""
    return create_landing_copy(spark, data).read()


def landing_append(spark: SparkSession, data: str) -> DataFrame:
    """Append the historical articles to an empty landing table with new surrogate keys."""
    landing = _create_empty_landing(spark)
    landing.insert(_history(spark, data).select(*ARTICLE_COLUMNS))
    return landing.read()


def ingest_feeds(spark: SparkSession, data: str) -> DataFrame:
    """Ingest the feed documents and return the appended rows."""
    return create_ingest_on_copy(spark, data).run(
        read_input(spark, data, "feed_documents")
    )


def quarantine_replay(spark: SparkSession, data: str) -> DataFrame:
    """Reprocess quarantined feed documents and return the appended rows with their lineage."""
    ingest = create_ingest_on_copy(spark, data)
    screen_documents(read_input(spark, data, "feed_documents"), ingest.quarantine)
    return replay_quarantine(ingest)


def quarantine_salvage(spark: SparkSession, data: str) -> DataFrame:
    """Recover articles missed by both ingest and replay from malformed entries and pages."""
    ingest = create_ingest_on_copy(spark, data)
    ingest.run(read_input(spark, data, "feed_documents"))
    return salvage_quarantine(ingest)


def ingest_new_urls(spark: SparkSession, data: str) -> DataFrame:
    """Load the parsed entries, skipping duplicate articles, and return the inserted rows."""
    return loading.insert_new_urls(
        read_input(spark, data, "feed_entries"),
        read_stored_pages(spark, data),
        create_landing_copy(spark, data),
        loading.unlinked_ledger_table(spark, new_scratch_path(spark, "unlinked")),
    )


def landing_upsert(spark: SparkSession, data: str) -> DataFrame:
    """Upsert the parsed entries and return the current version of each article."""
    articles = loading.article_table(spark, new_scratch_path(spark, "articles"))
    loading.initialize_article_table(_history(spark, data), articles)
    entries = read_input(spark, data, "feed_entries")
    return loading.merge_entries(entries, read_stored_pages(spark, data), articles)


def landing_compact(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate the history to one row per article."""
    target = clean.compacted_table(spark, new_scratch_path(spark, "compacted"))
    clean.compact_history(_history(spark, data), target)
    return target.read()


def not_null_check(spark: SparkSession, data: str) -> DataFrame:
    """Return the NOT NULL validation result and stored row count for each feed pull."""
    return loading.insert_complete_pulls(
        read_input(spark, data, "feed_entries"),
        _create_empty_landing(spark),
        loading.row_quarantine_table(spark, new_scratch_path(spark, "quarantine")),
    )


def identity_assign(spark: SparkSession, data: str) -> DataFrame:
    """Assign and persist a surrogate key for each entry.

    Keys start above the landing table's maximum key and increase with the extraction date.
    """
    entries = read_input(spark, data, "feed_entries")
    batches = entries.select(
        "entry_id", local_date("fetched_at").alias("extraction_date")
    )
    keyed_df = assign_keys(batches, above=get_max_key(_history(spark, data))).rows
    table = Table(spark, new_scratch_path(spark, "keys"), keyed_df.schema)
    table.append(keyed_df)
    return table.read()


def query_source(spark: SparkSession, data: str) -> DataFrame:
    """Read the latest batch with a SQL statement and alias its columns."""
    tables = {"landing": _history(spark, data)}
    return run_sql(spark, LATEST_BATCH_STATEMENT, LATEST_BATCH_ALIASES, tables)


def sql_script(spark: SparkSession, data: str) -> DataFrame:
    """Build catalog tables with a SQL script and return daily chunk totals for both splitters."""
    suffix = uuid.uuid4().hex
    archive = Archive(
        new_scratch_path(spark, "archive"), f"articles_{suffix}", f"chunks_{suffix}"
    )
    archive.fill(_history(spark, data))
    return archive.chunk_totals(spark)


def database_roundtrip(spark: SparkSession, data: str) -> DataFrame:
    """Write the full history to an embedded database and read back the latest batch."""
    with embedded_database(spark) as database:
        landing = LandingDatabase(database)
        landing.create()
        landing.insert(_history(spark, data))
        return checkpoint(landing.read_latest())


def database_ingest(spark: SparkSession, data: str) -> DataFrame:
    """Ingest daily into an embedded database and return the cleaned latest batch of each load."""
    feeds, documents = (
        read_input(spark, data, name) for name in ("feeds", "feed_documents")
    )
    pages = read_stored_pages(spark, data)
    quarantine = document_quarantine(spark, new_scratch_path(spark, "quarantine"))
    load_dates = sorted(
        row[0]
        for row in documents.select(local_date("fetched_at")).distinct().collect()
    )
    schema_ddl = (
        cleaning.clean_articles(_history(spark, data)).schema.toNullable().toDDL()
    )
    batches = Table(
        spark,
        new_scratch_path(spark, "batches"),
        f"load_date date, n_stored bigint, {schema_ddl}",
    )
    with embedded_database(spark) as database:
        landing = LandingDatabase(database)
        landing.create()
        landing.insert(_history(spark, data))
        for load_date in load_dates:
            if ingest_into_database(
                feeds, documents, pages, landing, quarantine, load_date
            ):
                row_count = (
                    database.query(f"SELECT COUNT(*) n FROM {landing.table}", ["n"])
                    .first()
                    .n
                )
                batch = clean.clean_latest_batch(
                    spark, write_down(landing.read_latest())
                )
                audit_columns = {
                    "load_date": lit(load_date),
                    "n_stored": lit(row_count),
                }
                batches.append(batch.withColumns(audit_columns))
    return batches.read()


def table_insert(spark: SparkSession, data: str) -> DataFrame:
    """Insert the chat model's replies into a new log table, matching columns by name."""
    reply_log = Table(
        spark, f"{new_scratch_path(spark, 'tables')}/reply_log", REPLY_LOG_COLUMNS
    )
    reply_log.create()
    loading.insert_rows(read_input(spark, data, "model_replies"), reply_log.path)
    return reply_log.read()


def landing_repair(spark: SparkSession, data: str) -> DataFrame:
    """Return the history with missing titles and bodies backfilled from the stored pages."""
    landing = create_landing_copy(spark, data)
    repairs = repair_landing(landing, read_stored_pages(spark, data))
    repair_flags = (
        isnotnull(f"new_{name}").alias(f"{name}_repaired")
        for name in ("title", "content")
    )
    joined_df = adaptive_lookup(landing.read(), repairs, ["table_id"], ["url"])
    return joined_df.select("table_id", *ARTICLE_COLUMNS, *repair_flags)


def latest_batch(spark: SparkSession, data: str) -> DataFrame:
    """Return all rows with the latest extraction date."""
    return read_latest_batch(spark, get_input_path(data, "landing"))


def text_unescape(spark: SparkSession, data: str) -> DataFrame:
    """Remove line feeds and unescape apostrophes in titles and bodies."""
    return _history(spark, data).select(
        "table_id",
        unescape("title").alias("title"),
        unescape("content").alias("content"),
    )


def title_clean(spark: SparkSession, data: str) -> DataFrame:
    """Return each article's cleaned title."""
    return cleaning.clean_articles(_history(spark, data)).select(
        "table_id", "cleaned_title"
    )


def content_clean(spark: SparkSession, data: str) -> DataFrame:
    """Return each article's cleaned body."""
    return cleaning.clean_articles(_history(spark, data)).select(
        "table_id", "cleaned_content"
    )


def populated_filter(spark: SparkSession, data: str) -> DataFrame:
    """Return articles from all batches that contain more than whitespace and boilerplate."""
    return cleaning.populated(_history(spark, data)).select(
        "table_id", "extraction_date", "url"
    )


def clean_latest(spark: SparkSession, data: str) -> DataFrame:
    """Clean the latest batch's titles and bodies, dropping articles without content."""
    return clean.clean_latest_batch(spark, get_input_path(data, "landing"))


def clean_backfill(spark: SparkSession, data: str) -> DataFrame:
    """Backfill the cleaned history into a table that supports reprocessing individual days."""
    target = clean.cleaned_table(spark, new_scratch_path(spark, "cleaned"))
    clean.backfill_cleaned(_history(spark, data), target)
    return target.read()


def preview(spark: SparkSession, data: str) -> DataFrame:
    """Return the content of the first five articles in the latest cleaned batch."""
    return cleaning.get_first_contents(cleaning.populated(latest_batch(spark, data)))
