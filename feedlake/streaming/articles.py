"""Streaming jobs that ingest, clean and annotate articles.

Each micro-batch is written as one named load, so replaying it after a restart is idempotent. No
job uses a watermark, so late data is never dropped. Jobs that stream from a landing table also
reprocess articles changed by a repair and overwrite their earlier output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.annotations import Annotator
from feedlake.operators.cleaning import clean_articles, populated
from feedlake.operators.pages import PageSource
from feedlake.operators.partitioning import rebalance_for_write, spread
from feedlake.plans.ingest import Ingest
from feedlake.plans.loading import insert_new_urls
from feedlake.schemas import FEED_DOCUMENTS_SCHEMA, FEED_ENTRIES_SCHEMA, LANDING_SCHEMA
from feedlake.settings import BOILERPLATE_PREFIXES, DEFAULT_INGEST_RULES, IngestRules
from feedlake.sources.landing import LandingTable
from feedlake.sources.table import Table
from feedlake.streaming.increments import FileStreamSource, StreamConfig


def latest_batch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the latest batch of cleaned articles."""
    schema = (
        "table_id bigint, extraction_date date, url string, cleaned_title string,"
        " cleaned_content string"
    )
    return Table(spark, path, schema, key=["table_id"])


def ingest_document_stream(
    source: FileStreamSource, ingest: Ingest, config: StreamConfig
) -> StreamingQuery:
    """Append the recent entries of each new feed document to the landing table exactly once."""
    return config.follow(
        ingest.landing.spark, source, FEED_DOCUMENTS_SCHEMA, ingest.run
    )


def insert_new_urls_stream(
    source: FileStreamSource,
    page_source: PageSource,
    landing: LandingTable,
    ledger: Table,
    config: StreamConfig,
    rules: IngestRules = DEFAULT_INGEST_RULES,
) -> StreamingQuery:
    """Run `insert_new_urls` on streamed entries. Each URL is inserted once, when first seen."""
    return config.follow(
        landing.spark,
        source,
        FEED_ENTRIES_SCHEMA,
        lambda batch_df, _: insert_new_urls(
            batch_df, page_source, landing, ledger, rules
        ),
    )


def maintain_latest_batch(
    source: FileStreamSource,
    target: Table,
    config: StreamConfig,
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES,
) -> StreamingQuery:
    """Keep a `latest_batch_table` in sync with the cleaned articles of the latest extraction date.

    Each load records its date in its note, so a date with only empty articles still supersedes
    the previous one.
    """

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        batch_date = batch_df.agg(F.max("extraction_date")).first()[0]
        stored_date = max((load.note for load in target.loads()), default="")
        if batch_date is None or batch_date.isoformat() < stored_date:
            return
        latest_df = populated(
            batch_df.filter(col("extraction_date") == batch_date), prefixes
        )
        write = (
            target.append if batch_date.isoformat() == stored_date else target.replace
        )
        write(
            clean_articles(latest_df, prefixes), load_name, note=batch_date.isoformat()
        )

    return config.follow(
        target.spark, source, LANDING_SCHEMA, process_batch, key=["table_id"]
    )


def annotate_article_stream(
    source: FileStreamSource,
    annotate: Annotator,
    target: Table,
    config: StreamConfig,
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES,
) -> StreamingQuery:
    """Append annotations for each new non-empty article to an `annotation_table` exactly once."""

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        if not target.has(load_name):
            articles_df = clean_articles(
                spread(populated(batch_df, prefixes), "table_id"), prefixes
            )
            target.append(rebalance_for_write(annotate(articles_df)), load_name)

    return config.follow(
        target.spark, source, LANDING_SCHEMA, process_batch, key=["table_id"]
    )
