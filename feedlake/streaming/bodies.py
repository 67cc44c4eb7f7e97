"""Enrich entries with body text as their separately fetched pages arrive.

A stream-stream join would need a watermark, drop late data, and match every observation of a
pinned link with every response for it. Instead, both streams are appended to one timeline state
table, with each entry timestamped at the end of its grace period. An as-of join then matches each
entry to the latest preceding response.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.dates import add_hours, is_recent, period_no
from feedlake.functions.markup import page_text
from feedlake.functions.urls import is_valid_url
from feedlake.operators.entries import content_route
from feedlake.operators.pages import is_successful_response
from feedlake.operators.partitioning import rebalance_for_write, spread
from feedlake.operators.skew import OrderedGroups, semi_join, salted_lookup
from feedlake.schemas import FEED_ENTRIES_SCHEMA, WEB_PAGES_SCHEMA
from feedlake.session import write_down
from feedlake.settings import DEFAULT_INGEST_RULES, IngestRules
from feedlake.sources.table import Table
from feedlake.streaming.increments import FileStreamSource, StreamConfig

# A response matches an entry if fetched at most MAX_AGE_HOURS before or GRACE_PERIOD_HOURS after it.
MAX_AGE_HOURS = 24
GRACE_PERIOD_HOURS = 1

_JOIN_WINDOW_HOURS = MAX_AGE_HOURS + GRACE_PERIOD_HOURS


def timeline_state_table(spark: SparkSession, path: str) -> Table:
    """Return the table of pending entries and successful responses.

    It is partitioned into periods as long as the join window.
    """
    schema = (
        "url string, instant timestamp, entry_id bigint, response_id bigint, content string,"
        " increment string, period_no bigint"
    )
    return Table(spark, path, schema, partition_by="period_no")


def body_table(spark: SparkSession, path: str) -> Table:
    """Return the table of entries and their page text, which is empty until a page is matched."""
    schema = "entry_id bigint, link string, response_id bigint, content string"
    return Table(spark, path, schema, key=["entry_id"])


def enrich_entry_bodies(
    entry_source: FileStreamSource,
    page_source: FileStreamSource,
    state_table: Table,
    target_table: Table,
    stream_config: StreamConfig,
    rules: IngestRules = DEFAULT_INGEST_RULES,
) -> StreamingQuery:
    """Maintain a `body_table` for entries whose body comes from the linked page.

    An entry is inserted on arrival and updated when a better-matching response arrives. Each
    micro-batch reads only its own and adjacent state partitions, matches on IDs and timestamps
    alone, and looks up the text of the matched pages last.
    """
    spark = state_table.spark
    pending_entries = (
        entry_source.read(spark, FEED_ENTRIES_SCHEMA)
        .filter((content_route(rules) == "page") & is_valid_url("link"))
        .select(
            col("link").alias("url"),
            add_hours("fetched_at", GRACE_PERIOD_HOURS).alias("instant"),
            "entry_id",
        )
    )
    responses = (
        page_source.read(spark, WEB_PAGES_SCHEMA)
        .filter(is_successful_response())
        .selectExpr("url", "fetched_at AS instant", "response_id", "html")
    )
    events = pending_entries.unionByName(responses, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        extracted_df = (
            spread(batch_df).withColumn("content", page_text("html")).drop("html")
        )
        tagged_df = extracted_df.withColumn("increment", lit(batch_name))
        state_table.append(rebalance_for_write(tagged_df, "period_no"), batch_name)
        periods_to_read = {
            int(period) + offset
            for period in state_table.partitions(batch_name)
            for offset in (-1, 0, 1)
        }
        if not periods_to_read:
            return
        state_df = state_table.read_partitions(
            lambda period: int(period) in periods_to_read
        )
        affected_df = semi_join(state_df, state_table.read_loads(batch_name), ["url"])
        # Deduplicate first: identical rows tie on the sort key, so range partitioning can't split them.
        timeline = affected_df.groupBy("url", "instant", "entry_id", "response_id").agg(
            bool_or(col("increment") == batch_name).alias("is_new")
        )
        matches = write_down(_join_responses_as_of(timeline))
        texts = semi_join(
            state_df.select("response_id", "content"), matches, ["response_id"]
        )
        unique_texts = texts.dropDuplicates(["response_id"])
        enriched_df = salted_lookup(
            matches, unique_texts, ["response_id"], ["entry_id"]
        ).fillna("", "content")
        target_table.upsert(enriched_df, batch_name)

    return stream_config.start(
        events.withColumn("period_no", period_no("instant", _JOIN_WINDOW_HOURS)),
        process_batch,
    )


def _join_responses_as_of(events: DataFrame) -> DataFrame:
    """Left-join each entry to the latest preceding response within the join window.

    Only rows where the entry or its matched response is new are returned.
    """
    # On equal timestamps, responses sort first because their entry_id is null.
    timeline = OrderedGroups.of(events, ["url"], ["instant", "entry_id", "response_id"])
    response = when(isnull("entry_id"), struct("instant", "response_id", "is_new"))
    matched = when(
        is_recent("page.instant", "instant", _JOIN_WINDOW_HOURS), col("page")
    )
    return (
        timeline.with_previous("page", response)
        .rows.filter(isnotnull("entry_id") & (col("is_new") | matched["is_new"]))
        .select(
            "entry_id",
            col("url").alias("link"),
            matched["response_id"].alias("response_id"),
        )
    )
