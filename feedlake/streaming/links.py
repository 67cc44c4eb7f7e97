"""Maintain a registry of the links seen in feeds and rolling publication counts per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.dates import period_no
from feedlake.operators.entries import filter_recent_entries
from feedlake.operators.partitioning import rebalance_for_write
from feedlake.operators.skew import semi_join
from feedlake.schemas import FEED_ENTRIES_SCHEMA
from feedlake.session import write_down
from feedlake.settings import DEFAULT_INGEST_RULES, IngestRules
from feedlake.sources.table import Table
from feedlake.streaming.increments import FileStreamSource, StreamConfig

WINDOW_HOURS = 24
SLIDE_HOURS = 6


def link_registry_table(spark: SparkSession, path: str) -> Table:
    """Return the table of links, each with its first observation and last-seen timestamp."""
    schema = (
        "link string, entry_id bigint, feed_url string, title string, published_date timestamp,"
        " first_seen timestamp, last_seen timestamp"
    )
    return Table(spark, path, schema, key=["link"])


def publication_state_table(spark: SparkSession, path: str) -> Table:
    """Return the table of publications already counted, partitioned by UTC day number."""
    schema = "feed_url string, link string, published_ts timestamp, day_no bigint"
    return Table(spark, path, schema, partition_by="day_no")


def volume_table(spark: SparkSession, path: str) -> Table:
    """Return the table of publication counts per feed and window."""
    schema = "feed_url string, window_start timestamp, n_publications bigint"
    return Table(spark, path, schema, key=["feed_url", "window_start"])


def _get_link_observations(entries: DataFrame, rules: IngestRules) -> DataFrame:
    return filter_recent_entries(entries.dropna(subset=["link"]), rules)


def upsert_links(
    entry_source: FileStreamSource,
    registry: Table,
    stream_config: StreamConfig,
    rules: IngestRules = DEFAULT_INGEST_RULES,
) -> StreamingQuery:
    """Maintain a `link_registry_table`.

    The first and last observations are min and max aggregates, so late, duplicate and replayed rows
    all give the same result. The registry is the only state: each micro-batch merges its links with
    their existing rows and upserts only those.
    """

    def aggregate_by_link(observations: DataFrame) -> DataFrame:
        first = F.min(
            struct("first_seen", "entry_id", "feed_url", "title", "published_date")
        )
        aggregates = first.alias("first"), F.max("last_seen").alias("last_seen")
        return (
            observations.groupBy("link")
            .agg(*aggregates)
            .select("link", "first.*", "last_seen")
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        observations = _get_link_observations(batch_df, rules).withColumn(
            "last_seen", col("fetched_at")
        )
        column_mapping = {"fetched_at": "first_seen", "published_ts": "published_date"}
        updates_df = write_down(
            aggregate_by_link(observations.withColumnsRenamed(column_mapping))
        )
        registry.upsert(
            aggregate_by_link(
                semi_join(registry.read(), updates_df, ["link"]).unionByName(updates_df)
            ),
            batch_name,
        )

    return stream_config.follow(
        registry.spark, entry_source, FEED_ENTRIES_SCHEMA, process_batch
    )


def count_publications(
    entry_source: FileStreamSource,
    state_table: Table,
    target_table: Table,
    stream_config: StreamConfig,
    rules: IngestRules = DEFAULT_INGEST_RULES,
) -> StreamingQuery:
    """Maintain a `volume_table` of 24-hour windows that slide every six hours.

    A publication is a distinct combination of feed, link and timestamp. Those already seen are kept
    in a `publication_state_table` rather than in streaming state, which would either grow without
    bound or drop late rows. Each micro-batch reads only its own and adjacent day partitions, and
    recounts only its own feeds.
    """
    publication_key = ["feed_url", "link", "published_ts", "day_no"]

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        day_no = period_no("published_ts", WINDOW_HOURS)
        observations = _get_link_observations(batch_df, rules).withColumn(
            "day_no", day_no
        )
        incoming_df = write_down(observations.select(*publication_key).distinct())
        days = [row.day_no for row in incoming_df.select("day_no").distinct().collect()]
        days_to_read = {str(day + offset) for day in days for offset in (-1, 0, 1)}
        existing_df = semi_join(
            state_table.read_partitions(days_to_read.__contains__),
            incoming_df,
            ["feed_url"],
        )
        state_table.append(
            rebalance_for_write(
                incoming_df.join(existing_df, publication_key, "anti"), "day_no"
            ),
            batch_name,
        )
        changed_keys = _count_by_window(state_table.read_loads(batch_name)).select(
            *target_table.key
        )
        counts = _count_by_window(existing_df.unionByName(incoming_df).distinct())
        target_table.upsert(counts.join(changed_keys, target_table.key), batch_name)

    return stream_config.follow(
        state_table.spark, entry_source, FEED_ENTRIES_SCHEMA, process_batch
    )


def _count_by_window(publications: DataFrame) -> DataFrame:
    window = F.window("published_ts", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    counts = publications.groupBy("feed_url", window).count()
    return counts.selectExpr(
        "feed_url", "window.start AS window_start", "count AS n_publications"
    )
