"""Detect feeds that had no readable pull for longer than the lookback window.

Time is bucketed into periods as long as that window, so no gap can fall between two readable pulls
in the same period. For each feed and period, the coverage table stores the first and last readable
pull and the number of failed pulls before and after them. These aggregates are enough for a
late-arriving pull to shorten, split or close a gap, regardless of how often the feed is pulled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.dates import add_hours, period_no
from feedlake.operators.feeds import parse_documents
from feedlake.operators.partitioning import rebalance_for_write, spread
from feedlake.operators.skew import semi_join, with_aggregates
from feedlake.schemas import FEED_DOCUMENTS_SCHEMA
from feedlake.settings import DEFAULT_INGEST_RULES
from feedlake.sources.table import Table
from feedlake.streaming.increments import FileStreamSource, StreamConfig

_PERIOD_KEY = ["feed_url", "period_no"]


def pull_status_table(spark: SparkSession, path: str) -> Table:
    """Return the table of processed pulls. A micro-batch rereads only the periods it affects."""
    schema = "feed_url string, fetched_at timestamp, readable boolean, period_no bigint"
    return Table(spark, path, schema, partition_by="period_no")


def coverage_table(spark: SparkSession, path: str) -> Table:
    """Return the table with one row per feed and period, including any gap that ends in it."""
    schema = (
        "feed_url string, period_no bigint, first_good timestamp, last_good timestamp,"
        " n_before bigint, n_after bigint, gap_start timestamp, n_failed bigint"
    )
    return Table(spark, path, schema, key=_PERIOD_KEY)


def read_gaps(coverage: Table) -> DataFrame:
    """Return one row per gap: `feed_url`, `gap_start`, `gap_end` and its `n_failed` pull count."""
    gaps_df = coverage.read().dropna(subset=["gap_start"])
    return gaps_df.selectExpr(
        "feed_url", "gap_start", "first_good AS gap_end", "n_failed"
    )


def track_gaps(
    document_source: FileStreamSource,
    state_table: Table,
    coverage: Table,
    stream_config: StreamConfig,
    lookback_hours: int = DEFAULT_INGEST_RULES.lookback_hours,
) -> StreamingQuery:
    """Maintain a `coverage_table`, upserting only the rows that each micro-batch changes."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        parsed_df = parse_documents(spread(batch_df, "fetch_id"))
        pulls = parsed_df.withColumn(
            "period_no", period_no("fetched_at", lookback_hours)
        )
        state_table.append(
            rebalance_for_write(pulls.select(*state_table.schema.names), "period_no"),
            batch_name,
        )
        new_pulls = state_table.read_loads(batch_name)
        affected_periods = state_table.partitions(batch_name)
        updates_df = _aggregate_by_period(
            semi_join(
                state_table.read_partitions(affected_periods.__contains__),
                new_pulls,
                _PERIOD_KEY,
            )
        )
        existing_df = semi_join(coverage.read(), new_pulls, ["feed_url"]).select(
            *coverage.schema.names
        )
        periods = (
            existing_df.join(updates_df, _PERIOD_KEY, "anti")
            .select(*updates_df.columns)
            .union(updates_df)
        )
        coverage.upsert(
            _add_gap_columns(periods, lookback_hours).subtract(existing_df), batch_name
        )

    return stream_config.follow(
        state_table.spark, document_source, FEED_DOCUMENTS_SCHEMA, process_batch
    )


def _aggregate_by_period(pulls: DataFrame) -> DataFrame:
    """Aggregate pulls by feed and period. If none is readable, all count towards `n_before`."""
    readable_at = when(col("readable"), col("fetched_at"))
    aggregates = [
        F.min(readable_at).alias("first_good"),
        F.max(readable_at).alias("last_good"),
    ]
    return (
        with_aggregates(pulls, _PERIOD_KEY, aggregates, ["fetched_at"])
        .groupBy(*_PERIOD_KEY, "first_good", "last_good")
        .agg(
            expr("count_if(first_good IS NULL OR fetched_at < first_good) AS n_before"),
            expr("count_if(fetched_at > last_good) AS n_after"),
        )
    )


def _add_gap_columns(periods: DataFrame, lookback_hours: int) -> DataFrame:
    """Add `gap_start` and `n_failed` to the periods whose first readable pull ends a gap."""
    feed_window = Window.partitionBy("feed_url").orderBy("period_no")
    n_earlier = F.sum(expr("n_before + n_after")).over(feed_window) - col("n_after")
    last_readable = when(isnotnull("last_good"), struct("last_good", "n_earlier"))
    previous = F.max(last_readable).over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_gap = col("first_good") > add_hours("previous.last_good", lookback_hours)
    return (
        periods.withColumn("n_earlier", n_earlier)
        .withColumn("previous", previous)
        .select(
            *periods.columns,
            when(is_gap, col("previous.last_good")).alias("gap_start"),
            when(is_gap, expr("n_earlier - previous.n_earlier")).alias("n_failed"),
        )
    )
