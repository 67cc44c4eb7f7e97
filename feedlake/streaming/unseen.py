"""Ingest each article exactly once from a stream of overlapping pulls.

A frequently pulled feed returns mostly duplicates. Spark's state store tracks each feed's recent
links, which expire through a watermark on the fetch time. Pulls of a feed with no new links are
skipped, so they need neither a page lookup nor a read of the landing table.

The state is only an optimization. Anything it cannot confirm as a duplicate (a new link, an expired
link or a pull behind the watermark) is checked against the landing table. Late articles are
therefore never dropped, and old ones are never ingested twice.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.dates import is_recent
from feedlake.operators.entries import with_published_timestamp
from feedlake.operators.feeds import explode_entries, parse_documents
from feedlake.operators.partitioning import fits_broadcast
from feedlake.operators.skew import adaptive_lookup
from feedlake.plans.ingest import Ingest
from feedlake.schemas import FEED_DOCUMENTS_SCHEMA
from feedlake.session import session_settings, write_down, write_scratch
from feedlake.settings import UNKNOWN_LINK
from feedlake.streaming.increments import FileStreamSource, StreamConfig

_PULL_KEY = ["fetch_id", "feed_url", "fetched_at"]


def ingest_unseen_stream(
    document_source: FileStreamSource,
    ingest: Ingest,
    stream_config: StreamConfig,
    watermark_hours: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run `Ingest.run_unseen` exactly once per micro-batch, ingesting each URL on first arrival.

    The watermark lags the latest pull by `watermark_hours` (default: the lookback window), and a
    link stays in state until the watermark passes it by the same delay. `state_partitions` (default:
    one per core) is fixed when the stream first starts. Neither setting affects the result.
    """
    spark = ingest.landing.spark
    pulls = document_source.read(spark, FEED_DOCUMENTS_SCHEMA)
    deduped_events = (
        _build_dedup_events(pulls, ingest)
        .withWatermark(
            "fetched_at", f"{watermark_hours or ingest.rules.lookback_hours} hours"
        )
        .dropDuplicatesWithinWatermark(["kind", "feed_url", "link", "fetch_id"])
    )
    combined_df = pulls.withColumn("kind", lit("pull")).unionByName(
        deduped_events, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        # One full pass commits the state. The rest runs in the job's own session, because adaptive
        # query execution is disabled in the session of a stateful stream.
        batch_metrics = Observation()
        n_pulls = expr("count_if(kind = 'pull') AS n_pulls")
        scratch_path = write_scratch(batch_df.observe(batch_metrics, n_pulls), "kind")
        # After each micro-batch, Spark runs a no-data batch to evict expired links from the state.
        if not batch_metrics.get["n_pulls"]:
            return
        staged_df = spark.read.schema(batch_df.schema).parquet(scratch_path)
        skippable_keys, n_skippable = _find_skippable_pulls(staged_df)
        if n_skippable < batch_metrics.get["n_pulls"]:
            ingest.run_unseen(_get_pending_pulls(staged_df, skippable_keys), batch_name)

    n_partitions = state_partitions or spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        # One concurrent writer per `kind` partition avoids sorting the documents on write.
        "spark.sql.maxConcurrentOutputFileWriters": "3",
    }
    with session_settings(spark, settings):
        return stream_config.start(combined_df, process_batch)


def _build_dedup_events(pulls: DataFrame, ingest: Ingest) -> DataFrame:
    """Emit one 'link' event per recent entry and one 'receipt' marker for each readable pull.

    Spark silently drops both late and duplicate rows. A receipt is unique to its pull, so it
    survives deduplication if and only if the pull was on time. Entries without a link are also
    keyed by their pull. Links are deduplicated per feed, which also avoids skew from a link that
    appears in many feeds.
    """
    readable_pulls = parse_documents(pulls).filter("readable")
    with_receipt = readable_pulls.withColumn(
        "entries", expr("array_prepend(entries, NULL)")
    )
    is_receipt = col("entry_no") == 0
    link = coalesce("link", lit(UNKNOWN_LINK))
    return (
        with_published_timestamp(explode_entries(with_receipt), ingest.rules)
        .filter(
            is_receipt
            | is_recent("published_ts", "fetched_at", ingest.rules.lookback_hours)
        )
        .select(
            when(is_receipt, "receipt").otherwise("link").alias("kind"),
            when(link == UNKNOWN_LINK, col("fetch_id")).alias("fetch_id"),
            *("feed_url", "fetched_at", "link"),
        )
        .join(ingest.feeds, "feed_url", "semi")
    )


def _find_skippable_pulls(batch_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized keys and the count of on-time pulls whose feed has no new links."""
    updated_feeds = (
        batch_df.filter("kind = 'link'")
        .select("feed_url", lit(True).alias("lively"))
        .distinct()
    )
    receipts = batch_df.filter("kind = 'receipt'").select(*_PULL_KEY).dropna()
    skippable_df = adaptive_lookup(
        receipts, updated_feeds, ["feed_url"], ["fetch_id"]
    ).filter("lively IS NULL")
    write_metrics = Observation()
    skippable_keys = write_down(
        skippable_df.select(*_PULL_KEY).observe(
            write_metrics, count("*").alias("n_pulls")
        )
    )
    return skippable_keys, write_metrics.get["n_pulls"]


def _get_pending_pulls(batch_df: DataFrame, skippable_keys: DataFrame) -> DataFrame:
    """Return the pulls not in `skippable_keys`, broadcasting a small key set to avoid a shuffle."""
    keys = (
        broadcast(skippable_keys) if fits_broadcast(skippable_keys) else skippable_keys
    )
    return (
        batch_df.filter("kind = 'pull'")
        .join(keys, _PULL_KEY, "anti")
        .select(*FEED_DOCUMENTS_SCHEMA.names)
    )
