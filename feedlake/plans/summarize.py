"""Summarization jobs: process the latest batch, or backfill history in resumable increments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators.cleaning import populated
from feedlake.operators.partitioning import iter_batches, rebalance_for_write, spread
from feedlake.operators.summaries import SummaryPipeline
from feedlake.plans.clean import clean_latest_batch
from feedlake.settings import BOILERPLATE_PREFIXES
from feedlake.sources.table import Table

ARTICLES_PER_INCREMENT = 200_000


def summary_table(spark: SparkSession, path: str) -> Table:
    """Return the article summary table at `path`."""
    schema = "table_id bigint, extraction_date date, route string, status string, summary string"
    return Table(spark, path, schema)


def summarize_latest_batch(
    spark: SparkSession,
    landing: str | DataFrame,
    pipeline: SummaryPipeline,
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES,
    text_col: str = "content",
) -> DataFrame:
    """Tokenize, chunk, route and summarize every populated article in the latest batch.

    `pipeline` provides the summarizer, the tokenizer and the limits.
    """
    articles = clean_latest_batch(spark, landing, prefixes).select("table_id", text_col)
    return pipeline.routed(articles, text_col, count_chunks=True).select(
        "table_id", "n_tokens", "n_chunks", "route", "status", "summary"
    )


def backfill_summaries(
    landing: DataFrame,
    pipeline: SummaryPipeline,
    target: Table,
    articles_per_increment: int = ARTICLES_PER_INCREMENT,
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES,
) -> None:
    """Summarize populated articles missing from the `target` summary table, one load per increment.

    An interruption loses only the increment in progress. Failed articles are not stored, so the
    next run retries them.
    """
    articles = populated(landing, prefixes).select(
        "table_id", "extraction_date", "content"
    )
    pending = articles.join(target.read(), ["table_id", "extraction_date"], "left_anti")
    for batch in iter_batches(pending, articles_per_increment):
        summaries = pipeline.routed(spread(batch, "table_id")).filter(
            "status != 'failed'"
        )
        target.append(rebalance_for_write(summaries))
