"""Deduplication of the append-only landing table to the latest row per article."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from feedlake.functions.dates import local_date
from feedlake.functions.text import fingerprint
from feedlake.functions.urls import url_host
from feedlake.operators.partitioning import spread
from feedlake.settings import LOCAL_TIMEZONE, UNKNOWN_LINK


def article_dedup_key(url_col: str, row_id_col: str) -> Column:
    """Build the URL-based deduplication key. Rows with an unknown link are never duplicates."""
    fallback_id = when(col(url_col) == UNKNOWN_LINK, col(row_id_col))
    return struct(col(url_col).alias("url"), fallback_id.alias("own_id")).alias(
        "article"
    )


def _recency_key() -> Column:
    return struct("extraction_date", "table_id")


def compact_history(landing: DataFrame) -> DataFrame:
    """Return each article's latest row, with `first_extracted`, `n_landings` and `n_versions`.

    Only keys and fingerprints are grouped by URL; texts are joined back on the unique `table_id`.
    """
    versions = (
        spread(landing, "table_id")
        .groupBy(article_dedup_key("url", "table_id"), fingerprint("title", "content"))
        .agg(
            F.max(_recency_key()).alias("newest"),
            F.min("extraction_date").alias("first_extracted"),
            count("*").alias("n_landings"),
        )
    )
    article_stats = versions.groupBy("article").agg(
        F.max("newest")["table_id"].alias("table_id"),
        F.min("first_extracted").alias("first_extracted"),
        F.sum("n_landings").alias("n_landings"),
        count("*").alias("n_versions"),
    )
    return landing.join(article_stats.drop("article"), "table_id")


def get_current_articles(
    landing: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return the rows `compact_history` keeps, with their `host` and publication `local_date`."""
    latest_ids = landing.groupBy(article_dedup_key("url", "table_id")).agg(
        F.max(_recency_key())["table_id"].alias("table_id")
    )
    current_articles = spread(
        landing.join(latest_ids, "table_id", "left_semi"), "table_id"
    )
    return current_articles.withColumns(
        {"host": url_host("url"), "local_date": local_date("published_date", timezone)}
    )
