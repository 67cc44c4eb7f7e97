"""Filter and clean landing rows for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from feedlake.functions.text import clean_content, clean_title, has_content
from feedlake.settings import BOILERPLATE_PREFIXES


def get_latest_batch(landing: DataFrame) -> DataFrame:
    """Return the latest `extraction_date`'s rows. The subquery prunes partitions and row groups."""
    return landing.filter(
        col("extraction_date") == landing.agg(F.max("extraction_date")).scalar()
    )


def is_populated(prefixes: Sequence[str] = BOILERPLATE_PREFIXES) -> Column:
    """Return whether a row's `content` contains more than whitespace and boilerplate."""
    return has_content("content", prefixes)


def populated(
    articles: DataFrame, prefixes: Sequence[str] = BOILERPLATE_PREFIXES
) -> DataFrame:
    """Return the articles whose content is non-empty after cleaning."""
    return articles.filter(is_populated(prefixes))


def clean_articles(
    articles: DataFrame, prefixes: Sequence[str] = BOILERPLATE_PREFIXES
) -> DataFrame:
    """Add `cleaned_title` and `cleaned_content`."""
    return articles.withColumns(
        {
            "cleaned_title": clean_title("title"),
            "cleaned_content": clean_content("content", prefixes),
        }
    )


def get_first_contents(articles: DataFrame, count: int = 5) -> DataFrame:
    """Return the contents of the first `count` articles by `table_id`, numbered from 1."""
    first_rows = articles.select("table_id", "content").orderBy("table_id").limit(count)
    collected = first_rows.agg(
        sort_array(collect_list(struct("table_id", "content"))).alias("rows")
    )
    return collected.select(posexplode("rows")).selectExpr(
        "col.table_id", "pos + 1 AS row_no", "col.content"
    )
