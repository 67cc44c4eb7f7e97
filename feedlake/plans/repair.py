"""Repair job: backfill titles and content missing after failed fetches, using newer responses."""

import datetime
import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when

from feedlake.functions import markup
from feedlake.functions.text import clean_title, contains_any, has_content
from feedlake.functions.urls import is_valid_url
from feedlake.operators.cleaning import is_populated
from feedlake.operators.pages import StoredPages, is_successful_response
from feedlake.operators.redirects import find_reachable_urls, resolve_redirects
from feedlake.operators.skew import (
    semi_join_materialized,
    salted_lookup,
    adaptive_lookup,
    compute_per_key,
)
from feedlake.session import write_down
from feedlake.settings import (
    BOILERPLATE_PREFIXES,
    DEFAULT_INGEST_RULES,
    UNKNOWN_TITLE,
    IngestRules,
)
from feedlake.sources.landing import LandingTable


def repair_landing(
    landing: LandingTable,
    pages: StoredPages,
    rules: IngestRules = DEFAULT_INGEST_RULES,
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES,
) -> DataFrame:
    """Repair articles, preserving their keys, and return each one's `new_title` and `new_content`.

    Only days with repairs are rewritten, in one load per consecutive date range. The job is
    therefore resumable and idempotent. Only responses on the redirect chains of incomplete
    articles' URLs are used, and none are read if no article is incomplete.
    """
    articles = landing.read()
    incomplete = write_down(_find_incomplete_articles(articles, prefixes))
    if incomplete.isEmpty():
        return incomplete.selectExpr("table_id", "'' AS new_title", "'' AS new_content")
    responses = semi_join_materialized(
        pages.responses, find_reachable_urls(incomplete, pages.responses), ["url"]
    )
    repairs = write_down(
        _compute_repairs(
            incomplete, StoredPages(write_down(responses)), rules, prefixes
        )
    )
    changes = repairs.drop("extraction_date")
    repaired = adaptive_lookup(articles, changes, ["table_id"], ["url"]).withColumns(
        {name: coalesce(f"new_{name}", name) for name in ("title", "content")}
    )
    days = sorted(
        row[0] for row in repairs.select("extraction_date").distinct().collect()
    )
    for start_date, end_date in _consecutive_date_ranges(days):
        landing.replace_days(repaired, start_date, end_date)
    return changes


def _find_incomplete_articles(
    articles: DataFrame, prefixes: Sequence[str]
) -> DataFrame:
    return articles.select(
        "table_id",
        "extraction_date",
        "url",
        (col("title") == UNKNOWN_TITLE).alias("untitled"),
        (~is_populated(prefixes)).alias("empty"),
    ).filter(expr("untitled OR empty") & is_valid_url("url"))


def _compute_repairs(
    incomplete: DataFrame,
    pages: StoredPages,
    rules: IngestRules,
    prefixes: Sequence[str],
) -> DataFrame:
    resolved = write_down(
        salted_lookup(
            incomplete, _resolve_page_urls(pages.responses), ["url"], ["table_id"]
        )
        .dropna(subset=["page_url"])
        .withColumnRenamed("url", "landed_url")
        .withColumnRenamed("page_url", "url")
    )
    # Forum detection uses the URL in the landing table, not its redirect target.
    fields = {
        "heading": markup.extract_title("html", lit(True)),
        "title": markup.extract_title("html", lit(False)),
        "text": markup.page_text("html"),
    }
    extracted = compute_per_key(
        resolved, ["url"], lambda urls: pages.extract(urls, fields), ["table_id"]
    )
    is_forum = contains_any("landed_url", rules.forum_markers)
    title = when(is_forum, col("heading")).otherwise(col("title"))
    has_new_title = (
        col("untitled") & (clean_title(title) != "") & (title != UNKNOWN_TITLE)
    )
    return extracted.select(
        "table_id",
        "extraction_date",
        when(has_new_title, title).alias("new_title"),
        when(col("empty") & has_content("text", prefixes), col("text")).alias(
            "new_content"
        ),
    ).dropna(how="all", subset=["new_title", "new_content"])


def _resolve_page_urls(responses: DataFrame) -> DataFrame:
    """Map each URL to the `page_url` that holds its page: itself or its final redirect target."""
    direct = responses.groupBy("url").agg(
        bool_or(is_successful_response()).alias("direct")
    )
    resolved = resolve_redirects(responses).join(direct, "url")
    return resolved.selectExpr(
        "url",
        "CASE WHEN direct THEN url WHEN outcome = 'ok' THEN final_url END AS page_url",
    )


def _consecutive_date_ranges(
    days: Sequence[datetime.date],
) -> Iterator[tuple[datetime.date, datetime.date]]:
    """Yield the inclusive start and end of each range of consecutive dates in sorted `days`."""
    for _, group in itertools.groupby(
        enumerate(days), lambda pair: pair[1].toordinal() - pair[0]
    ):
        range_days = [day for _, day in group]
        yield range_days[0], range_days[-1]
