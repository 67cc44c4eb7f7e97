"""Fetching the pages that feed entries link to, from a pluggable response source."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct, when

from feedlake.functions import markup
from feedlake.functions.binding import evaluate_once
from feedlake.functions.urls import is_valid_url
from feedlake.operators.partitioning import fits_broadcast, spread
from feedlake.operators.skew import bloom_prefilter

ResponseSource = Callable[[DataFrame], DataFrame]
"""Takes one row per valid `url` and adds `status` and `html`, both null if there is no response."""


@runtime_checkable
class ExtractedPages(Protocol):
    """A source of pre-extracted page texts and titles; the titles depend on `forum_markers`."""

    forum_markers: Sequence[str]

    def look_up(self, urls: DataFrame) -> DataFrame:
        """Return one row of `url`, `title` and `text` for each URL that has a page."""


PageSource = ResponseSource | ExtractedPages


def is_successful_response() -> Column:
    """Check for status 200 and non-null HTML. Error pages have text too, but it is not content."""
    return expr("status <=> 200 AND html IS NOT NULL")


@dataclass(frozen=True)
class StoredPages:
    """A `ResponseSource` backed by a table of stored responses.

    Each URL gets its latest successful response, falling back to its latest of any status.
    """

    responses: DataFrame

    def __call__(self, urls: DataFrame) -> DataFrame:
        priority = struct(is_successful_response(), "fetched_at", "response_id")
        responses_by_url = self._narrowed(urls).groupBy("url")
        preferred = responses_by_url.agg(
            max_by(struct("status", "html"), priority).alias("response")
        )
        return urls.join(preferred.select("url", "response.*"), "url", "left")

    def extract(self, urls: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
        """Return the URLs that have a successful response, with their `get_latest_pages` fields."""
        latest_pages = get_latest_pages(self._narrowed(urls), fields)
        return urls.join(latest_pages.select("url", *fields), "url")

    def _narrowed(self, urls: DataFrame) -> DataFrame:
        """Return the responses, Bloom-filtering a large table by `urls` at scan time.

        The result may still contain responses for other URLs.
        """
        if fits_broadcast(self.responses):
            return self.responses
        return bloom_prefilter(self.responses, urls, ["url"])


def get_latest_pages(responses: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Return `fetched_at`, `response_id` and `fields` of the latest successful response per `url`.

    The fields are computed during the scan to avoid shuffling the HTML.
    """
    successful = spread(responses.filter("status = 200 AND html IS NOT NULL"), "url")
    page = evaluate_once(struct(*(value.alias(name) for name, value in fields.items())))
    version = struct("fetched_at", "response_id")
    return (
        successful.select("url", version.alias("version"), page.alias("page"))
        .groupBy("url")
        .agg(F.max("version").alias("version"), max_by("page", "version").alias("page"))
        .select("url", "version.*", "page.*")
    )


def extract_page_fields(
    urls: DataFrame,
    source: PageSource,
    field_names: Sequence[str],
    forum_markers: Sequence[str],
) -> DataFrame:
    """Return the URLs that have a page, with the requested fields (`page_title`, `page_text`)."""
    if isinstance(source, ExtractedPages):
        if set(source.forum_markers) != set(forum_markers):
            raise ValueError(
                "the stored titles were extracted with other forum markers"
            )
        pages = source.look_up(urls).selectExpr(
            "url", "title AS page_title", "text AS page_text"
        )
        return urls.join(pages.select("url", *field_names), "url")
    extractors = {
        "page_title": lambda: markup.page_title("html", "url", forum_markers),
        "page_text": lambda: markup.page_text("html"),
    }
    fields = {name: extractors[name]() for name in field_names}
    if isinstance(source, StoredPages):
        return source.extract(urls, fields)
    return (
        source(urls)
        .filter(is_successful_response())
        .withColumns(fields)
        .select(*urls.columns, *field_names)
    )


def fetch_pages(links: DataFrame, source: ResponseSource) -> DataFrame:
    """Return one row per distinct non-null `url`, with its `status` and a `body` or an `error`.

    The source is queried once per valid URL. Possible errors are 'invalid_url', 'no_response'
    and 'bad_response'.
    """
    urls = links.select("url").dropna().distinct()
    is_success = is_successful_response()
    fetched = source(urls.filter(is_valid_url("url"))).select(
        "url",
        "status",
        when(is_success, col("html")).alias("body"),
        when(isnull("status"), "no_response")
        .when(~is_success, "bad_response")
        .alias("error"),
    )
    invalid_urls = urls.filter(~is_valid_url("url")).withColumn(
        "error", lit("invalid_url")
    )
    return fetched.unionByName(invalid_urls, allowMissingColumns=True)
