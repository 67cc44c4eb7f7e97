"""Queries on feed documents, their entries and the linked pages."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, pmod, when, xxhash64

from feedlake.functions import markup
from feedlake.functions.binding import evaluate_once
from feedlake.functions.urls import is_valid_url, url_host
from feedlake.operators import backoff, entries
from feedlake.operators.feeds import (
    extract_damaged_entries,
    explode_entries,
    parse_documents,
    build_raw_batch,
    recover_documents,
)
from feedlake.operators.pages import StoredPages, fetch_pages
from feedlake.operators.partitioning import spread
from feedlake.operators.redirects import resolve_redirects
from feedlake.operators.schedule import compute_host_backlogs, schedule_requests
from feedlake.plans.ingest import document_quarantine, screen_documents
from feedlake.reports import feeds as reports
from feedlake.reports import sketches
from feedlake.session import new_scratch_path
from feedlake.settings import DEFAULT_INGEST_RULES
from feedlake.sources.inputs import read_input
from feedlake.sources.page_store import PageStore
from feedlake.sources.table import Table

PAGE_LOADS = 3
HOST_REQUEST_DELAY = datetime.timedelta(seconds=60)


def _read_entries(spark: SparkSession, data: str) -> DataFrame:
    return read_input(spark, data, "feed_entries")


def read_stored_pages(spark: SparkSession, data: str) -> StoredPages:
    """Return a page source backed by the HTTP responses in the data directory."""
    return StoredPages(read_input(spark, data, "web_pages"))


def _read_fetchable_pages(spark: SparkSession, data: str) -> DataFrame:
    pages = spread(read_input(spark, data, "web_pages"), "response_id")
    return pages.withColumn("html", when(is_valid_url("url"), col("html")))


def feed_scan(spark: SparkSession, data: str) -> DataFrame:
    """Return the entries of all parseable RSS and Atom documents in a common schema."""
    documents = spread(read_input(spark, data, "feed_documents"), "fetch_id")
    return explode_entries(parse_documents(documents))


def feed_recover(spark: SparkSession, data: str) -> DataFrame:
    """Extend `feed_scan` with complete entries `recovered` from truncated or misnested XML."""
    documents = spread(read_input(spark, data, "feed_documents"), "fetch_id")
    return explode_entries(recover_documents(parse_documents(documents)), "recovered")


def feed_salvage(spark: SparkSession, data: str) -> DataFrame:
    """Return the entries `feed_recover` drops, with their intact fields and damaged elements."""
    documents = spread(read_input(spark, data, "feed_documents"), "fetch_id")
    return extract_damaged_entries(
        parse_documents(documents).filter("verdict = 'malformed'")
    )


def feed_damage(spark: SparkSession, data: str) -> DataFrame:
    """Report feeds that serve malformed documents, with counts of recovered and lost entries."""
    return reports.feed_damage(
        spread(read_input(spark, data, "feed_documents"), "fetch_id")
    )


def feed_validate(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's validation result and entry count, quarantining rejected documents."""
    quarantine = document_quarantine(spark, new_scratch_path(spark, "quarantine"))
    validated = screen_documents(read_input(spark, data, "feed_documents"), quarantine)
    return validated.select(
        "fetch_id", "feed_url", "verdict", array_size("entries").alias("n_entries")
    )


def feed_union(spark: SparkSession, data: str) -> DataFrame:
    """Union both entry sources into one raw batch, adding defaults and the extraction date."""
    return build_raw_batch(feed_scan(spark, data), _read_entries(spark, data))


def entry_defaults(spark: SparkSession, data: str) -> DataFrame:
    """Return each entry's date, author and link, filling missing values with defaults."""
    filled = entries.with_defaults(_read_entries(spark, data))
    return filled.select("entry_id", "published", "author", "link")


def extraction_stamp(spark: SparkSession, data: str) -> DataFrame:
    """Assign each entry to a batch by the local date on which it was fetched."""
    dated = entries.with_extraction_date(_read_entries(spark, data))
    return dated.select("entry_id", "fetched_at", "extracted_date")


def date_parse(spark: SparkSession, data: str) -> DataFrame:
    """Parse each entry's publication date into a timestamp and local time; null if unparseable."""
    dated = entries.with_local_published(
        entries.with_published_timestamp(_read_entries(spark, data))
    )
    return dated.select("entry_id", "published_ts", "formatted_eastern_published")


def date_localize(spark: SparkSession, data: str) -> DataFrame:
    """Return each landed article's local publication time as a timestamp and as a string."""
    dated = read_input(spark, data, "landing").withColumnRenamed(
        "published_date", "published_ts"
    )
    return entries.with_local_published(dated).select(
        "table_id", "eastern_published", "formatted_eastern_published"
    )


def recent_filter(spark: SparkSession, data: str) -> DataFrame:
    """Return the entries published in the 24 hours up to their fetch time."""
    recent = entries.filter_recent_entries(_read_entries(spark, data))
    return recent.select("entry_id", "fetched_at", "published_ts")


def url_valid(spark: SparkSession, data: str) -> DataFrame:
    """Check whether each entry's link is a fetchable URL and extract its host."""
    return _read_entries(spark, data).select(
        "entry_id",
        "link",
        is_valid_url("link").alias("valid"),
        url_host("link").alias("host"),
    )


def url_fetch(spark: SparkSession, data: str) -> DataFrame:
    """Fetch each distinct link, write its body or error to a table, and return the stored rows."""
    links = _read_entries(spark, data).selectExpr("link AS url")
    results = fetch_pages(links, read_stored_pages(spark, data))
    table = Table(spark, new_scratch_path(spark, "pages"), results.schema)
    table.append(results)
    return table.read()


def page_text(spark: SparkSession, data: str) -> DataFrame:
    """Return each page's paragraph count and its paragraph text joined into one line."""
    paragraphs = evaluate_once(markup.paragraphs("html")).alias("paragraphs")
    return (
        _read_fetchable_pages(spark, data)
        .select("response_id", paragraphs)
        .select(
            "response_id",
            array_size("paragraphs").alias("n_paragraphs"),
            markup.join_paragraphs("paragraphs").alias("text"),
        )
    )


def page_title(spark: SparkSession, data: str) -> DataFrame:
    """Extract each page's title, using the headings for forum pages."""
    title = markup.page_title("html", "url", DEFAULT_INGEST_RULES.forum_markers)
    return _read_fetchable_pages(spark, data).select(
        "response_id", title.alias("title")
    )


def page_store(spark: SparkSession, data: str) -> DataFrame:
    """Populate a page store in several loads and return each page's current title and text."""
    responses = read_input(spark, data, "web_pages")
    store = PageStore(spark, new_scratch_path(spark, "pages"))
    for bucket in range(PAGE_LOADS):
        store.load(
            responses.filter(pmod(xxhash64("response_id"), PAGE_LOADS) == bucket)
        )
    return store.pages()


def last_paragraph(spark: SparkSession, data: str) -> DataFrame:
    """For entries with content, return the first block's last paragraph and all its paragraphs."""
    posts = _read_entries(spark, data).filter("array_size(content) > 0")
    blocks = spread(posts.selectExpr("entry_id", "coalesce(content[0], '') AS block"))
    parsed = blocks.select(
        "entry_id", evaluate_once(markup.paragraphs("block")).alias("paragraphs")
    )
    return parsed.selectExpr(
        "entry_id", "coalesce(try_element_at(paragraphs, -1), '') AS text", "paragraphs"
    )


def title_resolve(spark: SparkSession, data: str) -> DataFrame:
    """Resolve each entry's title, falling back to its page's title and then to a placeholder."""
    resolved = entries.resolve_titles(
        _read_entries(spark, data), read_stored_pages(spark, data)
    )
    return resolved.select("entry_id", "origin", "title")


def content_resolve(spark: SparkSession, data: str) -> DataFrame:
    """Resolve each entry's body using the site rules: forum post, page text or feed content."""
    resolved = entries.resolve_contents(
        _read_entries(spark, data), read_stored_pages(spark, data)
    )
    return resolved.select("entry_id", "route", "content")


def landing_projection(spark: SparkSession, data: str) -> DataFrame:
    """Project recent entries to the landing table schema, before surrogate keys are assigned."""
    recent = entries.filter_recent_entries(_read_entries(spark, data))
    return entries.build_landing_rows(recent, read_stored_pages(spark, data))


def redirect_resolve(spark: SparkSession, data: str) -> DataFrame:
    """Resolve each stored URL to its final redirect target."""
    return resolve_redirects(read_input(spark, data, "web_pages"))


def ingest_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Report the ingest outcomes of entries per feed and day."""
    return reports.ingest_funnel(
        _read_entries(spark, data), read_stored_pages(spark, data)
    )


def unparsed_date_shapes(spark: SparkSession, data: str) -> DataFrame:
    """Report unparseable date formats that cause articles to be silently dropped."""
    return reports.unparsed_date_shapes(_read_entries(spark, data))


def missed_entries(spark: SparkSession, data: str) -> DataFrame:
    """Report articles that appeared in feeds but were never loaded, with the reason."""
    return reports.missed_entries(
        _read_entries(spark, data), read_input(spark, data, "landing")
    )


def feed_health(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile the feed list with the fetched documents and entries."""
    return reports.feed_health(
        read_input(spark, data, "feeds"),
        read_input(spark, data, "feed_documents"),
        _read_entries(spark, data),
    )


def entry_revisions(spark: SparkSession, data: str) -> DataFrame:
    """Report changes to each article's title and content between fetches."""
    return reports.entry_revisions(_read_entries(spark, data))


def fetch_plan(spark: SparkSession, data: str) -> DataFrame:
    """List the pages an ingest needs, queuing those not yet stored by host."""
    return reports.fetch_plan(
        _read_entries(spark, data), read_input(spark, data, "web_pages")
    )


def fetch_schedule(spark: SparkSession, data: str) -> DataFrame:
    """Schedule requests for linked pages, rate-limited to one per host per minute."""
    return schedule_requests(_read_entries(spark, data), HOST_REQUEST_DELAY)


def host_backlog(spark: SparkSession, data: str) -> DataFrame:
    """Report request wait times per host under `fetch_schedule`."""
    return compute_host_backlogs(fetch_schedule(spark, data))


def fetch_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Classify requested URLs as answered, declined or abandoned, with retry times for the rest."""
    return backoff.compute_url_outcomes(read_input(spark, data, "web_pages"))


def host_backoff(spark: SparkSession, data: str) -> DataFrame:
    """Compute each host's request backoff from its overload responses."""
    return backoff.compute_host_slowdowns(read_input(spark, data, "web_pages"))


def refetch_schedule(spark: SparkSession, data: str) -> DataFrame:
    """Schedule requests for new and retryable linked pages, using per-host rate limits."""
    responses = read_input(spark, data, "web_pages")
    return backoff.schedule_remaining(
        _read_entries(spark, data), responses, HOST_REQUEST_DELAY
    )


def approx_distinct_links(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the number of distinct links per feed, per day and overall."""
    return sketches.distinct_links(_read_entries(spark, data))
