"""Transform feed entries into landing rows: dates, lookback window, defaults and page lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from feedlake.functions import markup
from feedlake.functions.binding import ColumnOrName, evaluate_once
from feedlake.functions.dates import (
    is_recent,
    local_date,
    to_local_time,
    parse_published,
)
from feedlake.functions.text import contains_any
from feedlake.functions.urls import is_valid_url
from feedlake.operators.pages import PageSource, extract_page_fields
from feedlake.operators.skew import compute_per_key
from feedlake.settings import (
    DEFAULT_INGEST_RULES,
    LOCAL_TIMEZONE,
    UNKNOWN_AUTHOR,
    UNKNOWN_DATE,
    UNKNOWN_LINK,
    UNKNOWN_TITLE,
    IngestRules,
)

# These columns identify an entry by its position in a feed fetch, regardless of its source.
ENTRY_POSITION_COLUMNS = ("feed_url", "fetched_at", "entry_no")


def with_published_timestamp(
    entries: DataFrame, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """Add `published_ts`, which is null where `published` cannot be parsed."""
    published_ts = parse_published("published", rules.extra_date_patterns)
    return entries.withColumn("published_ts", evaluate_once(published_ts))


def with_local_published(entries: DataFrame, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Add `published_ts` converted to local time, as a timestamp and as a string."""
    local_time = to_local_time("published_ts", zone)
    return entries.withColumns(
        {
            "eastern_published": local_time,
            "formatted_eastern_published": local_time.cast("string"),
        }
    )


def filter_recent_entries(
    entries: DataFrame,
    rules: IngestRules = DEFAULT_INGEST_RULES,
    as_of: ColumnOrName = "fetched_at",
) -> DataFrame:
    """Return the entries published within the lookback window, with `published_ts` added.

    The window is relative to the fetch time, not the current time, so late and replayed fetches
    produce the same rows. Entries with future or unparseable dates are dropped.
    """
    timestamped = with_published_timestamp(entries, rules)
    return timestamped.filter(is_recent("published_ts", as_of, rules.lookback_hours))


def with_defaults(entries: DataFrame) -> DataFrame:
    """Fill null dates, authors and links with placeholders. Empty strings are left unchanged."""
    return entries.fillna(
        {"published": UNKNOWN_DATE, "author": UNKNOWN_AUTHOR, "link": UNKNOWN_LINK}
    )


def with_extraction_date(
    entries: DataFrame, as_of: ColumnOrName = "fetched_at", zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Add `extracted_date`, the local date of the fetch, which identifies the batch."""
    return entries.withColumn("extracted_date", local_date(as_of, zone))


def content_route(rules: IngestRules = DEFAULT_INGEST_RULES) -> Column:
    """Return the source of an entry's body: its 'forum' post, its linked 'page' or the 'entry'."""
    return (
        when(expr("content IS NULL OR array_size(content) = 0"), "page")
        .when(contains_any("link", rules.forum_markers), "forum")
        .when(contains_any("link", rules.teaser_markers), "page")
        .otherwise("entry")
    )


def needs_page(rules: IngestRules = DEFAULT_INGEST_RULES) -> Column:
    """Return whether an entry's title or body must be read from its linked page."""
    return isnull("title") | (content_route(rules) == "page")


def resolve_titles(
    entries: DataFrame, pages: PageSource, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """Fill missing titles from the linked pages; `origin` is 'entry', 'page' or 'default'."""
    return _choose_title(
        _join_page_fields(entries, pages, isnull("title"), rules, "page_title")
    )


def resolve_contents(
    entries: DataFrame, pages: PageSource, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """Replace the array of `content` blocks with a single text selected by the entry's `route`."""
    needs_lookup = content_route(rules) == "page"
    return _choose_content(
        _join_page_fields(entries, pages, needs_lookup, rules, "page_text"), rules
    )


def to_landing_columns(entries: DataFrame, *keep_cols: str) -> DataFrame:
    """Map resolved entries with `extracted_date` and `published_ts` to the landing schema."""
    return entries.selectExpr(
        *keep_cols,
        "extracted_date AS extraction_date",
        "published_ts AS published_date",
        "link AS url",
        "author",
        "title",
        "content",
    )


def build_landing_rows(
    recent_entries: DataFrame,
    pages: PageSource,
    rules: IngestRules = DEFAULT_INGEST_RULES,
    *keep_cols: str
) -> DataFrame:
    """Build landing rows, without surrogate keys, from the output of `filter_recent_entries`.

    Filtering first avoids fetching pages for entries that would be dropped anyway.
    Title and body share one request per page. `keep_cols` are passed through.
    """
    enriched = _join_page_fields(
        recent_entries, pages, needs_page(rules), rules, "page_title", "page_text"
    )
    resolved = with_defaults(_choose_content(_choose_title(enriched), rules))
    return to_landing_columns(
        with_extraction_date(resolved, zone=rules.zone), *keep_cols
    )


def _join_page_fields(
    entries: DataFrame,
    pages: PageSource,
    needs_lookup: Column,
    rules: IngestRules,
    *fields: str
) -> DataFrame:
    """Add the linked page's `fields` to entries matching `needs_lookup`, parsing each page once."""

    def extract_fields(urls: DataFrame) -> DataFrame:
        return extract_page_fields(urls, pages, fields, rules.forum_markers)

    with_url = entries.withColumn(
        "url", when(needs_lookup & is_valid_url("link"), col("link"))
    )
    return compute_per_key(
        with_url, ["url"], extract_fields, ENTRY_POSITION_COLUMNS
    ).drop("url")


def _choose_title(entries: DataFrame) -> DataFrame:
    origin = when(isnotnull("title"), "entry").when(isnotnull("page_title"), "page")
    title = coalesce("title", "page_title", lit(UNKNOWN_TITLE))
    resolved = entries.withColumns(
        {"origin": origin.otherwise("default"), "title": title}
    )
    return resolved.drop("page_title")


def _choose_content(entries: DataFrame, rules: IngestRules) -> DataFrame:
    route = col("route")
    if rules.whole_posts:
        post_text = concat_ws(" ", markup.paragraphs("block"))
    else:
        post_text = markup.last_paragraph("block")
    content = (
        when(route == "forum", post_text)
        .when(route == "page", coalesce("page_text", lit("")))
        .otherwise(col("block"))
    )
    routed = entries.withColumns(
        {"route": content_route(rules), "block": get("content", 0)}
    )
    return routed.withColumn("content", content).drop("page_text", "block")
