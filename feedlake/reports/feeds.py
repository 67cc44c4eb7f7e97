"""Reports on feed ingestion: funnel, feed health, missed entries, revisions and pending fetches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from feedlake.functions.dates import (
    add_hours,
    date_format_signature,
    is_recent,
    local_date,
)
from feedlake.functions.text import fingerprint
from feedlake.functions.urls import is_valid_url, url_host
from feedlake.operators.cleaning import is_populated
from feedlake.operators.entries import (
    needs_page,
    filter_recent_entries,
    resolve_contents,
    with_published_timestamp,
)
from feedlake.operators.feeds import parse_documents, recover_documents
from feedlake.operators.pages import PageSource, is_successful_response
from feedlake.operators.partitioning import spread
from feedlake.operators.skew import OrderedGroups, anti_join_aggregated
from feedlake.settings import BOILERPLATE_PREFIXES, DEFAULT_INGEST_RULES, IngestRules

_WINDOW_OUTCOMES = ("undated", "unparsed", "future", "stale", "kept")


def _window_outcome(rules: IngestRules) -> Column:
    """Classify an entry against the lookback window. Requires the `published_ts` column."""
    return (
        when(isnull("published"), "undated")
        .when(isnull("published_ts"), "unparsed")
        .when(is_recent("published_ts", "fetched_at", rules.lookback_hours), "kept")
        .when(F.expr("published_ts > fetched_at"), "future")
        .otherwise("stale")
    )


def ingest_funnel(
    entries: DataFrame,
    pages: PageSource,
    rules: IngestRules = DEFAULT_INGEST_RULES,
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES,
) -> DataFrame:
    """Count entries per feed and day: kept, dropped (by reason), and kept but empty."""
    classified = with_published_timestamp(entries, rules).withColumn(
        "fate", _window_outcome(rules)
    )
    columns = ("entry_id", "feed_url", "fetched_at", "fate")
    recent_entries = resolve_contents(classified.filter("fate = 'kept'"), pages, rules)
    outcomes = recent_entries.select(
        *columns, (~is_populated(prefixes)).alias("empty")
    ).unionByName(
        classified.filter("fate != 'kept'").select(*columns, lit(False).alias("empty"))
    )
    count_exprs = {
        "n_entries": count("*"),
        **{
            f"n_{outcome}": F.expr(f"count_if(fate = '{outcome}')")
            for outcome in _WINDOW_OUTCOMES
        },
        "n_kept_empty": count_if("empty"),
    }
    return (
        outcomes.distinct()
        .groupBy("feed_url", "fetched_at")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy(
            "feed_url", local_date("fetched_at", rules.zone).alias("extraction_date")
        )
        .agg(
            count("*").alias("n_pulls"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )


def unparsed_date_shapes(
    entries: DataFrame, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """Group unparseable dates by format signature, with entry and feed counts and an `example`."""
    unparsed = with_published_timestamp(entries, rules).filter(
        _window_outcome(rules) == "unparsed"
    )
    return (
        unparsed.groupBy(date_format_signature("published").alias("shape"), "feed_url")
        .agg(
            count_distinct("entry_id").alias("n_entries"),
            F.min("published").alias("example"),
        )
        .groupBy("shape")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            count("*").alias("n_feeds"),
            F.min("example").alias("example"),
        )
    )


def missed_entries(
    entries: DataFrame, landing: DataFrame, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """Return the links that never fell within the lookback window and are missing from `landing`.

    The feed, timestamp and reason are taken from each link's first occurrence.
    """
    occurrences = (
        with_published_timestamp(entries.dropna(subset=["link"]), rules)
        .select(
            "link",
            "fetched_at",
            "entry_id",
            "feed_url",
            _window_outcome(rules).alias("fate"),
        )
        .distinct()
    )
    link_stats = occurrences.groupBy("link").agg(
        F.min(struct("fetched_at", "entry_id", "feed_url", "fate")).alias("first"),
        count("*").alias("n_sightings"),
        F.expr("bool_or(fate = 'kept')").alias("ever_kept"),
    )
    landed_links = landing.selectExpr("url AS link")
    return anti_join_aggregated(
        link_stats.filter("NOT ever_kept"), landed_links, ["link"]
    ).selectExpr(
        "link",
        "first.feed_url",
        "first.fetched_at AS first_seen",
        "n_sightings",
        "if(first.fate IN ('undated', 'unparsed'), 'no_date', first.fate) AS reason",
    )


def feed_health(
    feeds: DataFrame,
    documents: DataFrame,
    entries: DataFrame,
    stale_hours: int = DEFAULT_INGEST_RULES.lookback_hours,
) -> DataFrame:
    """Classify every listed or pulled feed as 'never_pulled', 'broken', 'stale' or 'ok'.

    Staleness is relative to the latest pull across all feeds, not to the current time.
    """
    entry_pulls = entries.select("feed_url", "fetched_at").distinct()
    pull_times = documents.select("fetched_at").union(entries.select("fetched_at"))
    stale_cutoff = add_hours(pull_times.agg(F.max("fetched_at")).scalar(), -stale_hours)
    feed_records = (
        parse_documents(spread(documents, "fetch_id"))
        .select("feed_url", "fetched_at", "readable")
        .unionByName(entry_pulls.withColumn("readable", lit(True)))
        .unionByName(feeds.select("feed_url"), allowMissingColumns=True)
    )
    health = (
        when(col("n_pulls") == 0, "never_pulled")
        .when(isnull("last_good_pull"), "broken")
        .when(col("last_good_pull") < stale_cutoff, "stale")
        .otherwise("ok")
    )
    return (
        feed_records.groupBy("feed_url")
        .agg(
            F.expr("bool_or(fetched_at IS NULL) AS listed"),
            F.expr("count(fetched_at) AS n_pulls"),
            F.expr("count_if(NOT readable) AS n_failed"),
            F.expr("max(fetched_at) FILTER (WHERE readable) AS last_good_pull"),
        )
        .withColumn("health", health)
    )


def entry_revisions(entries: DataFrame) -> DataFrame:
    """Build a version history (SCD Type 2) per feed and link.

    Consecutive snapshots with the same title and content form one version. A pinned link appears
    in every pull, so snapshots are sorted across tasks to avoid skew.
    """
    article_key = ["feed_url", "link"]
    snapshot = struct("title", fingerprint("title", "content").alias("text")).alias(
        "seen"
    )
    snapshots = (
        entries.dropna(subset=["link"])
        .select(*article_key, "fetched_at", "entry_id", snapshot)
        .groupBy(*article_key, "fetched_at")
        .agg(max_by("seen", "entry_id").alias("seen"))
    )
    has_changed = ~col("seen.text").eqNullSafe(col("text_before"))
    versioned = (
        OrderedGroups.of(snapshots, article_key, ["fetched_at"])
        .with_previous("text_before", col("seen.text"))
        .with_running_sum("version_no", has_changed.cast("int"))
        .rows
    )
    versions = versioned.groupBy(
        *article_key, col("version_no").cast("int").alias("version_no")
    ).agg(
        F.min("seen.title").alias("title"),
        F.min("fetched_at").alias("valid_from"),
        count("*").alias("n_sightings"),
    )
    # Emit each version twice: once for its own values, and once to supply its valid_from as the
    # previous version's valid_to.
    exploded = versions.selectExpr("*", "explode(array(0, 1)) AS back")
    return (
        exploded.groupBy(*article_key, F.expr("version_no - back AS version_no"))
        .agg(
            F.expr("min(title) FILTER (WHERE back = 0) AS title"),
            F.expr("min(valid_from) FILTER (WHERE back = 0) AS valid_from"),
            F.expr("min(valid_from) FILTER (WHERE back = 1) AS valid_to"),
            F.expr("min(n_sightings) FILTER (WHERE back = 0) AS n_sightings"),
        )
        .dropna(subset=["valid_from"])
    )


def fetch_plan(
    entries: DataFrame, responses: DataFrame, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """List the pages an ingest requires, with a per-host queue position for those not yet stored."""
    required_urls = (
        filter_recent_entries(
            entries.filter(needs_page(rules) & is_valid_url("link")), rules
        )
        .groupBy(col("link").alias("url"))
        .agg(
            F.min("fetched_at").alias("first_needed"),
            count_distinct("entry_id").alias("n_entries"),
        )
        .withColumn("host", url_host("url"))
    )
    stored_urls = (
        responses.filter(is_successful_response())
        .select("url", lit(True).alias("stored"))
        .distinct()
    )
    urls = required_urls.join(stored_urls, "url", "left").fillna(False, "stored")
    queues = OrderedGroups.of(urls, ["host", "stored"], ["first_needed", "url"])
    return queues.with_running_sum("place", lit(1)).rows.selectExpr(
        "url",
        "host",
        "first_needed",
        "n_entries",
        "stored",
        "if(stored, NULL, place) AS queue_no",
    )


def feed_damage(documents: DataFrame) -> DataFrame:
    """Count malformed pulls and their recovered and lost entries for each affected feed."""
    entry_count = array_size("entries")
    return (
        recover_documents(parse_documents(documents))
        .groupBy("feed_url")
        .agg(
            count("*").alias("n_pulls"),
            count_if("recovered").alias("n_malformed"),
            count_if(col("recovered") & (entry_count == 0)).alias("n_beyond_recovery"),
            F.sum(when(col("recovered"), entry_count)).alias("n_recovered"),
            F.sum("n_lost").alias("n_lost"),
        )
        .filter("n_malformed > 0")
    )
