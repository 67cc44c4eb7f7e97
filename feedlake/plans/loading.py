"""Load strategies: insert by column name, all-or-nothing per pull, insert if absent, and upsert."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
)

from feedlake.functions.text import fingerprint
from feedlake.operators.admission import (
    any_null_columns,
    assign_keys,
    get_max_key,
    null_columns,
)
from feedlake.operators.entries import (
    build_landing_rows,
    filter_recent_entries,
    with_extraction_date,
    to_landing_columns,
    with_published_timestamp,
)
from feedlake.operators.history import article_dedup_key, get_current_articles
from feedlake.operators.pages import PageSource
from feedlake.operators.skew import salted_lookup, anti_join_aggregated
from feedlake.schemas import LANDING_SCHEMA, REQUIRED_COLUMNS
from feedlake.session import checkpoint
from feedlake.settings import DEFAULT_INGEST_RULES, UNKNOWN_LINK, IngestRules
from feedlake.sources.database import Database
from feedlake.sources.landing import LandingTable, top_key
from feedlake.sources.table import Table

_PULL_KEY = ["feed_url", "fetched_at"]


def row_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rows from rejected pulls, each listing its null required columns."""
    schema = (
        "entry_id bigint, feed_url string, fetched_at timestamp, extraction_date date,"
        " published_date timestamp, url string, author string, title string, content string,"
        " null_columns array<string>"
    )
    return Table(spark, path, schema)


def unlinked_ledger_table(spark: SparkSession, path: str) -> Table:
    """Return the table that tracks entries without a link processed by `insert_new_urls`."""
    return Table(spark, path, "entry_id bigint")


def article_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding the current version of each article, keyed by URL."""
    return Table(spark, path, LANDING_SCHEMA, key=["url"])


def insert_rows(df: DataFrame, table: str, database: Database | None = None) -> None:
    """Atomically append rows to the `Table` at a path, or to a table in `database`.

    Columns are matched by name. A missing column is generated, set to its default, or left null.
    An unknown table or column, or a null in a required column, raises and inserts nothing.
    """
    if database:
        database.insert(table, df)
        return
    target = Table.open(df.sparkSession, table)
    if target is None:
        raise ValueError(f"there is no table at {table}")
    if unknown_cols := [name for name in df.columns if name not in target.schema.names]:
        raise ValueError(f"{table} has no column {', '.join(unknown_cols)}")
    missing_fields = (field for field in target.schema if field.name not in df.columns)
    aligned_df = df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    if (
        target.schema == LANDING_SCHEMA
        and not target.key
        and "table_id" not in df.columns
    ):
        LandingTable(target.spark, table).insert(aligned_df.drop("table_id"))
    else:
        target.append(aligned_df)


def insert_complete_pulls(
    entries: DataFrame,
    landing: LandingTable,
    quarantine: Table,
    rules: IngestRules = DEFAULT_INGEST_RULES,
) -> DataFrame:
    """Insert each pull's entries as is, unless any of them is missing a required value.

    In that case the entire pull is quarantined; other pulls are unaffected. Returns one row per
    pull with `n_rows`, `n_bad_rows`, `null_columns`, `accepted` and `n_stored`.
    """
    dated_entries = with_extraction_date(
        with_published_timestamp(entries, rules), zone=rules.zone
    )
    rows = to_landing_columns(
        dated_entries.withColumn("content", get("content", 0)), "entry_id", *_PULL_KEY
    )
    validation_results = checkpoint(
        rows.groupBy(*_PULL_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_if(array_size(null_columns()) > 0).alias("n_bad_rows"),
            any_null_columns().alias("null_columns"),
        )
        .withColumn("accepted", col("n_bad_rows") == 0)
    )
    flagged_df = salted_lookup(
        rows, validation_results.select(*_PULL_KEY, "accepted"), _PULL_KEY, ["entry_id"]
    )
    load_name = uuid.uuid4().hex
    quarantine.append(
        flagged_df.filter("NOT accepted").withColumn("null_columns", null_columns()),
        load_name,
    )
    inserted_df = landing.insert(flagged_df.filter("accepted"), load_name)
    stored_counts = (
        inserted_df.join(landing.read_loads(load_name), "table_id", "left_semi")
        .groupBy(*_PULL_KEY)
        .agg(count("*").alias("n_stored"))
    )
    return validation_results.join(stored_counts, _PULL_KEY, "left").fillna(
        0, "n_stored"
    )


def insert_new_urls(
    entries: DataFrame,
    pages: PageSource,
    landing: LandingTable,
    ledger: Table,
    rules: IngestRules = DEFAULT_INGEST_RULES,
) -> DataFrame:
    """Insert the first recent entry for each URL not yet in the table, and return those rows.

    Each entry without a link is treated as a separate article. To keep reruns idempotent, their
    IDs are written to `ledger` under the name of the upcoming landing load, and take effect only
    once that load is committed. Pages are read only for the inserted rows.
    """
    recent_entries = filter_recent_entries(entries, rules).fillna(UNKNOWN_LINK, "link")
    first_entries = recent_entries.groupBy(article_dedup_key("link", "entry_id")).agg(
        min_by(struct(*recent_entries.columns), struct("fetched_at", "entry_id")).alias(
            "entry"
        )
    )
    linked_df = landing.read().filter(col("url") != UNKNOWN_LINK)
    unlinked_df = ledger.read_loads(*(load.name for load in landing.loads()))
    existing_keys = linked_df.select(article_dedup_key("url", "table_id")).union(
        unlinked_df.withColumn("url", lit(UNKNOWN_LINK)).select(
            article_dedup_key("url", "entry_id")
        )
    )
    new_entries = checkpoint(
        anti_join_aggregated(first_entries, existing_keys, ["article"]).select(
            "entry.*"
        )
    )
    load_name = uuid.uuid4().hex
    ledger.append(new_entries.filter(col("link") == UNKNOWN_LINK), load_name)
    inserted_df = landing.insert(
        build_landing_rows(new_entries, pages, rules, "entry_id"), load_name
    )
    return inserted_df.select("entry_id", *LANDING_SCHEMA.names)


def initialize_article_table(landing: DataFrame, articles: Table) -> None:
    """Overwrite an `article_table` with the latest row of each linked article in `landing`."""
    linked_df = landing.filter(col("url") != UNKNOWN_LINK)
    articles.replace(get_current_articles(linked_df), note=str(get_max_key(landing)))


def merge_entries(
    entries: DataFrame,
    pages: PageSource,
    articles: Table,
    rules: IngestRules = DEFAULT_INGEST_RULES,
) -> DataFrame:
    """Upsert the latest recent entry for each URL into an `article_table` in a single load.

    A new URL is 'inserted' with a new key. An existing one is 'updated', keeping its key, if the
    entry differs and is not from an earlier day. Only inserted and updated rows are written.
    Returns the full merged table with an `action` column, which is 'kept' for unchanged rows.
    """
    recent_entries = filter_recent_entries(entries, rules).filter(
        col("link") != UNKNOWN_LINK
    )
    latest_entries = checkpoint(
        recent_entries.groupBy("link")
        .agg(
            max_by(
                struct(*recent_entries.columns), struct("fetched_at", "entry_id")
            ).alias("entry")
        )
        .select("entry.*")
    )
    existing_df = articles.read().select(
        "url",
        col("table_id").alias("stored_id"),
        col("extraction_date").alias("stored_date"),
        _version_hash().alias("stored_version"),
    )
    is_update = expr("extraction_date >= stored_date") & (
        _version_hash() != col("stored_version")
    )
    changes = (
        build_landing_rows(latest_entries, pages, rules)
        .join(existing_df, "url", "left")
        .filter(isnull("stored_id") | is_update)
    )
    key_assignment = assign_keys(changes, top_key(articles), REQUIRED_COLUMNS)
    upsert_df = key_assignment.rows.withColumn(
        "table_id", coalesce("stored_id", "table_id")
    )
    articles.upsert(upsert_df, note=str(key_assignment.top_key))
    actions = upsert_df.selectExpr(
        "url", "if(stored_id IS NULL, 'inserted', 'updated') AS action"
    )
    merged_df = articles.read().join(actions, "url", "left").fillna("kept", "action")
    return merged_df.select(*LANDING_SCHEMA.names, "action")


def _version_hash() -> Column:
    """Return a hash of the columns used for change detection."""
    return fingerprint(unix_micros("published_date"), "author", "title", "content")
