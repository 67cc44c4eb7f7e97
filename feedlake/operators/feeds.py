"""Parse downloaded feed documents into a single table of entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    expr,
    isnull,
    lit,
    posexplode,
    when,
)

from feedlake.functions.binding import evaluate_once
from feedlake.functions.charsets import decode_feed
from feedlake.functions.feed_recovery import recover_entries, salvage_entries
from feedlake.functions.feed_xml import ENTRY_FIELDS, VALID_FEED_VERDICTS, parse_feed
from feedlake.operators.entries import with_extraction_date, with_defaults
from feedlake.operators.skew import adaptive_lookup
from feedlake.session import limit_arrow_batch_size
from feedlake.settings import LOCAL_TIMEZONE


def filter_listed_documents(documents: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the documents whose `feed_url` is in `feeds`. Duplicate feeds have no effect."""
    listed_feeds = feeds.select("feed_url", lit(True).alias("_listed")).distinct()
    flagged = adaptive_lookup(documents, listed_feeds, ["feed_url"], ["fetch_id"])
    return flagged.filter("_listed").select(*documents.columns)


def decode_documents(documents: DataFrame) -> DataFrame:
    """Decode each document's `raw` bytes, adding the detected `encoding` and the `xml` text."""
    limit_arrow_batch_size(documents.sparkSession)
    decoded = documents.withColumn("_decoded", evaluate_once(decode_feed(col("raw"))))
    return decoded.select(*documents.columns, "_decoded.*")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document's `xml`, adding its `verdict`, a `readable` flag and its `entries`."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("_feed", evaluate_once(parse_feed("xml"))).select(
        *documents.columns,
        "_feed.verdict",
        col("_feed.verdict").isin(*VALID_FEED_VERDICTS).alias("readable"),
        "_feed.entries",
    )


def recover_documents(parsed: DataFrame) -> DataFrame:
    """Recover the parseable `entries` of malformed documents; add `recovered` and `n_lost`.

    Other documents are unchanged. `n_lost` counts the entries that start but cannot be parsed.
    """
    is_malformed = col("verdict") == "malformed"
    candidates = col("_begun")
    reparsed = parsed.withColumn(
        "_begun", evaluate_once(recover_entries(when(is_malformed, col("xml"))))
    )
    recovery_cols = {
        "entries": when(is_malformed, array_compact(candidates)).otherwise(
            col("entries")
        ),
        "recovered": is_malformed,
        "n_lost": array_size(F.filter(candidates, isnull)),
    }
    return reparsed.withColumns(recovery_cols).drop("_begun")


def explode_entries(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per entry of the parsed documents, numbered from 0 in document order."""
    exploded = posexplode("entries").alias("entry_no", "entry")
    entries = parsed.select("fetch_id", "feed_url", "fetched_at", *keep_cols, exploded)
    return entries.select(
        "fetch_id", "entry_no", "feed_url", "fetched_at", "entry.*", *keep_cols
    )


def extract_damaged_entries(malformed: DataFrame) -> DataFrame:
    """Return one row per entry that `recover_documents` drops, with its intact fields.

    The columns are those of `explode_entries`, then `finished` and `damaged`. `entry_no` is offset
    by the document's number of complete entries, so it is unique across complete and damaged ones.
    """
    limit_arrow_batch_size(malformed.sparkSession)
    candidates = col("_begun")
    damaged = array_compact("_begun")
    salvaged = malformed.withColumn(
        "_begun", evaluate_once(salvage_entries("xml"))
    ).withColumns(
        {
            "entries": damaged,
            "_n_complete": array_size(candidates) - array_size(damaged),
        }
    )
    entries = explode_entries(salvaged, "_n_complete")
    return entries.withColumn("entry_no", expr("entry_no + _n_complete")).drop(
        "_n_complete"
    )


def build_raw_batch(
    document_entries: DataFrame,
    preparsed_entries: DataFrame,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Union the entries parsed from documents with the pre-parsed entries and fill in defaults."""
    common_cols = ("entry_no", "feed_url", "fetched_at", *ENTRY_FIELDS)
    combined = document_entries.selectExpr(
        "'document' AS origin", "fetch_id AS source_id", *common_cols
    ).unionByName(
        preparsed_entries.selectExpr(
            "'entry' AS origin", "entry_id AS source_id", *common_cols
        )
    )
    return with_extraction_date(with_defaults(combined), zone=zone).select(
        "origin", "source_id", "entry_no", "feed_url", "extracted_date", *ENTRY_FIELDS
    )
