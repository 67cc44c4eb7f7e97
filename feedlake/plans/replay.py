"""Replay and salvage jobs: recover articles from quarantined feed documents and load them."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_size, isnull

from feedlake.functions.binding import evaluate_once
from feedlake.functions.feed_recovery import recover_entries
from feedlake.functions.urls import is_valid_url
from feedlake.operators.entries import build_landing_rows, filter_recent_entries
from feedlake.operators.feeds import (
    extract_damaged_entries,
    explode_entries,
    filter_listed_documents,
)
from feedlake.operators.partitioning import cluster
from feedlake.plans.ingest import Ingest
from feedlake.session import limit_arrow_batch_size, write_down
from feedlake.sources.landing import LINEAGE_COLUMNS


def replay_quarantine(ingest: Ingest) -> DataFrame:
    """Append recent entries from an ingest job's malformed documents; return them with lineage.

    Each entry's recency and batch are determined by its original fetch time. All rows are written
    in one load. Documents that have already produced rows are skipped, even if quarantined more
    than once, so reruns and restarts are idempotent. Other documents are retried on every run,
    since the feed list or the rules may have changed. The quarantine table is not modified.
    """
    landing = ingest.landing
    load_name = uuid.uuid4().hex
    malformed = ingest.quarantine.read().filter("verdict = 'malformed'")
    limit_arrow_batch_size(malformed.sparkSession)
    pending = (
        cluster(filter_listed_documents(malformed, ingest.feeds), "fetch_id")
        .join(landing.origins().select("fetch_id").distinct(), "fetch_id", "anti")
        .dropDuplicates(["fetch_id"])
        .withColumn("entries", evaluate_once(array_compact(recover_entries("xml"))))
    )
    recent = write_down(filter_recent_entries(explode_entries(pending), ingest.rules))
    if not recent.isEmpty():
        landing.insert_traced(
            build_landing_rows(recent, ingest.pages, ingest.rules, *LINEAGE_COLUMNS),
            load_name,
        )
    return landing.read_traced(load_name)


def salvage_quarantine(ingest: Ingest) -> DataFrame:
    """Replay, then append articles found only in damaged entries; return those rows with lineage.

    A damaged entry is usable if it has a valid link and a recent date. A missing title or body is
    filled from the linked page. Only URLs not yet in the table are inserted, so complete entries
    take precedence and reruns and restarts are idempotent. Entries are deduplicated by URL,
    preferring those with their own body, then the least damaged, then the lowest `LINEAGE_COLUMNS`.

    Articles with no body are deferred to a later run, when their page may be available. Inserting
    an empty article would block its complete version wherever loads deduplicate by URL.
    """
    replay_quarantine(ingest)
    landing = ingest.landing
    load_name = uuid.uuid4().hex
    documents = ingest.quarantine.read().filter("verdict IN ('malformed', 'recovered')")
    damaged_entries = extract_damaged_entries(
        filter_listed_documents(documents, ingest.feeds)
    )
    usable = filter_recent_entries(
        damaged_entries.filter(is_valid_url("link")), ingest.rules
    )
    new_entries = ingest.not_landed(
        usable, isnull("content"), array_size("damaged"), *LINEAGE_COLUMNS
    )
    resolved = build_landing_rows(
        write_down(new_entries), ingest.pages, ingest.rules, *LINEAGE_COLUMNS
    )
    rows = write_down(resolved.filter("content != ''"))
    if not rows.isEmpty():
        landing.insert_traced(rows, load_name)
    return landing.read_traced(load_name)
