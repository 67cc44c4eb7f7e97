"""Fetch job: download linked pages with per-host rate limiting and store them for ingestion."""

import uuid

from pyspark.sql import DataFrame

from feedlake.operators.backoff import (
    DEFAULT_BACKOFF,
    BackoffPolicy,
    schedule_remaining,
)
from feedlake.sources.pacing import RateLimitedClient
from feedlake.sources.page_store import PageStore
from feedlake.sources.table import Table


def fetch_linked_pages(
    entries: DataFrame,
    client: RateLimitedClient,
    downloads: Table,
    store: PageStore | None = None,
    backoff: BackoffPolicy = DEFAULT_BACKOFF,
) -> None:
    """Request each valid link once if it is missing from the download log or due for a retry.

    Each period's responses are appended to `downloads` and then loaded into `store` before the
    next period starts, so a restarted run repeats at most one period. Hosts that were overloaded
    in earlier runs are requested at a lower rate.
    """

    def sync_to_store(load_name: str) -> None:
        if store and not store.has(load_name):
            store.load(
                _downloads_to_responses(downloads.read_loads(load_name)), load_name
            )

    for load in downloads.loads():
        sync_to_store(load.name)
    previous_responses = _downloads_to_responses(downloads.read())
    schedule = schedule_remaining(
        entries, previous_responses, client.pause, backoff, client.clock.now()
    )
    for responses in client.follow(schedule):
        load_name = uuid.uuid4().hex
        downloads.append(responses, load_name)
        sync_to_store(load_name)


def _downloads_to_responses(downloads: DataFrame) -> DataFrame:
    return downloads.selectExpr(
        "xxhash64(url, received_at) AS response_id",
        *("url", "received_at AS fetched_at", "status", "body AS html"),
    )
