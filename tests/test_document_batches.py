"""Feed documents reach Python a few megabytes at a time. All of them here are made up."""

import importlib

import pytest

from feedlake.functions import feed_xml
from feedlake.operators import partitioning
from feedlake.reports.feeds import feed_health
from feedlake.schemas import FEED_DOCUMENTS_SCHEMA, FEED_ENTRIES_SCHEMA, FEEDS_SCHEMA
from feedlake.session import session_settings
from feedlake.streaming.unseen import ingest_unseen_stream
from tests.rows import FEED_URL, make_document, entry, make_df, write_parquet

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
LARGE_BODY = "word " * 100_000
LARGE_DOCUMENTS = [make_document(n, entry(n, content=[LARGE_BODY])) for n in range(24)]


@pytest.fixture
def refuse_large_batches(spark, monkeypatch):
    """Makes a module's batch function fail above 5 MiB, in a session with no limit of its own."""

    def guard(module, name):
        path = module.__name__

        def checked(batch, *others):
            if batch.nbytes > 5 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return getattr(importlib.import_module(path), name)(batch, *others)

        monkeypatch.setattr(module, name, checked)

    monkeypatch.setattr(partitioning, "SPLIT_BYTES", 0)
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    return guard


@pytest.fixture
def pulls(spark, tmp_path):
    path = write_parquet(
        tmp_path / "inbox" / "pulls.parquet", FEED_DOCUMENTS_SCHEMA, LARGE_DOCUMENTS
    )
    return spark.read.parquet(path)


def health(spark, pulls):
    return feed_health(
        make_df(spark, FEEDS_SCHEMA, [(FEED_URL,)]),
        pulls,
        make_df(spark, FEED_ENTRIES_SCHEMA, []),
    )


def test_the_health_report_parses_small_batches(spark, pulls, refuse_large_batches):
    refuse_large_batches(feed_xml, "_read_documents")
    assert health(spark, pulls).select("n_pulls", "n_failed").collect() == [
        (len(LARGE_DOCUMENTS), 0)
    ]


def test_a_batch_limit_of_the_users_own_stays(spark, pulls):
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: "9000000"}):
        health(spark, pulls)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "9000000"
