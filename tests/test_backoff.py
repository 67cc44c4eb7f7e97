"""Tests for retry backoff and per-host throttling, using synthetic sites and responses."""

import datetime
import random

import pytest

from feedlake.operators import partitioning, skew
from feedlake.operators.backoff import (
    BackoffPolicy,
    compute_host_slowdowns,
    schedule_remaining,
    compute_url_outcomes,
)
from tests.comparing import rows_of
from tests.rows import NOON, make_df, hours

REQUEST_INTERVAL = datetime.timedelta(seconds=60)
RESPONSES_SCHEMA = "response_id bigint, url string, fetched_at timestamp, status int"


def make_response_history(spark, statuses_by_url):
    """Create a DataFrame with one response per status, spaced an hour apart for each URL."""
    rows = [
        (url, NOON + hours(n), s)
        for url, statuses in statuses_by_url.items()
        for n, s in enumerate(statuses)
    ]
    return make_df(
        spark, RESPONSES_SCHEMA, [(key, *row) for key, row in enumerate(rows)]
    )


def test_retries_transient_failures_with_exponential_backoff(spark):
    cases = {
        "x://a/mended": ([503, 200], "answered", None),
        "x://a/kept": ([200, 404], "answered", None),
        "x://a/gone": ([503, 404], "declined", None),
        "x://a/moved": ([301], "declined", None),
        "x://a/silent": ([None], "retry", NOON + hours(1)),
        "x://a/back": ([404, 429], "retry", NOON + hours(1 + 2)),
        "x://a/failing": ([408, 500, 599], "retry", NOON + hours(2 + 4)),
        "x://a/lost": ([500] * 4, "abandoned", None),
        "x://a/hammered": ([None] * 99, "abandoned", None),
    }
    responses_df = make_response_history(
        spark, {url: case[0] for url, case in cases.items()} | {"/bad": [500]}
    )

    outcomes = rows_of(
        compute_url_outcomes(responses_df, BackoffPolicy(hours(1), max_attempts=4))
    )

    assert {row["url"]: (row["state"], row["retry_at"]) for row in outcomes} == {
        url: case[1:] for url, case in cases.items()
    }


@pytest.mark.usefixtures("distributed")
@pytest.mark.parametrize("max_doublings", [0, 3, 16])
def test_closed_form_slowdown_matches_iterative_doubling_and_halving(
    spark, max_doublings
):
    rng = random.Random(16)
    hosts = ["hot"] * 100 + [f"h{n}" for n in range(200)]
    statuses = [None, 429, 503, 200, 404, 500]
    rows = [
        (key, rng.choice(hosts), NOON + hours(rng.randrange(9)), rng.choice(statuses))
        for key in [-(2**63), *range(-2_000, 2_000)]
    ]
    expected = {}
    for _, host, _, status in sorted(rows, key=lambda row: (row[2], row[0])):
        factor = expected.get(host, 1) * (2 if status in statuses[:3] else 0.5)
        expected[host] = min(max(factor, 1), 2**max_doublings)
    responses_df = make_df(
        spark,
        RESPONSES_SCHEMA,
        [(key, f"x://{host}/", *rest) for key, host, *rest in rows],
    )

    slowdowns_df = compute_host_slowdowns(
        responses_df, BackoffPolicy(max_doublings=max_doublings)
    )

    assert dict(slowdowns_df.select("host", "slowdown").collect()) == expected


@pytest.mark.usefixtures("distributed")
def test_new_links_and_due_retries_share_throttled_queue_from_start_time(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 1)
    statuses = {
        "x://a/done": [200],
        "x://a/due": [503],
        "x://b/not-yet": [500, 500, 500],
    }
    urls = [*statuses, "x://a/new", "x://a/new", "x://b/1", "x://b/2", None]
    entries_df = make_df(
        spark, "link string, fetched_at timestamp", [(url, NOON) for url in urls]
    )
    start = NOON + hours(3)

    schedule_df = schedule_remaining(
        entries_df,
        make_response_history(spark, statuses),
        REQUEST_INTERVAL,
        BackoffPolicy(hours(1)),
        start,
    )

    assert {row["url"]: row["request_at"] - start for row in rows_of(schedule_df)} == {
        "x://a/new": 0 * REQUEST_INTERVAL,
        "x://a/due": 2 * REQUEST_INTERVAL,
        "x://b/1": 0 * REQUEST_INTERVAL,
        "x://b/2": 1 * REQUEST_INTERVAL,
    }


@pytest.mark.parametrize(
    "unfit",
    [{"first_delay": -REQUEST_INTERVAL}, {"max_attempts": 0}, {"max_doublings": 17}],
)
def test_rejects_invalid_policy_settings(unfit):
    with pytest.raises(ValueError):
        BackoffPolicy(**unfit)
