"""Tests for request scheduling and rate-limited downloads. Sites are stubbed; nothing is sent."""

import datetime
import itertools
import random
import time
from dataclasses import replace

import pytest
from feedlake.operators.schedule import schedule_requests
from feedlake.sources.pacing import Clock, RateLimitedClient
from tests.comparing import rows_of
from tests.expected import group
from tests.rows import NOON, collect_sorted_column, make_df, hours

REQUEST_INTERVAL = datetime.timedelta(seconds=60)


def links(spark, rows):
    return make_df(spark, "link string, fetched_at timestamp", rows)


def make_fake_clock_client(**options):
    """Create a client with a fake clock that never sleeps and a stub GET that echoes the URL."""

    class FakeClock(Clock):
        moment = NOON - hours(1)

        def now(self):
            return self.moment

        def wait_until(self, moment):
            self.moment = max(self.moment, moment.astimezone(datetime.UTC))

    def fake_get(url):
        if "down" in url:
            raise TimeoutError("no answer")
        return 200, f"<p>{url}</p>"

    return RateLimitedClient(
        REQUEST_INTERVAL, fake_get, FakeClock(), tasks=2, **options
    )


@pytest.mark.usefixtures("distributed")
def test_skewed_host_is_split_across_partitions_and_matches_sequential_schedule(spark):
    rng = random.Random(13)
    timestamps = [NOON + hours(rng.random() * 60) for _ in range(25)]
    hosts = ["hot"] * 12 + ["HOT", "a", "b:80"]
    urls = [f"x://{rng.choice(hosts)}/{n % 2_000}" for n in range(3_000)]
    rows = [(url, rng.choice(timestamps)) for url in urls]
    schedule_df = schedule_requests(
        links(spark, [*rows, (None, NOON), ("/relative", NOON)]), REQUEST_INTERVAL
    )

    actual = rows_of(schedule_df.selectExpr("*", "spark_partition_id() AS task"))

    first_seen = dict(sorted(rows, reverse=True))
    assert sorted(row["url"] for row in actual) == sorted(first_seen)
    for queue in group(actual, lambda row: row["host"]).values():
        next_available_at = NOON
        queue.sort(key=lambda row: (first_seen[row["url"]], row["url"]))
        for slot_no, row in enumerate(queue, 1):
            expected_request_at = max(first_seen[row["url"]], next_available_at)
            assert (row["slot_no"], row["request_at"]) == (slot_no, expected_request_at)
            next_available_at = expected_request_at + REQUEST_INTERVAL
    assert (
        max(map(len, group(actual, lambda row: row["task"]).values())) < len(actual) / 2
    )


def test_requests_are_sent_at_scheduled_times(spark):
    rows = [(f"x://{host}/{n}", NOON) for host in ("a", "b", "down") for n in range(4)]
    schedule_df = schedule_requests(
        links(spark, [*rows, ("x://a/late", NOON + hours(900))]), REQUEST_INTERVAL
    )

    batches = list(
        map(
            rows_of,
            make_fake_clock_client(period=3 * REQUEST_INTERVAL).follow(schedule_df),
        )
    )

    assert list(map(len, batches)) == [9, 3, 1]
    responses_by_url = {row["url"]: row for row in itertools.chain(*batches)}
    for slot in rows_of(schedule_df):
        assert responses_by_url[slot["url"]]["requested_at"] == slot["request_at"]
        assert responses_by_url[slot["url"]]["status"] == (
            None if slot["host"] == "down" else 200
        )


def test_rate_limit_applies_to_overdue_requests_with_real_clock(spark):
    client = RateLimitedClient(
        REQUEST_INTERVAL / 600, lambda url: (200, str(time.time())), tasks=2
    )
    urls_df = make_df(
        spark, "url string", [("no scheme",), *((f"x://a/{n}",) for n in range(6))]
    )

    rejected, *responses = rows_of(client(urls_df).sort("url"))

    assert rejected["error"] == "invalid_url"
    assert float(responses[-1]["body"]) - float(responses[0]["body"]) > 0.2


def test_throttled_host_keeps_longer_interval_for_overdue_requests(spark):
    rows = [(f"x://a/{n}", NOON - hours(9)) for n in range(3)]
    slowdowns_df = make_df(
        spark, "host string, slowdown int", [("a", 4), ("a", 2), ("b", 8)]
    )
    schedule_df = schedule_requests(
        links(spark, rows), REQUEST_INTERVAL, slowdowns=slowdowns_df
    )

    (responses_df,) = make_fake_clock_client().follow(schedule_df)

    request_times = collect_sorted_column(responses_df, "requested_at")
    assert [
        later - earlier for earlier, later in itertools.pairwise(request_times)
    ] == [4 * REQUEST_INTERVAL] * 2
