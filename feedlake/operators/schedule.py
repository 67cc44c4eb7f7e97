"""Request scheduling with per-host rate limits, for any number of URLs per host."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from feedlake.functions.urls import is_valid_url, url_host
from feedlake.operators.skew import OrderedGroups, adaptive_lookup
from feedlake.session import write_down


def schedule_requests(
    links: DataFrame,
    delay: datetime.timedelta,
    link_col: str = "link",
    seen_at_col: str = "fetched_at",
    slowdowns: DataFrame | None = None,
    start_time: datetime.datetime | None = None,
) -> DataFrame:
    """Return one row per distinct valid `url`, with `host`, `first_seen`, `slot_no`, `request_at`.

    Each host's URLs are assigned 1-based slots, ordered by `first_seen` and then by URL. A request
    is due once its URL has been seen and `delay` has elapsed since the previous slot, so a backlog
    carries over until it is cleared and no host blocks another.

    In closed form, slot n is due at the maximum of `first_seen + (n - m) * delay` over all slots
    m <= n. This is a running maximum, so one host's queue can be split across many tasks.

    `slowdowns` maps hosts to an integer `slowdown` multiplier for their delay, and adds that column
    to the result. If a host has several, the largest applies. No request is scheduled before
    `start_time`.
    """
    if delay < datetime.timedelta(0):
        raise ValueError("pause must not be negative")
    urls = (
        links.filter(is_valid_url(link_col))
        .groupBy(col(link_col).alias("url"))
        .agg(F.min(seen_at_col).alias("first_seen"))
        .withColumn("host", url_host("url"))
    )
    offset_micros = col("slot_no") * (delay // datetime.timedelta(microseconds=1))
    extra_cols = []
    if slowdowns is not None:
        urls = _with_slowdowns(urls, slowdowns)
        extra_cols = ["slowdown"]
        offset_micros *= col("slowdown")
    ready_at = (
        greatest("first_seen", lit(start_time)) if start_time else col("first_seen")
    )
    slots = (
        OrderedGroups.of(urls, ["host"], ["first_seen", "url"])
        .with_running_sum("slot_no", lit(1))
        .with_running_max("origin", unix_micros(ready_at) - offset_micros)
    )
    request_at = timestamp_micros(col("origin") + offset_micros).alias("request_at")
    return slots.rows.select(
        "url", "host", "first_seen", "slot_no", request_at, *extra_cols
    )


def compute_host_backlogs(schedule: DataFrame) -> DataFrame:
    """Return total and delayed URL counts, the longest wait and last request time per `host`."""
    wait_micros = unix_micros("request_at") - unix_micros("first_seen")
    return schedule.groupBy("host").agg(
        count("*").alias("n_urls"),
        count_if(wait_micros > 0).alias("n_delayed"),
        (F.max(wait_micros) / 1e6).alias("longest_wait_seconds"),
        F.max("request_at").alias("last_request_at"),
    )


def _with_slowdowns(urls: DataFrame, slowdowns: DataFrame) -> DataFrame:
    max_slowdown = F.max("slowdown").cast("int").alias("slowdown")
    throttled_hosts = write_down(
        slowdowns.filter("slowdown > 1").groupBy("host").agg(max_slowdown)
    )
    return adaptive_lookup(write_down(urls), throttled_hosts, ["host"], ["url"]).fillna(
        1, "slowdown"
    )
