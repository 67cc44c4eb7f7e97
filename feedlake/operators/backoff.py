"""Use the response history to decide which URLs to retry and which hosts to throttle.

Only response statuses and timestamps are read, never the bodies.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from feedlake.functions.urls import is_valid_url, url_host
from feedlake.operators.schedule import schedule_requests
from feedlake.operators.skew import OrderedGroups

# Timeouts, 'Too Many Requests' and 'Service Unavailable' indicate an overloaded host.
_OVERLOAD_CONDITION = "status IS NULL OR status IN (429, 503)"

_MAX_BACKOFF_EXPONENT = 16


@dataclass(frozen=True)
class BackoffPolicy:
    """Exponential backoff settings for URL retries and host throttling.

    Attributes:
        first_delay: the delay after a URL's first failure. It doubles with each further failure.
        max_attempts: the number of attempts after which a URL is abandoned.
        max_doublings: how many times a host's request interval may double. 0 disables throttling.
    """

    first_delay: datetime.timedelta = datetime.timedelta(minutes=10)
    max_attempts: int = 5
    max_doublings: int = 4

    def __post_init__(self) -> None:
        if self.first_delay < datetime.timedelta(0):
            raise ValueError("first_delay must not be negative")
        if not 1 <= self.max_attempts <= _MAX_BACKOFF_EXPONENT:
            raise ValueError(f"max_attempts must be from 1 to {_MAX_BACKOFF_EXPONENT}")
        if not 0 <= self.max_doublings <= _MAX_BACKOFF_EXPONENT:
            raise ValueError(f"max_doublings must be from 0 to {_MAX_BACKOFF_EXPONENT}")


DEFAULT_BACKOFF = BackoffPolicy()


def compute_url_outcomes(
    responses: DataFrame, backoff: BackoffPolicy = DEFAULT_BACKOFF
) -> DataFrame:
    """Return `n_attempts`, `last_attempt_at`, `last_status`, `state` and `retry_at` per valid URL.

    The state is 'answered' if any response had status 200. Otherwise it depends on the latest
    response, by `fetched_at` and then `response_id`. A timeout, 408, 429 or 5xx is transient, so
    the state is 'retry' until `max_attempts`, then 'abandoned'. Any other status is 'declined'.
    """
    attempt = struct("fetched_at", "response_id", "status")
    url_stats = (
        responses.filter(is_valid_url("url"))
        .groupBy("url")
        .agg(
            count("*").alias("n_attempts"),
            F.max(attempt).alias("last"),
            expr("bool_or(status <=> 200)").alias("answered"),
        )
    )
    state = (
        when(col("answered"), "answered")
        .when(~_is_retryable(col("last.status")), "declined")
        .when(col("n_attempts") >= backoff.max_attempts, "abandoned")
        .otherwise("retry")
    )
    delay = lit(backoff.first_delay) * expr("shiftleft(1, int(n_attempts) - 1)")
    return url_stats.select(
        *("url", "n_attempts"),
        col("last.fetched_at").alias("last_attempt_at"),
        col("last.status").alias("last_status"),
        state.alias("state"),
        when(state == "retry", col("last.fetched_at") + delay).alias("retry_at"),
    )


def compute_host_slowdowns(
    responses: DataFrame, backoff: BackoffPolicy = DEFAULT_BACKOFF
) -> DataFrame:
    """Return each `host`'s `n_responses`, `n_overloads` and request interval `slowdown` factor.

    The factor starts at 1. In `fetched_at`, `response_id` order, each timeout, 429 or 503 doubles
    it and any other response halves it, clamped at every step to [1, 2**max_doublings].

    This doubly reflected walk has a closed form (Kruk et al., 2007). In reverse time order it needs
    only a running sum and a running maximum, so one host's history can be split across tasks.
    """
    steps = responses.filter(is_valid_url("url")).select(
        url_host("url").alias("host"),
        (-unix_micros("fetched_at")).alias("age"),
        bitwise_not("response_id").alias("tie"),
        expr(f"if({_OVERLOAD_CONDITION}, 1, -1)").alias("step"),
    )
    running_stats = (
        OrderedGroups.of(steps, ["host"], ["age", "tie"])
        .with_running_sum("rise", col("step"))
        .with_running_max("relief", -col("rise"))
    )
    upper_bound = backoff.max_doublings - greatest("relief", lit(0))
    doublings = greatest(F.max(least("rise", upper_bound)), lit(0)).cast("int")
    return running_stats.rows.groupBy("host").agg(
        count("*").alias("n_responses"),
        count_if(col("step") > 0).alias("n_overloads"),
        call_function("shiftleft", lit(1), doublings).alias("slowdown"),
    )


def schedule_remaining(
    entries: DataFrame,
    responses: DataFrame,
    request_interval: datetime.timedelta,
    backoff: BackoffPolicy = DEFAULT_BACKOFF,
    start: datetime.datetime | None = None,
) -> DataFrame:
    """Run `schedule_requests` on the links that were never requested or need a retry.

    Hosts are throttled according to `compute_host_slowdowns`. A retry enters its host's queue at
    its `retry_at`, which is used as its `first_seen`. If `start` is given, nothing is scheduled
    before it, and retries that are not yet due by then are deferred to a later run.
    """
    seen_urls = entries.groupBy(col("link").alias("url")).agg(
        F.min("fetched_at").alias("seen")
    )
    should_retry = col("retry_at") <= start if start else isnotnull("retry_at")
    pending_urls = (
        seen_urls.join(compute_url_outcomes(responses, backoff), "url", "left")
        .filter(isnull("state") | should_retry)
        .select("url", coalesce("retry_at", "seen").alias("ready"))
    )
    slowdowns = compute_host_slowdowns(responses, backoff)
    return schedule_requests(
        pending_urls, request_interval, "url", "ready", slowdowns, start
    )


def _is_retryable(status: Column) -> Column:
    return status.isNull() | status.isin(408, 429) | status.between(500, 599)
