"""Scheduled downloads that enforce per-host rate limits across all executors."""

import datetime
import threading
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from feedlake.functions.urls import is_valid_url
from feedlake.operators.schedule import schedule_requests
from feedlake.session import ship_package, write_down
from feedlake.sources.remote import (
    CALL_RESULT_SCHEMA,
    RemoteCall,
    attempt,
    split_batches,
)
from feedlake.sources.web import HttpGet

_RESPONSE_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("requested_at", pa.timestamp("us", "UTC")),
        *CALL_RESULT_SCHEMA,
    ]
)


class Clock:
    """Wall clock. Substitute a fake to simulate a schedule without sleeping."""

    def now(self) -> datetime.datetime:
        return datetime.datetime.now(datetime.UTC)

    def wait_until(self, target_time: datetime.datetime) -> None:
        while (seconds := (target_time - self.now()).total_seconds()) > 0:
            time.sleep(seconds)


@dataclass(frozen=True)
class RateLimitedClient:
    """A `Downloader` that waits at least `pause` between any two requests to the same host.

    The schedule is processed in windows of length `period`, which bounds the work per window even
    for the largest host. Each window is partitioned by host, so no two tasks call the same host
    concurrently. Each task waits one `pause` before its first request, so the rate limit also holds
    across windows, late runs, restarts and task retries.
    """

    pause: datetime.timedelta
    get: RemoteCall = field(default_factory=HttpGet)
    clock: Clock = field(default_factory=Clock)
    period: datetime.timedelta = datetime.timedelta(minutes=30)
    tasks: int | None = None
    threads: int = 8

    def __post_init__(self) -> None:
        if min(self.pause, self.period) <= datetime.timedelta(0):
            raise ValueError("pause and period must be positive")

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        requests_df = urls_df.select("url", lit(self.clock.now()).alias("received_at"))
        invalid_df = requests_df.where(~is_valid_url("url")).selectExpr(
            "*", "int(NULL) AS status", "string(NULL) AS body", "'invalid_url' AS error"
        )
        response_dfs = self.follow(
            schedule_requests(requests_df, self.pause, "url", "received_at")
        )
        return reduce(
            DataFrame.union,
            (df.select(*invalid_df.columns) for df in response_dfs),
            invalid_df,
        )

    def follow(self, schedule_df: DataFrame) -> Iterator[DataFrame]:
        """Fetch each `url` no earlier than its `request_at` and yield the responses per window.

        Responses are already materialized and include the actual request time as `requested_at`.
        If the schedule has a `slowdown` column, a host's requests within a window stay at least
        `slowdown * pause` apart, even when they are overdue.
        """
        sc = schedule_df.sparkSession.sparkContext
        if sc.getConf().get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "turn spark.speculation off: twin tasks would double a host's rate"
            )
        ship_package(schedule_df.sparkSession)
        num_partitions = self.tasks or sc.defaultParallelism
        slowdown_expr = (
            "slowdown" if "slowdown" in schedule_df.columns else "1 AS slowdown"
        )
        requests_df = schedule_df.selectExpr("url", "host", "request_at", slowdown_expr)
        # Sort by request time so each window can skip the data outside its range.
        materialized_df = write_down(requests_df.sort("request_at"))
        pending_df = materialized_df
        while earliest := pending_df.agg(F.min("request_at")).toArrow()[0][0].as_py():
            window_start = earliest.astimezone(datetime.UTC)
            is_due = col("request_at") < window_start + self.period
            partitioned_df = pending_df.where(is_due).repartition(
                num_partitions, "host"
            )
            sorted_df = partitioned_df.sortWithinPartitions("request_at", "url")
            self.clock.wait_until(window_start - self.pause)
            yield write_down(
                sorted_df.mapInArrow(
                    self._work_off, from_arrow_schema(_RESPONSE_SCHEMA)
                )
            )
            pending_df = materialized_df.where(~is_due)

    def _work_off(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started_at, last_request_at = self.clock.now(), {}
        idle_threads = threading.Semaphore(self.threads)

        def fetch(url: str, requested_at: datetime.datetime) -> dict:
            result = attempt(self.get, url) | {"received_at": self.clock.now()}
            idle_threads.release()
            return {"url": url, "requested_at": requested_at, **result}

        def throttle(
            host: str, request_at: datetime.datetime, slowdown: int
        ) -> datetime.datetime:
            # Reserve a thread first: a queued request could start too soon after the previous one.
            idle_threads.acquire()
            min_interval = self.pause * (slowdown if host in last_request_at else 1)
            self.clock.wait_until(
                max(request_at, last_request_at.get(host, started_at) + min_interval)
            )
            last_request_at[host] = self.clock.now().astimezone(datetime.UTC)
            return last_request_at[host]

        with ThreadPoolExecutor(self.threads) as pool:
            for batch in split_batches(batches, self.threads):
                urls, *schedule_columns = (
                    column.to_pylist() for column in batch.columns
                )
                responses = pool.map(fetch, urls, map(throttle, *schedule_columns))
                yield pa.RecordBatch.from_pylist(list(responses), _RESPONSE_SCHEMA)
