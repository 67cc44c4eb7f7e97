"""Per-row calls to a remote service, made from the executors."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedlake.session import ship_package

RemoteCall = Callable[[str], tuple[int, str]]
"""Makes one request and returns its HTTP status and body. Raises if there is no response."""

CALL_RESULT_SCHEMA = pa.schema(
    [
        ("received_at", pa.timestamp("us", "UTC")),
        ("status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)

# Responses are much larger than requests, so return them to the JVM in small batches.
_ROWS_PER_THREAD = 16


def call_per_row(
    df: DataFrame,
    request_col: str,
    call: RemoteCall,
    num_partitions: int | None,
    num_threads: int,
) -> DataFrame:
    """Invoke `call` per row, adding `received_at` and either `status` and `body`, or `error`.

    At most `num_partitions * num_threads` calls run concurrently; `num_partitions` defaults to the
    number of cores. Spark may recompute the result and repeat calls, so materialize it before use.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in split_batches(batches, num_threads):
                results = list(
                    pool.map(partial(attempt, call), batch[request_col].to_pylist())
                )
                result_batch = pa.RecordBatch.from_pylist(results, CALL_RESULT_SCHEMA)
                column_names = batch.schema.names + CALL_RESULT_SCHEMA.names
                yield pa.record_batch(
                    batch.columns + result_batch.columns, column_names
                )

    spark = df.sparkSession
    ship_package(spark)
    output_schema = StructType([*df.schema, *from_arrow_schema(CALL_RESULT_SCHEMA)])
    partitioned_df = df.repartition(
        num_partitions or spark.sparkContext.defaultParallelism, request_col
    )
    return partitioned_df.mapInArrow(process_partition, output_schema)


def attempt(call: RemoteCall, request: str) -> dict:
    """Make one call and return a `CALL_RESULT_SCHEMA` record, capturing exceptions in `error`."""
    try:
        status, body = call(request)
        result = {"status": status, "body": body}
    except Exception as error:
        result = {"error": f"{type(error).__name__}: {error}"}
    return {"received_at": datetime.now(UTC), **result}


def split_batches(
    batches: Iterator[pa.RecordBatch], num_threads: int
) -> Iterator[pa.RecordBatch]:
    """Split request batches into slices whose responses fit in worker memory."""
    slice_size = num_threads * _ROWS_PER_THREAD
    return (
        batch.slice(start, slice_size)
        for batch in batches
        for start in range(0, len(batch), slice_size)
    )
