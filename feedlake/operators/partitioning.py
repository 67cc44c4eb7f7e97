"""Partitioning and broadcast decisions based on input size."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame

from feedlake.session import write_scratch

# Below this much input per core, a scan may have too few splits to keep the cores busy.
SPLIT_BYTES = 128 * 2**20

# Maximum on-disk size of a table to broadcast.
BROADCAST_BYTES = 32 * 2**20

# On-disk text size per task. Exploded to one row per word, it takes about 60 times the memory.
TASK_TEXT_BYTES = 2 * 2**20

# The size Spark reports for a source with no size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size from plan statistics, without running a job; huge if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input is smaller than one split per core."""
    return estimate_input_bytes(df) < _default_parallelism(df) * SPLIT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input of `df` is small enough to broadcast."""
    return estimate_input_bytes(df) <= BROADCAST_BYTES


def max_broadcast_rows(row_bytes: int) -> int:
    """Return how many rows of the given size fit within the broadcast threshold."""
    return BROADCAST_BYTES // row_bytes


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive text processing.

    A large input is not shuffled.
    """
    return df.repartition(_default_parallelism(df), *keys) if is_small_input(df) else df


def cluster(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` once, so that later per-key operations need no further shuffle.

    Adaptive query execution sizes partitions by bytes, which is too coarse for text that is about
    to be exploded into words. Use one partition per core instead, and more as the input grows, so
    that each task's words can be sorted in memory.
    """
    if (n_tasks := estimate_task_count(df, TASK_TEXT_BYTES)) > _default_parallelism(df):
        return df.repartition(n_tasks, *keys)
    return spread(df, *keys) if is_small_input(df) else df.repartition(*keys)


def estimate_task_count(df: DataFrame, task_bytes: int) -> int:
    """Count one task per `task_bytes` of file input, rounded up to a multiple of the core count."""
    n_cores = _default_parallelism(df)
    return n_cores * max(1, math.ceil(_input_file_bytes(df) / (n_cores * task_bytes)))


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows to avoid writing many small files. Large partitions are still split."""
    return df.hint("rebalance", *partition_by)


def iter_batches(df: DataFrame, size: int) -> Iterator[DataFrame]:
    """Materialize `df` once, without a shuffle, and yield batches of at most `size` rows.

    A job that saves its results after each batch loses at most one batch if it is interrupted.
    """
    scratch_dir = write_scratch(df, maxRecordsPerFile=size)
    reader = df.sparkSession.read.schema(df.schema)
    file_row_counts = reader.parquet(scratch_dir).groupBy("_metadata.file_name").count()
    batch_paths, batch_row_count = [], 0
    for file_name, row_count in sorted(file_row_counts.collect()):
        if batch_row_count + row_count > size:
            yield reader.parquet(*batch_paths)
            batch_paths, batch_row_count = [], 0
        batch_paths.append(f"{scratch_dir}/{file_name}")
        batch_row_count += row_count
    if batch_paths:
        yield reader.parquet(*batch_paths)


def _input_file_bytes(df: DataFrame) -> int:
    """Sum the sizes of the files `df` reads. Spark's estimates for other sources are unreliable."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = (
        int(s.stats().sizeInBytes())
        for s in sources
        if s.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
