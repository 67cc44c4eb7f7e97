"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Rows in the same group are co-located at the position of the group's first row. Binary search finds
the smallest capacity at which greedy packing needs no more than the requested number of shards.

The search avoids collecting every group size to the driver. It runs on *blocks*, aggregates over
ranges of groups, and assumes that a block can be cut anywhere, which gives a lower bound on the
capacity. Spark then refines only the blocks that contain a cut, and the search repeats. Once every
cut falls on a group boundary, the lower bound is attained and the solution is optimal.

With equally sized groups, the optimal capacity may need fewer shards than requested. The largest
shards are then split in half to fill the unused ones, so that no downstream reader is left idle.
"""

import bisect
import heapq
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    struct,
    xxhash64,
)

from feedlake.llm.columns import (
    restore_columns,
    search_sorted,
    long_array,
    stash_columns,
)
from feedlake.operators.skew import OrderedGroups, lookup_with_key_counts
from feedlake.session import write_down

# Each round collects about this many block aggregates, or _MIN_PARTS per shard if that is more.
BLOCKS_PER_ROUND = 4_096
_MIN_PARTS = 16


class _Block(NamedTuple):
    """A range of group positions, `first` to `last` inclusive, and the groups' total size."""

    first: int
    last: int
    size: int

    @property
    def atomic(self) -> bool:
        return self.first == self.last


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add `shard` and `slot` (the row's index within its shard), both 0-based and consecutive.

    `order` must be an integer. Groups are sorted by their minimum `order`, and tied groups are
    co-located; a group whose `order` is always null is positioned by its hash. A null `group` is
    treated as a regular key, and a null or negative `size` counts as 0. A group that exceeds the
    capacity of the other shards gets its own shard. Shards are empty only if there are fewer groups
    than shards. Duplicate rows get adjacent slots, and empty input gives empty output. Other
    columns are passed through, except existing `shard` or `slot` columns, which are overwritten.

    The input is scanned three times, so materialize it first if it is expensive to compute.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    keyed_df = stash_columns(
        df,
        size=greatest(size.cast("long"), lit(0)),
        group=struct(group.alias("key")),
        order=order.cast("long"),
    )
    groups_df = write_down(
        keyed_df.groupBy("group").agg(
            coalesce(F.min("order"), xxhash64("group")).alias("position"),
            F.sum("size").alias("size"),
            count("*").alias("n_rows"),
        )
    )
    shard_id = search_sorted(_find_shard_starts(groups_df, n_shards), col("position"))
    joined_df = lookup_with_key_counts(
        keyed_df, groups_df.drop("size"), ["group"], "n_rows", ["order"]
    )
    sharded_df = joined_df.withColumn("shard", shard_id).drop("group", "n_rows", "size")
    ordered_shards = OrderedGroups.of(sharded_df, ["shard"], ["position", "order"])
    numbered_df = ordered_shards.with_running_sum("count", lit(1)).rows
    return restore_columns(
        numbered_df.withColumn("slot", col("count") - 1), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new `path`, partitioned by shard. File name order matches slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _find_shard_starts(groups_df: DataFrame, n_shards: int) -> list[int]:
    """Return the start position of every shard except the first."""
    blocks = _aggregate_blocks(groups_df, lit(True))
    while True:
        cuts = _find_min_capacity_cuts(blocks, n_shards)
        candidates = cuts if len(blocks) >= n_shards else blocks
        coarse_blocks = {block for block in candidates if not block.atomic}
        if not coarse_blocks:
            return sorted(
                block.first
                for block in [*cuts, *_find_extra_cuts(blocks, cuts, n_shards)]
            )
        blocks = sorted(
            {*blocks, *_refine_blocks(groups_df, sorted(coarse_blocks))} - coarse_blocks
        )


def _find_min_capacity_cuts(blocks: Sequence[_Block], n_shards: int) -> list[_Block]:
    """Return the blocks in which a new shard starts at the minimum feasible capacity."""
    offsets = [0, *itertools.accumulate(block.size for block in blocks)]

    def try_pack(capacity: int) -> list[_Block] | None:
        cuts, packed_size = [], 0
        while len(cuts) < n_shards:
            cut_idx = bisect.bisect_right(offsets, packed_size + capacity) - 1
            if cut_idx == len(blocks):
                return cuts
            if not blocks[cut_idx].atomic:
                packed_size += capacity
            else:
                is_oversized = offsets[cut_idx] == packed_size
                cut_idx += is_oversized
                packed_size = offsets[cut_idx]
            if packed_size == offsets[-1]:
                return cuts
            cuts.append(blocks[cut_idx])
        return None

    return try_pack(
        bisect.bisect_left(
            range(offsets[-1]), True, key=lambda c: try_pack(c) is not None
        )
    )


def _find_extra_cuts(
    blocks: Sequence[_Block], cuts: list[_Block], n_shards: int
) -> Iterator[_Block]:
    """Yield a cut for each unused shard by repeatedly halving the largest splittable shard."""
    offsets = [0, *itertools.accumulate(block.size for block in blocks)]
    boundaries = [0, *(bisect.bisect_left(blocks, cut) for cut in cuts), len(blocks)]
    splittable_heap: list[tuple[int, int, int]] = []
    for _ in range(min(n_shards, len(blocks)) - len(cuts) - 1):
        for start, end in itertools.pairwise(boundaries):
            if end - start > 1:
                heapq.heappush(
                    splittable_heap, (offsets[start] - offsets[end], start, end)
                )
        _, start, end = heapq.heappop(splittable_heap)
        midpoint = (offsets[start] + offsets[end]) / 2
        _, split_idx = min(
            (abs(offsets[i] - midpoint), i) for i in range(start + 1, end)
        )
        boundaries = [start, split_idx, end]
        yield blocks[split_idx]


def _refine_blocks(
    groups_df: DataFrame, coarse_blocks: Sequence[_Block]
) -> list[_Block]:
    """Split `coarse_blocks` into finer-grained blocks."""
    n_parts = max(BLOCKS_PER_ROUND // len(coarse_blocks), _MIN_PARTS)
    shifts = long_array(
        [
            ((block.last - block.first) // n_parts).bit_length()
            for block in coarse_blocks
        ]
    )
    position = col("position")
    in_range_df = groups_df.withColumn(
        "block", search_sorted([block.first for block in coarse_blocks], position) - 1
    ).filter(
        position <= get(long_array([block.last for block in coarse_blocks]), "block")
    )
    sub_block = call_function("shiftright", position, get(shifts, "block").cast("int"))
    return _aggregate_blocks(in_range_df, struct("block", sub_block))


def _aggregate_blocks(groups_df: DataFrame, block_key: Column) -> list[_Block]:
    totals_df = groups_df.groupBy(block_key).agg(
        F.min("position"), F.max("position"), F.sum("size")
    )
    return [_Block(*row[1:]) for row in totals_df.collect()]
