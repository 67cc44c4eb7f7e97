"""Length-bucketed training batches, with bucket boundaries chosen to minimize padding.

Spark computes a histogram of sequence lengths over the whole corpus. The histogram has at most
`max_length` rows, and dynamic programming over it gives the bucket boundaries. Within each bucket,
sequences are shuffled by hash and assigned to batches that fit a token budget.
"""

import bisect
import itertools
import math
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from feedlake.llm.columns import (
    aside,
    restore_columns,
    search_sorted,
    long_array,
    stash_columns,
    resolve_column_name,
)
from feedlake.session import write_down

# Minimum number of cells (hash ranges of a bucket, numbered independently) per shuffle partition.
_CELLS_PER_PARTITION = 8

_PLACEMENT_COLUMNS = (
    "part_no",
    "token_start",
    "length",
    "bucket",
    "padded_length",
    "batch_id",
    "slot",
)


@dataclass(frozen=True)
class BatchShape:
    """Size limits for training batches.

    Attributes:
        max_length: maximum tokens per sequence. Longer documents are split, never truncated.
        n_buckets: maximum number of distinct padded lengths.
        token_budget: maximum tokens per batch, including padding.
    """

    max_length: int = 4_096
    n_buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if not 0 < self.max_length <= self.token_budget:
            raise ValueError("max_length must be positive and within token_budget")
        if self.n_buckets < 1:
            raise ValueError("n_buckets must be positive")


DEFAULT_SHAPE = BatchShape()


def pack_sequences(
    documents: DataFrame,
    tokens: str,
    key: str = "doc_id",
    shape: BatchShape = DEFAULT_SHAPE,
    seed: int = 0,
) -> DataFrame:
    """Split documents into sequences and assign them to batches, returning one row per sequence.

    The `tokens` column holds either a token count or a token array, which is sliced per sequence.
    `part_no`, `token_start` and `length` give the sequence's span in the document. `bucket`,
    `padded_length`, `batch_id` and `slot` give its batch assignment. Indices are zero-based and
    contiguous. Only the last batch in a bucket can be partial. A document with null or no tokens
    produces one empty sequence.

    The result depends on `key` and `seed`, not on partitioning; rows with duplicate keys get
    adjacent slots. Empty input gives empty output. Other columns are passed through, unless they
    share a name with an added column, in which case they are overwritten.
    """
    has_ids = documents.select(tokens).dtypes[0][1].startswith("array")
    sequences = write_down(
        _split_into_sequences(documents, tokens, has_ids, key, shape.max_length, seed)
    )
    histogram = dict(sequences.groupBy(greatest("length", lit(1))).count().collect())
    boundaries = optimal_boundaries(histogram, shape.n_buckets)
    bucket_counts = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_counts[bisect.bisect_left(boundaries, length)] += count
    batch_sizes = [shape.token_budget // boundary for boundary in boundaries]
    n_batches = (
        math.ceil(count / size)
        for count, size in zip(bucket_counts, batch_sizes, strict=True)
    )
    batch_offsets = [0, *itertools.accumulate(n_batches)]

    bucketed_df = sequences.withColumn(
        "bucket", search_sorted(boundaries, col("length") - 1)
    )
    batched_df = (
        _number_within_buckets(bucketed_df, bucket_counts, boundaries)
        .withColumn("padded_length", get(long_array(boundaries), "bucket").cast("int"))
        .withColumn("batch_size", get(long_array(batch_sizes), "bucket"))
        .withColumn("first_batch", get(long_array(batch_offsets), "bucket"))
        .withColumn("batch_id", expr("first_batch + number DIV batch_size"))
        .withColumn("slot", expr("int(number % batch_size)"))
    )
    return restore_columns(batched_df, *_PLACEMENT_COLUMNS)


def collate(packed_df: DataFrame, tokens: str, pad_id: int = 0) -> DataFrame:
    """Group `pack_sequences` token arrays into one row per batch, with `lengths` and padded `input_ids`."""
    ids = coalesce(tokens, array())
    padded_ids = concat(ids, array_repeat(lit(pad_id), expr("padded_length - length")))
    members = sort_array(
        collect_list(struct("slot", "length", padded_ids.alias("ids")))
    )
    batches_df = packed_df.groupBy("batch_id", "padded_length").agg(
        members.alias("members")
    )
    return batches_df.selectExpr(
        "batch_id",
        "padded_length",
        "members.length AS lengths",
        "members.ids AS input_ids",
    )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to `n_buckets` ascending padded lengths that minimize the total token count."""
    lengths = sorted(histogram)
    if len(lengths) <= n_buckets:
        return lengths
    prefix_counts = [0, *itertools.accumulate(histogram[length] for length in lengths)]
    costs = [
        0,
        *(
            length * count
            for length, count in zip(lengths, prefix_counts[1:], strict=True)
        ),
    ]
    backpointers = [[0] * len(costs)]
    for _ in range(n_buckets - 1):
        costs, starts = _add_bucket(costs, lengths, prefix_counts)
        backpointers.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    costs: Sequence[int], lengths: Sequence[int], prefix_counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum cost and last bucket start for each prefix of `lengths`, given one more bucket.

    Uses the convex hull trick: each candidate start is a linear function of the last bucket's
    padded length. Only lines on the lower envelope can be optimal, so keeping the envelope in a
    deque makes this step run in linear time.
    """

    def cost(start: int, end: int) -> int:
        return costs[start] + lengths[end - 1] * (
            prefix_counts[end] - prefix_counts[start]
        )

    def is_dominated(left: int, middle: int, right: int) -> bool:
        rise = costs[middle] - costs[left]
        run = prefix_counts[middle] - prefix_counts[left]
        return (
            rise * (prefix_counts[right] - prefix_counts[middle])
            >= (costs[right] - costs[middle]) * run
        )

    envelope: deque[int] = deque()
    new_costs, starts = [0], [0]
    for end in range(1, len(costs)):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end - 1):
            envelope.pop()
        envelope.append(end - 1)
        while len(envelope) > 1 and cost(envelope[1], end) <= cost(envelope[0], end):
            envelope.popleft()
        new_costs.append(cost(envelope[0], end))
        starts.append(envelope[0])
    return new_costs, starts


def _split_into_sequences(
    documents: DataFrame,
    tokens: str,
    has_ids: bool,
    key: str,
    max_length: int,
    seed: int,
) -> DataFrame:
    token_count = array_size(tokens) if has_ids else col(tokens)
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max_length))
    sequences = (
        stash_columns(
            documents, key=col(key), total=greatest(token_count.cast("long"), lit(0))
        )
        .select("*", posexplode_outer(starts).alias("part_no", "token_start"))
        .withColumn("length", expr(f"int(least(total - token_start, {max_length}))"))
        .withColumn(
            "draw", shiftrightunsigned(xxhash64(lit(seed), "key", "part_no"), 32)
        )
    )
    if not has_ids:
        return sequences
    ids_col = aside(resolve_column_name(documents, tokens))
    return sequences.withColumn(
        ids_col, F.slice(ids_col, col("token_start").cast("int") + 1, max_length)
    )


def _number_within_buckets(
    sequences: DataFrame, row_counts: Sequence[int], boundaries: Sequence[int]
) -> DataFrame:
    """Add `number`, each sequence's zero-based index within its bucket, ordered by the `draw` hash.

    Buckets can be skewed: one may hold most of the rows and another most of the tokens. Each is
    therefore split into cells (ranges of `draw`) in proportion to the larger of its row share and
    token share. Rows are numbered within each cell, then offset by the row count of earlier cells.
    """
    n_partitions = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    token_counts = [
        count * boundary for count, boundary in zip(row_counts, boundaries, strict=True)
    ]
    shares = (
        max(n / sum(row_counts), t / sum(token_counts))
        for n, t in zip(row_counts, token_counts, strict=True)
    )
    n_cells = [
        math.ceil(_CELLS_PER_PARTITION * n_partitions * share) for share in shares
    ]
    cell = shiftright(col("draw") * get(long_array(n_cells), "bucket"), 32)
    with_cell_df = sequences.withColumn("cell", cell)
    running_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("cell"))
    # Safe to broadcast: the cell count depends on the partitions and buckets, not on the row count.
    offsets_df = (
        with_cell_df.groupBy("bucket", "cell")
        .count()
        .select("bucket", "cell", (running_count - col("count")).alias("before"))
    )
    cell_row_number = row_number().over(
        Window.partitionBy("bucket", "cell").orderBy("draw", "key", "part_no", "length")
    )
    with_offset_df = with_cell_df.join(
        broadcast(offsets_df), ["bucket", "cell"], "left"
    )
    return with_offset_df.withColumn("number", col("before") + cell_row_number - 1)
