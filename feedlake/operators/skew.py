"""Skew-resistant joins and running aggregates for data with hot keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from feedlake.functions.binding import ColumnOrName
from feedlake.operators.partitioning import fits_broadcast
from feedlake.session import checkpoint, write_down

# A key gets one salt bucket per ROWS_PER_SHARE rows, up to MAX_SALT_BUCKETS.
ROWS_PER_SHARE = 1_000
MAX_SALT_BUCKETS = 10_000

# Maximum number of hot keys to salt, and therefore to broadcast. Any other key has under
# 1/HOT_KEYS of the rows and is joined unsalted; the result is the same either way.
HOT_KEYS = 10_000

# Maximum number of 64-bit words in the `bloom_prefilter` filter (32 MiB including word indexes).
FILTER_WORDS = 2**21
_BLOOM_BITS_PER_KEY = 3

_SHARE = "_share"
_N_SHARES = "_n_shares"
_N_ROWS = "_n_rows"
_RANGE, _CARRIED = "_range", "_carried"


def compute_per_key(
    df: DataFrame,
    on: Sequence[str],
    compute_fn: Callable[[DataFrame], DataFrame],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Compute a result once per distinct key and left-join it to all rows with that key.

    `compute_fn` receives one row per non-null key. It must return at most one row per key, with
    the input columns plus its own. Rows with a hot or null key are salted by partition ID and
    `salt_cols`, so even exact duplicates are distributed across tasks. Only the results for hot
    keys are replicated.
    """
    key_counts = (
        df.filter(_key_not_null_sql(on)).groupBy(*on).agg(F.count("*").alias(_N_ROWS))
    )
    return _salted_join(
        df, key_counts, compute_fn(key_counts), on, _N_ROWS, salt_cols
    ).drop(_N_ROWS)


def lookup_with_key_counts(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    count: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Like `salted_lookup`, but use the per-key row counts in `lookup_df`'s `count` column."""
    return _salted_join(df, lookup_df, lookup_df, on, count, salt_cols)


def with_aggregates(
    df: DataFrame,
    on: Sequence[str],
    aggregates: Sequence[Column],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add per-key aggregates like a window would, without moving a key's rows to one task."""
    key_stats = (
        df.filter(_key_not_null_sql(on))
        .groupBy(*on)
        .agg(F.count("*").alias(_N_ROWS), *aggregates)
    )
    return lookup_with_key_counts(df, key_stats, on, _N_ROWS, salt_cols).drop(_N_ROWS)


def _key_not_null_sql(on: Sequence[str]) -> str:
    return " AND ".join(f"`{name}` IS NOT NULL" for name in on)


def _salted_join(
    df: DataFrame,
    key_counts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    count: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    n_buckets = expr(f"least(ceil({count} / {ROWS_PER_SHARE}), {MAX_SALT_BUCKETS})")
    hot_keys = (
        key_counts.filter(n_buckets > 1)
        .select(*on, count)
        .orderBy(desc(count), *on)
        .limit(HOT_KEYS)
    )
    modulus = expr(
        f"coalesce({_N_SHARES}, if({_key_not_null_sql(on)}, 1, {MAX_SALT_BUCKETS}))"
    )
    salted_df = (
        df.join(
            broadcast(hot_keys.select(*on, n_buckets.alias(_N_SHARES))),
            list(on),
            "left",
        )
        .withColumn(_SHARE, pmod(xxhash64(spark_partition_id(), *salt_cols), modulus))
        .drop(_N_SHARES)
    )
    salts = explode(sequence(lit(0).cast("long"), n_buckets - 1))
    return salted_df.join(
        lookup_df.withColumn(_SHARE, salts), [*on, _SHARE], "left"
    ).drop(_SHARE)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table of any size with unique join keys, salting the hot keys of `df`."""
    return compute_per_key(
        df, on, lambda keys_df: keys_df.join(lookup_df, list(on)), salt_cols
    )


def adaptive_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Like `salted_lookup`, but broadcast `lookup_df` if it fits, to avoid shuffling `df`."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), "left")
    return salted_lookup(df, lookup_df, on, salt_cols)


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys_df`, without a shuffle if the key set is small.

    The keys are materialized first, so the join strategy is chosen from their actual size.
    """
    return semi_join_materialized(df, write_down(keys_df.select(*on).distinct()), on)


def semi_join_materialized(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join on already materialized keys, with a Bloom prefilter if the key set is large."""
    join_keys_df = keys_df.select(*on)
    if fits_broadcast(join_keys_df):
        return df.join(broadcast(join_keys_df), list(on), "semi")
    return bloom_prefilter(df, join_keys_df, on).join(join_keys_df, list(on), "semi")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus false positives, without shuffling `df`.

    The keys are aggregated into a blocked Bloom filter (Putze et al., 2007), stored as a table
    of bounded size. More keys only raise the false positive rate: about 1% at ten million keys,
    and one in three at fifty million.
    """
    key_hash = xxhash64(*on)
    bit_positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    word_index = pmod(key_hash, FILTER_WORDS)
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "semi")


def anti_join_aggregated(
    aggregated_df: DataFrame, others: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of a DataFrame aggregated by `on` whose key is not in `others`.

    Catalyst would push an anti-join below the aggregate, where the data is still skewed.
    An outer join is not pushed down.
    """
    existing_keys = others.select(*on).distinct().withColumn("_present", lit(True))
    return (
        aggregated_df.join(existing_keys, list(on), "left")
        .filter("_present IS NULL")
        .drop("_present")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups that may be too large for one task.

    Rows are range-partitioned by the group keys and sort order into partitions of similar size.
    The window is evaluated within each partition, then combined with the group's carry-over from
    earlier partitions. Only one group can continue into a partition from the previous one, so the
    carry-over table has at most one row per partition.
    """

    ranged: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Group by the non-null `keys`. `order` must uniquely identify each row in a group."""
        # Range boundaries come from a random sample, so checkpoint before any reuse.
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            _RANGE, spark_partition_id()
        )
        return cls(checkpoint(partitioned_df), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self.ranged.drop(_RANGE)

    def with_running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running sum of `value` within each group, including the current row."""
        df, local_sum = self._preceding(F.sum, value)
        zero = lit(0)
        running_sum = coalesce(_CARRIED, zero) + coalesce(local_sum, zero) + value
        return replace(self, ranged=df.withColumn(name, running_sum).drop(_CARRIED))

    def with_running_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running maximum of `value` within each group, including the current row."""
        df, local_max = self._preceding(F.max, value)
        running_max = greatest(_CARRIED, local_max, value)
        return replace(self, ranged=df.withColumn(name, running_max).drop(_CARRIED))

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null `value` before the current row within each group."""
        ordered_value = when(
            value.isNotNull(), struct(*self.order, value.alias("_value"))
        )
        df, local_last = self._preceding(F.max, ordered_value)
        previous = coalesce(local_last, _CARRIED)["_value"]
        return replace(self, ranged=df.withColumn(name, previous).drop(_CARRIED))

    def _preceding(
        self, agg_fn: Callable[[ColumnOrName], Column], value: Column
    ) -> tuple[DataFrame, Column]:
        """Return the rows joined to their carry-over, and the partition-local window aggregate."""
        frame = (Window.unboundedPreceding, -1)
        range_window = (
            Window.partitionBy(*self.keys).orderBy(_RANGE).rowsBetween(*frame)
        )
        row_window = (
            Window.partitionBy(*self.keys, _RANGE)
            .orderBy(*self.order)
            .rowsBetween(*frame)
        )
        carryover_df = (
            self.ranged.groupBy(*self.keys, _RANGE)
            .agg(agg_fn(value).alias(_CARRIED))
            .withColumn(_CARRIED, agg_fn(_CARRIED).over(range_window))
            .dropna(subset=[_CARRIED])
        )
        df = self.ranged.join(broadcast(carryover_df), [*self.keys, _RANGE], "left")
        return df, agg_fn(value).over(row_window)
