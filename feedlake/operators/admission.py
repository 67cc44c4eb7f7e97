"""NOT NULL validation and surrogate key generation for incoming rows.

Parquet tables support neither NOT NULL constraints nor identity columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    expr,
    isnull,
    monotonically_increasing_id,
    when,
)

from feedlake.schemas import REQUIRED_COLUMNS
from feedlake.session import checkpoint

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


class RequiredValueError(ValueError):
    """Raised when a write is rejected because a required column contains a null."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__(f"null in required columns: {', '.join(columns)}")
        self.columns = tuple(columns)


class KeyedRows(NamedTuple):
    """Rows with a `table_id`, and an inclusive upper bound on those keys."""

    rows: DataFrame
    top_key: int


def null_columns(required_cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return the sorted names of the required columns that are null in a row."""
    return _matching_column_names({name: isnull(name) for name in required_cols})


def any_null_columns(required_cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Aggregate: return the sorted names of the required columns that are null in any row."""
    return _matching_column_names(
        {name: bool_or(isnull(name)) for name in required_cols}
    )


def _matching_column_names(conditions: dict[str, Column]) -> Column:
    names = array(*(when(conditions[name], name) for name in sorted(conditions)))
    return array_compact(names.cast("array<string>"))


def assign_keys(
    df: DataFrame, above: int, required_cols: Sequence[str] = ()
) -> KeyedRows:
    """Add a unique positive `table_id` greater than `above`; later batches get greater keys.

    Each (`extraction_date`, partition) pair gets a key range the size of the largest partition.
    This leaves gaps but needs no shuffle, sort or window. The rows are checkpointed with their
    indices first, so a task retry cannot change a row's key. The pass that computes the
    partition sizes also raises `RequiredValueError` for a null in any of `required_cols`.
    """
    indexed = checkpoint(
        df.withColumn("_slot", monotonically_increasing_id())
    ).selectExpr(
        "* EXCEPT (_slot)",
        "bigint(unix_date(extraction_date)) AS _day",
        f"shiftright(_slot, {_ROW_INDEX_BITS}) AS _partition",
        f"_slot & {2**_ROW_INDEX_BITS - 1} AS _place",
    )
    stats = indexed.select(
        expr("coalesce(min(_day), 0) AS first_day"),
        expr("coalesce(max(_day) - min(_day) + 1, 0) AS days"),
        expr("coalesce(max(_partition) + 1, 0) AS partitions"),
        expr("coalesce(max(_place) + 1, 0) AS places"),
        any_null_columns(["extraction_date", *required_cols]).alias("nulls"),
    ).first()
    if stats.nulls:
        raise RequiredValueError(stats.nulls)
    base = max(above, 0)
    range_index = f"(_day - {stats.first_day}) * {stats.partitions} + _partition"
    keyed = indexed.selectExpr(
        f"{base} + ({range_index}) * {stats.places} + _place + 1 AS table_id",
        "* EXCEPT (_day, _partition, _place)",
    )
    return KeyedRows(keyed, base + stats.days * stats.partitions * stats.places)


def get_max_key(landing: DataFrame) -> int:
    """Return the maximum `table_id`, or 0 for an empty table."""
    return landing.agg(F.max("table_id")).first()[0] or 0
