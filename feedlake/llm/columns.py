"""Helpers for avoiding name collisions between input columns and an operator's working columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, from_json, get, lit, when

_STASH_PREFIX = "aside_"


def aside(name: str) -> str:
    """Return the temporary name of a stashed column."""
    return _STASH_PREFIX + name.encode().hex()


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Return the column name as spelled in the schema, matching case-insensitively like Spark."""
    return next(
        (column for column in df.columns if column.lower() == name.lower()), name
    )


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Append `working_cols` and give the input columns collision-free temporary names."""
    return df.select("*", *working_cols.values()).toDF(
        *map(aside, df.columns), *working_cols
    )


def restore_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Select the stashed columns by their original names, then `output_cols`, which take precedence."""
    stashed_names = (name for name in df.columns if name.startswith(_STASH_PREFIX))
    name_map = {
        name: bytes.fromhex(name.removeprefix(_STASH_PREFIX)).decode()
        for name in stashed_names
    }
    restored_cols = (
        col(name).alias(original)
        for name, original in name_map.items()
        if original.lower() not in output_cols
    )
    return df.select(*restored_cols, *output_cols)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant `array<bigint>`, passing all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def search_sorted(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ascending `sorted_values` that are <= `value`, using binary search."""
    bounds = long_array(sorted_values)
    steps = [2**power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(long_array(steps).cast("array<int>"), lit(0), advance)
