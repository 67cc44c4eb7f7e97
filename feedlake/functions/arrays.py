"""Helpers for row-level array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    get,
    lit,
    sequence,
    transform,
)

from feedlake.functions.binding import bind_value


def slice_array(array: Column, start: Column, length: Column) -> Column:
    """Slice from a 0-based start, avoiding the full array copy `slice` makes inside a lambda."""
    return transform(
        array_repeat(start, length), lambda offset, i: get(array, offset + i)
    )


def map_runs(values: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(start, length)` to each run of equal non-null values (a group-by if sorted)."""

    def find_and_map_runs(array: Column) -> Column:
        def apply_to_runs(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, array_size(bounds))
            return transform(
                ends, lambda end, i: func(get(bounds, i), end - get(bounds, i))
            )

        indices = sequence(lit(0), array_size(array))
        boundaries = F.filter(
            indices, lambda i: ~get(array, i).eqNullSafe(get(array, i - 1))
        )
        return bind_value(boundaries, apply_to_runs)

    return bind_value(values, find_and_map_runs)
