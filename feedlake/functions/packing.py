"""Greedy packing of consecutive items under a size limit.

Dividing a running total by the limit would be cheaper, but groups could overflow: each group's
boundary depends on the previous one, so the items must be folded sequentially.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    concat,
    least,
    lit,
    sequence,
    struct,
    when,
)

from feedlake.functions.arrays import slice_array
from feedlake.functions.binding import bind_value

SPANS_SCHEMA = "array<struct<start: int, length: int, total: bigint>>"

# Spark copies a fold's accumulator at every step. Folding in batches of this size keeps earlier
# spans out of the inner accumulator, avoiding quadratic time on long texts.
PIECES_PER_FOLD = 1_024


def _make_span(start: Column, length: Column, total: Column) -> Column:
    return struct(start.alias("start"), length.alias("length"), total.alias("total"))


def _make_state(closed: Column, current: Column) -> Column:
    return struct(closed.alias("closed"), current.alias("current"))


def slice_by_span(items: Column, span: Column) -> Column:
    """Return the elements covered by a `pack_spans` span. `items` is a column or a bound value."""
    return slice_array(items, span["start"], span["length"])


def _overlap_span(sizes: Column, span: Column, capacity: Column) -> Column:
    """Return the longest suffix of `span` whose total size fits `capacity`."""

    def shrink(suffix: Column, size: Column) -> Column:
        shorter = _make_span(
            suffix["start"] + 1, suffix["length"] - 1, suffix["total"] - size
        )
        return when(suffix["total"] > capacity, shorter).otherwise(suffix)

    return aggregate(slice_by_span(sizes, span), span, shrink)


def pack_spans(
    sizes: Column, limit: int, overlap: int = 0, filled: Column | None = None
) -> Column:
    """Pack items of the given sizes into spans of `start` (0-based), `length` and `total`.

    Items are added to a span while its total stays within `limit`, so an oversized item gets its
    own span. With `overlap`, each subsequent span starts with as many of the previous span's
    trailing items as fit within `overlap` while leaving room for the new item.

    With `filled`, packing resumes an existing group of that size: the first span covers the
    items that still fit in that group, and may be empty.
    """
    initial_total = lit(0) if filled is None else filled
    initial_span = _make_span(lit(0), lit(0), initial_total.cast("long"))
    spans = bind_value(
        sizes,
        lambda bound_sizes: _fold_into_spans(bound_sizes, initial_span, limit, overlap),
    )
    return F.filter(spans, lambda span: span["length"] > 0) if filled is None else spans


def _fold_into_spans(
    sizes: Column, initial_span: Column, limit: int, overlap: int
) -> Column:
    empty_spans = array().cast(SPANS_SCHEMA)

    def add_item(state: Column, size: Column) -> Column:
        closed = state["closed"]
        current = state["current"]

        def extend_span(span: Column) -> Column:
            return _make_span(span["start"], span["length"] + 1, span["total"] + size)

        if overlap:
            next_span = bind_value(
                _overlap_span(sizes, current, least(lit(overlap), limit - size)),
                extend_span,
            )
        else:
            next_span = _make_span(
                current["start"] + current["length"], lit(1), size.cast("long")
            )
        state_if_fits = when(
            current["total"] + size <= limit, _make_state(closed, extend_span(current))
        )
        return state_if_fits.otherwise(
            _make_state(array_append(closed, current), next_span)
        )

    def add_batch(state: Column, start: Column) -> Column:
        batch_size = least(array_size(sizes) - start, lit(PIECES_PER_FOLD))
        batch_state = aggregate(
            slice_array(sizes, start, batch_size),
            _make_state(empty_spans, state["current"]),
            add_item,
        )
        return bind_value(
            batch_state,
            lambda s: _make_state(concat(state["closed"], s["closed"]), s["current"]),
        )

    batch_starts = sequence(lit(0), array_size(sizes), lit(PIECES_PER_FOLD))
    final_state = aggregate(
        batch_starts, _make_state(empty_spans, initial_span), add_batch
    )
    return bind_value(
        final_state, lambda state: array_append(state["closed"], state["current"])
    )
