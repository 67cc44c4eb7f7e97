"""Greedy packing of ordered texts into groups, for sequences of any length.

Greedy packing is sequential, and one site can have more parts than a task should hold in memory.
However, a block of parts depends on earlier blocks only through the fill level of the open
group. Each block is therefore first reduced to a transition table that maps the incoming fill
level to the outgoing position. A parallel prefix scan over these small tables gives each block's
start position, and all blocks are then packed in parallel, matching the sequential result exactly.

A position is encoded as `group number * (limit + 2) + fill`. A fill of `limit + 1` marks the
group as closed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from feedlake.functions.binding import bind_value, evaluate_once
from feedlake.functions.packing import pack_spans, slice_by_span
from feedlake.operators.chunking import concat_texts_strict, concat_ordered_text_strict
from feedlake.operators.skew import adaptive_lookup
from feedlake.session import write_down

# Per key, a task holds at most BLOCK_PARTS parts and FAN_IN transition tables in memory.
BLOCK_PARTS = 1_024
FAN_IN = 256

# After this many parts, the possible fill levels have usually converged to a few distinct values.
_MAX_PARTS_PER_MERGE = 16


@dataclass(frozen=True)
class GroupPacker:
    """Packs each key's parts, in order, into groups of at most `limit` tokens.

    `last_block` is the highest block number among the keys that exceed the limit. When it is 0,
    as it is for nearly all articles, each key is packed within a single row.
    """

    keys: Sequence[str]
    limit: int

    def blocks(self, parts: DataFrame) -> DataFrame:
        """Aggregate parts (`part_no`, `text`, `n_tokens`) into one row per key and `block`."""
        block = expr(f"greatest(part_no, 0) DIV {BLOCK_PARTS}").alias("block")
        return parts.groupBy(*self.keys, block).agg(
            sort_array(collect_list(struct("part_no", "n_tokens", "text"))).alias(
                "parts"
            ),
            F.sum("n_tokens").alias("n_tokens"),
        )

    def stored_blocks(self, parts: DataFrame) -> tuple[DataFrame, int | None]:
        """Return the materialized `blocks` and `last_block` (None if no key exceeds the limit)."""
        observation = Observation()
        max_metrics = (F.max(name).alias(name) for name in ("block", "n_tokens"))
        blocks = write_down(self.blocks(parts).observe(observation, *max_metrics))
        if observation.get["block"]:
            return blocks, self.totals(blocks).agg(F.max("last_block")).first()[0]
        # Every key has a single block, so the observed maximum is already the largest key total.
        return blocks, 0 if (observation.get["n_tokens"] or 0) > self.limit else None

    def totals(self, blocks: DataFrame) -> DataFrame:
        """Return the `total` token count and `last_block` of each key that exceeds the limit."""
        return (
            blocks.groupBy(*self.keys)
            .agg(F.sum("n_tokens").alias("total"), F.max("block").alias("last_block"))
            .filter(f"total > {self.limit}")
        )

    def marked(self, blocks: DataFrame, last_block: int) -> DataFrame:
        """Add each key's `last_block` to its blocks, or null if the key is within the limit."""
        if not last_block:
            return blocks.withColumn(
                "last_block", expr(f"if(n_tokens > {self.limit}, 0, NULL)")
            )
        oversized_keys = write_down(self.totals(blocks).drop("total"))
        return adaptive_lookup(blocks, oversized_keys, self.keys, ["block"])

    def groups(self, marked_blocks: DataFrame, last_block: int) -> DataFrame:
        """Pack the keys that exceed the limit into groups with a 0-based `part_no` and a `text`.

        A group's `text` is null if any of its parts has a null text.
        """
        blocks = marked_blocks.filter("last_block IS NOT NULL")
        if not last_block:
            return blocks.select(*self.keys, inline(self._whole_groups))
        table = when(
            expr("block < last_block"), bind_value(col("parts.n_tokens"), self._table)
        )
        tables = blocks.filter("last_block > 0").select(
            *self.keys, "block", table.alias("table")
        )
        start_positions = write_down(self._starts(tables, last_block))
        segments = self._segments(coalesce("start", self._origin()))
        return (
            blocks.join(start_positions, [*self.keys, "block"], "left")
            .select(*self.keys, "block", inline(segments))
            .groupBy(*self.keys, "part_no")
            .agg(concat_ordered_text_strict("block").alias("text"))
        )

    @cached_property
    def _whole_groups(self) -> Column:
        """The groups of a single-block key, cached because every round uses the same expression."""
        return self._segments(self._origin())

    @property
    def _stride(self) -> int:
        return self.limit + 2

    def _origin(self) -> Column:
        """Return the initial position: a closed sentinel group 0, so real groups start at 1."""
        return lit(self.limit + 1).cast("long")

    def _all_fills(self) -> Column:
        return sequence(lit(0).cast("long"), self._origin())

    def _segments(self, start: Column) -> Column:
        """Split a block into one text segment per group, from the group open at `start` onward."""
        parts = col("parts")

        def build_segment(span: Column, i: Column) -> Column:
            part_no = call_function("div", start, lit(self._stride)) + i - 1
            text = concat_texts_strict(slice_by_span(parts, span)["text"])
            return when(
                span["length"] > 0, struct(part_no.alias("part_no"), text.alias("text"))
            )

        spans = pack_spans(parts["n_tokens"], self.limit, filled=start % self._stride)
        return array_compact(transform(spans, build_segment))

    def _advance(self, sizes: Column, position: Column) -> Column:
        """Return the position after packing parts of the given sizes, starting at `position`."""

        def add_part(pos: Column, size: Column) -> Column:
            fill = pos % self._stride
            next_group_pos = (
                pos - fill + self._stride + least(size, lit(self.limit + 1))
            )
            return when(fill + size <= self.limit, pos + size).otherwise(next_group_pos)

        return aggregate(sizes, position, add_part)

    def _through(self, position: Column, table: Column) -> Column:
        """Apply the transition table of a range of parts to `position` to get the end position."""
        fill = position % self._stride
        return position - fill + table[fill.cast("int")]

    def _table(self, sizes: Column) -> Column:
        """Build a block's transition table, deduplicating fill levels after the first few parts."""
        head = F.slice(sizes, 1, _MAX_PARTS_PER_MERGE)
        tail = F.slice(sizes, _MAX_PARTS_PER_MERGE + 1, array_size(sizes))

        def apply_tail(positions: Column) -> Column:
            def build_tail_entry(fill: Column) -> Column:
                return struct(fill.cast("int"), self._advance(tail, fill))

            distinct_fills = array_distinct(
                transform(positions, lambda pos: pos % self._stride)
            )
            return bind_value(
                map_from_entries(transform(distinct_fills, build_tail_entry)),
                lambda tail_table: transform(
                    positions, lambda pos: self._through(pos, tail_table)
                ),
            )

        return bind_value(
            transform(self._all_fills(), lambda fill: self._advance(head, fill)),
            apply_tail,
        )

    def _starts(self, tables: DataFrame, last_block: int) -> DataFrame:
        """Compute each block's `start` position with a recursive prefix scan.

        Each run of up to `FAN_IN` blocks becomes a single block at the next level.
        """
        members = col("members")

        def apply_tables(blocks: Column, position: Column) -> Column:
            return aggregate(
                blocks, position, lambda acc, x: self._through(acc, x["table"])
            )

        runs = (
            tables.groupBy(*self.keys, expr(f"block DIV {FAN_IN}").alias("run"))
            .agg(sort_array(collect_list(struct("block", "table"))).alias("members"))
            .select(
                *self.keys,
                col("run").alias("block"),
                evaluate_once(members).alias("members"),
            )
        )
        start = self._origin()
        if last_run := last_block // FAN_IN:
            table = transform(
                self._all_fills(), lambda fill: apply_tables(members, fill)
            )
            run_tables = runs.select(*self.keys, "block", table.alias("table"))
            runs = runs.join(self._starts(run_tables, last_run), [*self.keys, "block"])
            start = col("start")

        def compute_start(member: Column, i: Column) -> Column:
            block_start = apply_tables(F.slice(members, 1, i), start)
            return struct(member["block"].alias("block"), block_start.alias("start"))

        return runs.select(*self.keys, inline(transform(members, compute_start)))
