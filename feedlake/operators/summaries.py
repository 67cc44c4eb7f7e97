"""Summarization of texts of any length, in a single call or by map-reduce over chunks."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    split,
    struct,
    when,
)

from feedlake.functions.binding import evaluate_once
from feedlake.functions.text import BLANK_LINE, has_min_words
from feedlake.functions.tokenizers import WORD_TOKENIZER, Tokenizer
from feedlake.operators.chunking import (
    explode_chunks,
    concat_texts_strict,
    concat_ordered_text_strict,
)
from feedlake.operators.grouping import GroupPacker
from feedlake.operators.skew import OrderedGroups, adaptive_lookup
from feedlake.session import write_down
from feedlake.settings import DEFAULT_SUMMARY_LIMITS, SummaryLimits

_MEETS_MIN_LENGTH = "_long_enough"


class Summarizer(Protocol):
    """Summarizes each row's `text` according to its `stage`: 'article', 'map' or 'reduce'."""

    def __call__(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace `stage` and `text` with `summary`. Input rows must be unique by `keys`.

        The summary is null if the text is null or summarization failed.
        """


def summary_route(
    n_tokens: Column, limits: SummaryLimits = DEFAULT_SUMMARY_LIMITS
) -> Column:
    """Return 'stuff' if the text fits in one model call, otherwise 'map_reduce'."""
    return when(n_tokens + limits.reserve < limits.context, "stuff").otherwise(
        "map_reduce"
    )


def may_exceed_context(
    text: str, limits: SummaryLimits = DEFAULT_SUMMARY_LIMITS
) -> Column:
    """Check if a text may exceed one call, using byte length as an upper bound on token count."""
    return octet_length(text) >= limits.context - limits.reserve


@dataclass(frozen=True)
class SummaryPipeline:
    """Summarization strategies that share a summarizer and a tokenizer for measuring length.

    Articles must have a unique `table_id`. All columns except the text are passed through.
    """

    summarizer: Summarizer
    tokenizer: Tokenizer = WORD_TOKENIZER
    limits: SummaryLimits = DEFAULT_SUMMARY_LIMITS

    def routed(
        self, articles: DataFrame, text: str = "content", count_chunks: bool = False
    ) -> DataFrame:
        """Add `n_tokens`, `route`, `status` and `summary`, routing each article by token count.

        If `count_chunks` is set, also add `n_chunks` without chunking any article twice.
        """
        limits = self.limits
        flagged_df = self._checked(articles, text)

        def with_route(df: DataFrame) -> DataFrame:
            counted_df = df.withColumn(
                "n_tokens", evaluate_once(self.tokenizer.count(text))
            )
            return counted_df.withColumn(
                "route", summary_route(col("n_tokens"), limits)
            )

        needs_map_reduce = expr(f"route = 'map_reduce' AND {_MEETS_MIN_LENGTH}")
        short_df = with_route(flagged_df).filter(~needs_map_reduce)
        if count_chunks:
            n_chunks = self.tokenizer.count_chunks(text, limits.chunk, limits.overlap)
            short_df = short_df.withColumn("n_chunks", evaluate_once(n_chunks))
        requests = _article_requests(short_df, text)
        # The byte-length prefilter rules out most articles, so they are not tokenized twice.
        long_df = with_route(
            flagged_df.filter(may_exceed_context(text, limits))
        ).filter(needs_map_reduce)
        reduce_requests = self._merge_requests(long_df, text)
        if count_chunks:
            reduce_requests = reduce_requests.withColumnRenamed("n_mapped", "n_chunks")
        aligned_requests = reduce_requests.select(*requests.columns)
        return _with_status(
            self.summarizer(requests.unionByName(aligned_requests), ["table_id"])
        )

    def stuffed(self, articles: DataFrame, text: str = "content") -> DataFrame:
        """Add `status` and `summary`, summarizing each article in a single call."""
        requests = _article_requests(self._checked(articles, text), text)
        return _with_status(self.summarizer(requests, ["table_id"]))

    def map_reduced(self, articles: DataFrame, text: str = "content") -> DataFrame:
        """Map-reduce long-enough articles, adding `n_mapped` chunks, `n_rounds` and `summary`."""
        eligible_df = (
            self._checked(articles, text)
            .filter(_MEETS_MIN_LENGTH)
            .drop(_MEETS_MIN_LENGTH)
        )
        return self.summarizer(self._merge_requests(eligible_df, text), ["table_id"])

    def merged(self, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Reduce each key's parts to one `summary`, with the `n_rounds` that `collapsed` took."""
        return self.summarizer(self._final_requests(parts, keys), keys)

    def joined(
        self, texts: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Return one `summary` per key, treating its `text`s in `order` as an article's paragraphs.

        The texts are concatenated only if they fit in one call. Otherwise their paragraphs are
        packed into chunks across tasks, so a key may have any number of them.
        """
        paragraph_array = array_remove(split(coalesce("text", lit("")), BLANK_LINE), "")
        paragraphs = texts.select(
            *keys, *order, posexplode_outer(paragraph_array).alias("_place", "text")
        )
        parts = self._measured(
            _number_chunks(paragraphs.fillna("", "text"), keys, order, "_place")
        )
        # Paragraphs are materialized only as blocks, which provide the totals and feed both routes.
        packer = GroupPacker(keys, self.limits.chunk)
        blocks, last_block = packer.stored_blocks(parts)
        route = summary_route(F.sum("n_tokens"), self.limits).alias("route")
        routes = write_down(blocks.groupBy(*keys).agg(route))
        routed_blocks = adaptive_lookup(blocks, routes, keys, ["block"])
        short_groups = (
            routed_blocks.filter("route = 'stuff'")
            .select(*keys, inline("parts"))
            .groupBy(*keys)
        )
        stuff_requests = short_groups.agg(
            concat_ordered_text_strict("part_no").alias("text")
        ).withColumn("stage", lit("article"))
        if routes.filter("route != 'stuff'").isEmpty():
            return self.summarizer(stuff_requests, keys)
        chunks = self._chunked(
            packer, routed_blocks.filter("route != 'stuff'"), last_block or 0
        )
        chunk_summaries = self._summarize_parts(chunks, keys, "map")
        reduce_requests = self._final_requests(chunk_summaries, keys).drop("n_rounds")
        return self.summarizer(stuff_requests.unionByName(reduce_requests), keys)

    def collapsed(self, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Collapse each key's parts until they fit in one call.

        Parts have a zero-based `part_no` and a `text`. In each round, the parts of every key over
        the limit are packed into groups, and each group is replaced by its summary. All keys are
        processed in the same rounds. Returns `n_rounds`, `n_parts`, `n_tokens` and `text` per key.
        The text is null if a part failed or a round did not shrink that key's parts.
        """
        packer = GroupPacker(keys, self.limits.collapse)
        finished_dfs, prev_totals = [], None
        for n_rounds in itertools.count():
            # Materialize the blocks: they are read several times, and model calls must not rerun.
            blocks, last_block = packer.stored_blocks(self._measured(parts))
            marked_blocks = packer.marked(blocks, last_block or 0).withColumn(
                "n_rounds", lit(n_rounds)
            )
            if last_block is None:
                finished_dfs.append(marked_blocks)
                break
            totals = packer.totals(blocks)
            is_done = isnull("last_block")
            if prev_totals is not None:
                stall_flags = totals.join(prev_totals, list(keys)).selectExpr(
                    *keys, "total >= was AS _stuck"
                )
                marked_blocks = adaptive_lookup(
                    marked_blocks, stall_flags, keys, ["block"]
                )
                is_done = is_done | col("_stuck")
            finished_dfs.append(marked_blocks.filter(is_done).drop("_stuck"))
            groups = packer.groups(marked_blocks.filter(~is_done), last_block)
            parts = self._summarize_parts(groups, keys, "reduce")
            prev_totals = totals.selectExpr(*keys, "total AS was")
        text_within_limit = when(
            isnull("last_block"), concat_texts_strict(col("parts.text"))
        )
        return (
            reduce(DataFrame.unionByName, finished_dfs)
            .withColumn("text", text_within_limit)
            .groupBy(*keys, "n_rounds")
            .agg(
                expr("int(sum(array_size(parts))) AS n_parts"),
                F.sum("n_tokens").alias("n_tokens"),
                concat_ordered_text_strict("block").alias("text"),
            )
        )

    def _measured(self, parts: DataFrame) -> DataFrame:
        return parts.withColumn("n_tokens", evaluate_once(self.tokenizer.count("text")))

    def _chunked(
        self, packer: GroupPacker, blocks: DataFrame, last_block: int
    ) -> DataFrame:
        """Chunk each key's paragraph blocks as if they were concatenated into a single text."""
        keys = packer.keys
        marked_blocks = packer.marked(blocks, last_block)
        single_group_df = (
            marked_blocks.filter("last_block IS NULL")
            .withColumn("text", concat_texts_strict(col("parts.text")))
            .groupBy(*keys)
            .agg(
                lit(0).alias("part_no"),
                concat_ordered_text_strict("block").alias("text"),
            )
        )
        packed_df = packer.groups(marked_blocks, last_block).unionByName(
            single_group_df
        )
        chunk_array = self.tokenizer.chunks(
            "text", self.limits.chunk, self.limits.overlap
        )
        # Materialize the chunks because numbering reads them twice.
        chunks = write_down(explode_chunks(packed_df, chunk_array, [*keys, "part_no"]))
        return _number_chunks(chunks, keys, ["part_no"], "chunk_no")

    def _checked(self, articles: DataFrame, text: str) -> DataFrame:
        return articles.withColumn(
            _MEETS_MIN_LENGTH, evaluate_once(has_min_words(text, self.limits.min_words))
        )

    def _summarize_parts(
        self, parts: DataFrame, keys: Sequence[str], stage: str
    ) -> DataFrame:
        summaries = self.summarizer(
            parts.withColumn("stage", lit(stage)), [*keys, "part_no"]
        )
        return summaries.withColumnRenamed("summary", "text")

    def _final_requests(self, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
        collapsed_df = self.collapsed(parts, keys)
        return collapsed_df.select(
            *keys, "n_rounds", lit("reduce").alias("stage"), "text"
        )

    def _merge_requests(self, articles: DataFrame, text: str) -> DataFrame:
        """Chunk, summarize and collapse the articles, returning each one's final reduce request."""
        passthrough_cols = [name for name in articles.columns if name != text]
        chunks = explode_chunks(
            articles.withColumn("_article", struct(*passthrough_cols)),
            self.tokenizer.chunks(text, self.limits.chunk, self.limits.overlap),
            ["table_id", "_article"],
        ).selectExpr(
            "table_id",
            "_article",
            "n_chunks AS n_mapped",
            "chunk_no AS part_no",
            "text",
        )
        chunk_summaries = self._summarize_parts(chunks, ["table_id"], "map")
        requests = self._final_requests(
            chunk_summaries, ["table_id", "_article", "n_mapped"]
        )
        return requests.select("_article.*", "n_mapped", "n_rounds", "stage", "text")


def _number_chunks(
    chunks: DataFrame, keys: Sequence[str], order: Sequence[str], place: str
) -> DataFrame:
    """Number each key's chunks from 0, by source text `order` and then by the `place` index.

    Only the per-text chunk counts are sorted, so the chunks themselves need not be shuffled.
    """
    counts = write_down(chunks.groupBy(*keys, *order).agg(count("*").alias("_count")))
    end_offsets = (
        OrderedGroups.of(counts, keys, order)
        .with_running_sum("_end", col("_count"))
        .rows
    )
    # Wrap the join key in a struct to make the comparison null-safe.
    join_key = struct(*keys, *order).alias("_source")
    start_offsets = write_down(
        end_offsets.select(join_key, expr("_end - _count AS _start"))
    )
    joined_df = chunks.select("*", join_key).join(start_offsets, "_source", "left")
    return joined_df.selectExpr(
        *keys, f"_start + coalesce({place}, 0) AS part_no", "text"
    )


def _article_requests(flagged_df: DataFrame, text: str) -> DataFrame:
    """Build one request per article. Too-short articles get a null text, hence a null summary."""
    passthrough_cols = [name for name in flagged_df.columns if name != text]
    request_text = when(col(_MEETS_MIN_LENGTH), col(text))
    return flagged_df.select(
        *passthrough_cols, lit("article").alias("stage"), request_text.alias("text")
    )


def _with_status(summaries: DataFrame) -> DataFrame:
    status = when(~col(_MEETS_MIN_LENGTH), "too_short").when(
        isnull("summary"), "failed"
    )
    return summaries.withColumn("status", status.otherwise("ok")).drop(
        _MEETS_MIN_LENGTH
    )
