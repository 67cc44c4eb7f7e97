"""Explode texts into chunk rows and concatenate chunks back into texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    collect_list,
    forall,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from feedlake.functions.binding import bind_value, evaluate_once
from feedlake.functions.text import BLANK_LINE


def explode_chunks(
    articles: DataFrame, chunks: Column, keep_cols: Sequence[str] = ("table_id",)
) -> DataFrame:
    """Explode a tokenizer's `chunks` into rows of `chunk_no`, `text`, `n_tokens` and `n_chunks`."""
    chunked = articles.select(*keep_cols, evaluate_once(chunks).alias("_chunks"))
    counted = chunked.withColumn("n_chunks", array_size("_chunks"))
    exploded = counted.select(
        *keep_cols, "n_chunks", posexplode("_chunks").alias("chunk_no", "chunk")
    )
    return exploded.select(*keep_cols, "chunk_no", "chunk.*", "n_chunks")


def _collect_ordered(order_col: str, text_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, text_col)))[text_col]


def concat_ordered_text(order_col: str, text_col: str = "text") -> Column:
    """Aggregate: concatenate non-null texts in `order_col` order, separated by blank lines."""
    return array_join(_collect_ordered(order_col, text_col), BLANK_LINE)


def concat_texts_strict(texts: Column) -> Column:
    """Concatenate texts with blank lines. Return null if any is null, so gaps are detectable."""
    return bind_value(
        texts, lambda t: when(forall(t, isnotnull), array_join(t, BLANK_LINE))
    )


def concat_ordered_text_strict(order_col: str) -> Column:
    """Aggregate: apply `concat_texts_strict` to a group's `text` values in `order_col` order."""
    return concat_texts_strict(_collect_ordered(order_col, "text"))
