"""Resolve a chat model's raw replies into one result per request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, struct, when

from feedlake.functions.binding import evaluate_once
from feedlake.functions.replies import classify_response_error, extract_summary
from feedlake.operators.chunking import concat_ordered_text

REQUEST_KEY = ("table_id", "stage", "chunk_no")


def resolve_completions(
    replies: DataFrame, request_key: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Return the `summary` of each request's first valid reply, or else the `error` of its last.

    `replies` may come from a log or directly from `ChatModel.ask`; it only needs the request
    key, `reply_id`, `received_at`, `status` and `body`. Duplicate deliveries count once in
    `n_attempts`. Malformed replies never raise an error.
    """
    status = col("status")
    attempts = replies.select(
        *request_key,
        "received_at",
        "reply_id",
        "status",
        evaluate_once(extract_summary(status, "body")).alias("summary"),
    ).distinct()
    attempt = struct("received_at", "reply_id", "status", "summary")
    selected_reply = coalesce(
        F.min(when(isnotnull("summary"), attempt)), F.max(attempt)
    )
    return (
        attempts.groupBy(*request_key)
        .agg(selected_reply.alias("reply"), count("*").alias("n_attempts"))
        .select(
            *request_key,
            "reply.reply_id",
            "reply.summary",
            classify_response_error(col("reply.status"), col("reply.summary")).alias(
                "error"
            ),
            "n_attempts",
        )
    )


def get_map_completions(replies: DataFrame) -> DataFrame:
    """Apply `resolve_completions` to the map-stage (single-chunk) requests."""
    return resolve_completions(replies.filter(col("stage") == "map"))


def all_chunks_summarized() -> Column:
    """Aggregate: return whether all of an article's chunks, from 0 to the last, have a summary."""
    has_summary = "stage = 'map' AND summary IS NOT NULL"
    return expr(f"""
        min(chunk_no) FILTER (WHERE {has_summary}) <=> 0
        AND count_if({has_summary}) - 1 <=> max(chunk_no) FILTER (WHERE stage = 'map')
        """)


def build_partial_documents(replies: DataFrame) -> DataFrame:
    """Return `n_parts`, `complete` and the concatenated `text` per article with chunk summaries."""
    return (
        get_map_completions(replies)
        .groupBy("table_id")
        .agg(
            count("summary").cast("int").alias("n_parts"),
            all_chunks_summarized().alias("complete"),
            concat_ordered_text("chunk_no", "summary").alias("text"),
        )
        .filter("n_parts > 0")
    )


def get_partial_summaries(replies: DataFrame) -> DataFrame:
    """Return the chunk summaries as input to the collapse step: `table_id`, `part_no`, `text`."""
    summarized = get_map_completions(replies).dropna(subset=["summary"])
    return summarized.selectExpr("table_id", "chunk_no AS part_no", "summary AS text")
