"""Queries that tokenize, chunk and summarize articles, build model requests and parse replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlake.functions.byte_pairs import BYTE_PAIRS
from feedlake.functions.tokenizers import WORD_TOKENIZER
from feedlake.operators import completions, prompts
from feedlake.operators import summaries as operators
from feedlake.operators.chunking import explode_chunks
from feedlake.operators.cleaning import populated
from feedlake.operators.extractive import ExtractiveSummarizer
from feedlake.operators.partitioning import spread
from feedlake.plans.briefing import briefing_table, publish_briefing
from feedlake.plans.daily import DailyRun
from feedlake.plans.enrich import read_annotator
from feedlake.plans.summarize import (
    ARTICLES_PER_INCREMENT,
    backfill_summaries,
    summarize_latest_batch,
    summary_table,
)
from feedlake.queries.feeds import read_stored_pages
from feedlake.reports import summaries as reports
from feedlake.session import new_scratch_path
from feedlake.settings import DEFAULT_SUMMARY_LIMITS
from feedlake.sources.inputs import get_input_path, read_input
from feedlake.sources.table import Table

ARTICLE_TEMPLATE = (
    'Article "{title}" by {author}:\n'
    "{content}\n"
    'Summarize "{title}" in 250-300 words as {{"summary": "..."}}. Answer:'
)


def _read_texts(spark: SparkSession, data: str, *extra_columns: str) -> DataFrame:
    landing = read_input(spark, data, "landing")
    return spread(landing.select("table_id", *extra_columns, "content"), "table_id")


def _read_replies(spark: SparkSession, data: str) -> DataFrame:
    return read_input(spark, data, "model_replies")


def _create_extractive_pipeline(
    spark: SparkSession, data: str
) -> operators.SummaryPipeline:
    stop_words = read_input(spark, data, "stop_words")
    return operators.SummaryPipeline(ExtractiveSummarizer.from_table(stop_words))


def token_count(spark: SparkSession, data: str) -> DataFrame:
    """Return each article's byte-pair token and word counts, and whether it fits one model call."""
    counts = _read_texts(spark, data).select(
        "table_id",
        BYTE_PAIRS.count("content").alias("n_tokens"),
        WORD_TOKENIZER.count("content").alias("n_words"),
    )
    return counts.withColumn("route", operators.summary_route(col("n_tokens")))


def summary_route(spark: SparkSession, data: str) -> DataFrame:
    """Return each article's word count and extractive summarization route (stuff or map-reduce)."""
    counts = _read_texts(spark, data).select(
        "table_id", WORD_TOKENIZER.count("content").alias("n_tokens")
    )
    return counts.withColumn("route", operators.summary_route(col("n_tokens")))


def chunk_by_separator(spark: SparkSession, data: str) -> DataFrame:
    """Pack each article's paragraphs into chunks of up to 1,000 words."""
    chunks = WORD_TOKENIZER.paragraph_chunks("content", DEFAULT_SUMMARY_LIMITS.chunk)
    return explode_chunks(_read_texts(spark, data), chunks).drop("n_chunks")


def chunk_recursive(spark: SparkSession, data: str) -> DataFrame:
    """Split each article into chunks of at most 1,000 words, splitting paragraphs if needed."""
    chunks = WORD_TOKENIZER.chunks(
        "content", DEFAULT_SUMMARY_LIMITS.chunk, DEFAULT_SUMMARY_LIMITS.overlap
    )
    return explode_chunks(_read_texts(spark, data), chunks).drop("n_chunks")


def chunk_model_tokens(spark: SparkSession, data: str) -> DataFrame:
    """Split each article into chunks of up to roughly 1,000 byte-pair tokens."""
    chunks = BYTE_PAIRS.chunks(
        "content", DEFAULT_SUMMARY_LIMITS.chunk, DEFAULT_SUMMARY_LIMITS.overlap
    )
    return explode_chunks(_read_texts(spark, data), chunks).drop("n_chunks")


def prompt_render(spark: SparkSession, data: str) -> DataFrame:
    """Persist and return all article, map and reduce requests that are ready to send."""
    requests = prompts.build_initial_requests(
        populated(_read_texts(spark, data)), BYTE_PAIRS
    ).unionByName(prompts.build_reduce_requests(chunk_concat(spark, data)))
    table = Table(spark, new_scratch_path(spark, "requests"), requests.schema)
    table.append(requests)
    return table.read()


def structured_completion(spark: SparkSession, data: str) -> DataFrame:
    """Return one validated summary or error per logged request."""
    return completions.resolve_completions(_read_replies(spark, data))


def chunk_concat(spark: SparkSession, data: str) -> DataFrame:
    """Concatenate each article's logged partial summaries and flag whether any are missing."""
    return completions.build_partial_documents(_read_replies(spark, data))


def summary_stuff(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each article in a single pass, without chunking."""
    summaries = _create_extractive_pipeline(spark, data).stuffed(
        _read_texts(spark, data)
    )
    return summaries.select("table_id", "status", "summary")


def summary_collapse(spark: SparkSession, data: str) -> DataFrame:
    """Collapse each article's logged partial summaries until they total at most 3,000 words."""
    partial_summaries = completions.get_partial_summaries(_read_replies(spark, data))
    return _create_extractive_pipeline(spark, data).collapsed(
        partial_summaries, ["table_id"]
    )


def summary_map_reduce(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each article of at least 250 words using map-reduce over its chunks."""
    summaries = _create_extractive_pipeline(spark, data).map_reduced(
        _read_texts(spark, data)
    )
    return summaries.selectExpr(
        "table_id", "n_mapped AS n_chunks", "n_rounds", "summary"
    )


def summarize_latest(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each non-empty article in the latest batch, routing by article length."""
    return summarize_latest_batch(
        spark, get_input_path(data, "landing"), _create_extractive_pipeline(spark, data)
    )


def summary_backfill(spark: SparkSession, data: str) -> DataFrame:
    """Backfill summaries for the full history in two or more batches and return the stored rows."""
    target = summary_table(spark, new_scratch_path(spark, "summaries"))
    landing = read_input(spark, data, "landing")
    batch_size = min(ARTICLES_PER_INCREMENT, landing.count() // 2 + 1)
    backfill_summaries(
        landing, _create_extractive_pipeline(spark, data), target, batch_size
    )
    return target.read()


def daily_run(spark: SparkSession, data: str) -> DataFrame:
    """Ingest into a copy of the landing table, then annotate and summarize the latest batch."""
    daily_job = DailyRun(
        spark,
        new_scratch_path(spark, "daily"),
        read_annotator(spark, data),
        _create_extractive_pipeline(spark, data),
    )
    daily_job.landing.load_history(read_input(spark, data, "landing"))
    return daily_job.run(
        read_input(spark, data, "feeds"),
        read_input(spark, data, "feed_documents"),
        read_stored_pages(spark, data),
    )


def site_daily_digest(spark: SparkSession, data: str) -> DataFrame:
    """Summarize articles into one digest per site and batch."""
    return reports.site_digests(
        read_input(spark, data, "landing"), _create_extractive_pipeline(spark, data)
    )


def summary_token_budget(spark: SparkSession, data: str) -> DataFrame:
    """Count the model calls and prompt tokens each batch needs, and how many go to duplicates."""
    articles = populated(_read_texts(spark, data, "extraction_date"))
    return reports.token_budget(
        prompts.build_initial_requests(articles, BYTE_PAIRS), BYTE_PAIRS
    )


def summary_progress(spark: SparkSession, data: str) -> DataFrame:
    """Return each non-empty article's status from the reply log, such as done, unsent or retry."""
    return reports.progress(
        populated(_read_texts(spark, data)), _read_replies(spark, data)
    )


def template_fill(spark: SparkSession, data: str) -> DataFrame:
    """Render the prompt template with each article's title, author and content."""
    rendered_df = prompts.fill_template(
        read_input(spark, data, "landing"), ARTICLE_TEMPLATE
    )
    return rendered_df.select("table_id", "prompt")


def summary_audit(spark: SparkSession, data: str) -> DataFrame:
    """Check logged summaries against length limits and measure their grounding in the articles."""
    return reports.summary_audit(
        read_input(spark, data, "landing"), _read_replies(spark, data)
    )


def model_usage(spark: SparkSession, data: str) -> DataFrame:
    """Return the chat model's reported daily token usage for used, redundant and failed replies."""
    return reports.model_usage(_read_replies(spark, data))


def daily_briefing(spark: SparkSession, data: str) -> DataFrame:
    """Return each day's ten most widely covered stories with a headline, emotion and summary."""
    target = briefing_table(spark, new_scratch_path(spark, "briefing"))
    landing = read_input(spark, data, "landing")
    annotator = read_annotator(spark, data)
    publish_briefing(
        landing, annotator, _create_extractive_pipeline(spark, data), target
    )
    return target.read()
