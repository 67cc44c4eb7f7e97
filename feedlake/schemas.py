"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

FEEDS_SCHEMA = StructType().add("feed_url", StringType(), nullable=False)

FEED_DOCUMENTS_SCHEMA = (
    StructType()
    .add("fetch_id", LongType(), nullable=False)
    .add("feed_url", StringType(), nullable=False)
    .add("fetched_at", TimestampType(), nullable=False)
    .add("xml", StringType())
)

FEED_ENTRIES_SCHEMA = (
    StructType()
    .add("entry_id", LongType(), nullable=False)
    .add("feed_url", StringType(), nullable=False)
    .add("fetched_at", TimestampType(), nullable=False)
    .add("entry_no", IntegerType(), nullable=False)
    .add("published", StringType())
    .add("author", StringType())
    .add("link", StringType())
    .add("title", StringType())
    .add("content", ArrayType(StringType()))
)

WEB_PAGES_SCHEMA = (
    StructType()
    .add("response_id", LongType(), nullable=False)
    .add("url", StringType(), nullable=False)
    .add("fetched_at", TimestampType(), nullable=False)
    .add("status", IntegerType())
    .add("redirect_to", StringType())
    .add("html", StringType())
)

LANDING_SCHEMA = (
    StructType()
    .add("table_id", LongType(), nullable=False)
    .add("extraction_date", DateType(), nullable=False)
    .add("published_date", TimestampType(), nullable=False)
    .add("url", StringType(), nullable=False)
    .add("author", StringType(), nullable=False)
    .add("title", StringType(), nullable=False)
    .add("content", StringType())
)

MODEL_REPLIES_SCHEMA = (
    StructType()
    .add("reply_id", LongType(), nullable=False)
    .add("table_id", LongType(), nullable=False)
    .add("stage", StringType(), nullable=False)
    .add("chunk_no", IntegerType(), nullable=False)
    .add("received_at", TimestampType(), nullable=False)
    .add("status", IntegerType())
    .add("body", StringType())
)

EMOTION_VOTES_SCHEMA = (
    StructType()
    .add("table_id", LongType(), nullable=False)
    .add("rater_id", LongType(), nullable=False)
    .add("label", StringType())
)

TAG_LEXICON_SCHEMA = (
    StructType()
    .add("term", StringType(), nullable=False)
    .add("tag", StringType(), nullable=False)
)

TERM_VECTORS_SCHEMA = (
    StructType()
    .add("term", StringType(), nullable=False)
    .add("vector", ArrayType(DoubleType()), nullable=False)
)

EMOTION_WEIGHTS_SCHEMA = (
    StructType()
    .add("term", StringType(), nullable=False)
    .add("label", StringType(), nullable=False)
    .add("weight", DoubleType(), nullable=False)
)

TERMS_SCHEMA = StructType().add("term", StringType(), nullable=False)

INPUT_SCHEMAS = {
    "feeds": FEEDS_SCHEMA,
    "feed_documents": FEED_DOCUMENTS_SCHEMA,
    "feed_entries": FEED_ENTRIES_SCHEMA,
    "web_pages": WEB_PAGES_SCHEMA,
    "landing": LANDING_SCHEMA,
    "model_replies": MODEL_REPLIES_SCHEMA,
    "emotion_votes": EMOTION_VOTES_SCHEMA,
    "tag_lexicon": TAG_LEXICON_SCHEMA,
    "term_vectors": TERM_VECTORS_SCHEMA,
    "emotion_weights": EMOTION_WEIGHTS_SCHEMA,
    "stop_words": TERMS_SCHEMA,
    "focus_terms": TERMS_SCHEMA,
}

# The landing columns supplied by a job, and their non-nullable subset.
ARTICLE_COLUMNS = tuple(name for name in LANDING_SCHEMA.names if name != "table_id")
REQUIRED_COLUMNS = tuple(
    name for name in ARTICLE_COLUMNS if not LANDING_SCHEMA[name].nullable
)
