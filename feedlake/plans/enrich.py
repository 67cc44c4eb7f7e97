"""Enrichment job: annotate the latest batch with noun phrases, keywords and an emotion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators.annotations import ANNOTATION_COLUMNS, Annotator, TableAnnotator
from feedlake.operators.keywords import TermEncoder
from feedlake.plans.clean import clean_latest_batch
from feedlake.settings import BOILERPLATE_PREFIXES
from feedlake.sources.inputs import read_input
from feedlake.sources.table import Table


def annotation_table(spark: SparkSession, path: str, revisable: bool = True) -> Table:
    """Return the annotations table. If `revisable`, reads return the latest row per article."""
    schema = (
        "table_id bigint, extraction_date date, content_nouns array<string>,"
        " content_keywords array<struct<keyword: string, score: double>>,"
        " content_emotions struct<label: string, score: double>"
    )
    return Table(spark, path, schema, key=["table_id"] if revisable else ())


def read_encoder(spark: SparkSession, model_dir: str) -> TermEncoder:
    """Build an encoder from the `term_vectors` and `stop_words` tables in `model_dir`."""
    return TermEncoder(
        read_input(spark, model_dir, "term_vectors"),
        read_input(spark, model_dir, "stop_words"),
    )


def read_annotator(spark: SparkSession, model_dir: str) -> TableAnnotator:
    """Build an annotator from the model tables in `model_dir`, seeded with `focus_terms`."""
    return TableAnnotator(
        lexicon=read_input(spark, model_dir, "tag_lexicon"),
        encoder=read_encoder(spark, model_dir),
        seed_terms=read_input(spark, model_dir, "focus_terms"),
        emotion_weights=read_input(spark, model_dir, "emotion_weights"),
    )


def enrich_latest_batch(
    spark: SparkSession,
    landing: str | DataFrame,
    annotate: Annotator,
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES,
) -> DataFrame:
    """Annotate every populated article in the latest batch."""
    articles = clean_latest_batch(spark, landing, prefixes)
    return annotate(articles).select(
        "table_id", "url", "cleaned_title", *ANNOTATION_COLUMNS
    )
