"""Annotate articles with noun phrases, keywords and an emotion label."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from feedlake.functions.text import split_terms
from feedlake.operators.emotions import label_emotions_from_words
from feedlake.operators.keywords import (
    TermEncoder,
    collect_keyword_lists,
    extract_keywords_from_lines,
)
from feedlake.operators.phrases import phrases_of_lines
from feedlake.operators.terms import tokenize_articles
from feedlake.settings import CLASSIFIER_MAX_TOKENS

Annotator = Callable[[DataFrame], DataFrame]
"""Adds the `ANNOTATION_COLUMNS` to articles with a unique `table_id`, preserving every row."""

ANNOTATION_COLUMNS = ("content_nouns", "content_keywords", "content_emotions")


@dataclass(frozen=True)
class TableAnnotator:
    """An `Annotator` that joins model tables to texts that are tokenized and shuffled only once.

    Set `find_phrases`, e.g. to `ContextTagger.tag_lines`, to override lexicon-based extraction.
    """

    lexicon: DataFrame
    encoder: TermEncoder
    seed_terms: DataFrame
    emotion_weights: DataFrame
    text: str = "content"
    find_phrases: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def seed(self) -> list[float]:
        """The seed terms' vector, computed once and reused across incremental batches."""
        return self.encoder.seed_vector(self.seed_terms)

    def __call__(self, articles: DataFrame) -> DataFrame:
        lines = tokenize_articles(articles, self.text)
        leading_tokens = F.slice(split_terms("line"), 1, CLASSIFIER_MAX_TOKENS)
        find_phrases = self.find_phrases or partial(
            phrases_of_lines, lexicon=self.lexicon
        )
        return join_annotations(
            articles,
            find_phrases(lines),
            extract_keywords_from_lines(lines, self.encoder, self.seed),
            label_emotions_from_words(lines, leading_tokens, self.emotion_weights),
        )


def join_annotations(
    articles: DataFrame, phrases: DataFrame, keywords: DataFrame, emotions: DataFrame
) -> DataFrame:
    """Left join phrases, keywords and emotions to articles. Missing keywords become `[]`."""
    annotated = articles
    for annotation_df in (
        phrases.selectExpr("table_id", "phrases AS content_nouns"),
        collect_keyword_lists(keywords).selectExpr(
            "table_id", "keywords AS content_keywords"
        ),
        emotions.selectExpr("table_id", "struct(label, score) AS content_emotions"),
    ):
        # Each input is aggregated by table_id, so it is already partitioned on the join key.
        annotated = annotated.join(annotation_df.hint("merge"), "table_id", "left")
    return annotated.withColumn(
        "content_keywords", coalesce("content_keywords", array())
    )
