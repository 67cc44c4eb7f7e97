"""Derive emotion labels from a table of term weights or from raters' votes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    inline_outer,
    isnotnull,
    lit,
    negative,
    struct,
    when,
)

from feedlake.functions.text import first_words
from feedlake.functions.vectors import is_finite
from feedlake.operators.terms import join_words_to_model
from feedlake.settings import CLASSIFIER_MAX_TOKENS

NEUTRAL = "neutral"


def sum_label_weights(
    articles: DataFrame, words: Column, weights: DataFrame
) -> DataFrame:
    """Sum the weights per article and `label` as `total`. Unmatched rows get a null label."""
    weights_by_term = (
        weights.filter(is_finite(col("weight")))
        .groupBy("term")
        .agg(collect_list(struct("label", "weight")).alias("weights"))
    )
    return (
        join_words_to_model(articles, words, weights_by_term, "weights")
        .select("table_id", inline_outer("weights"))
        .groupBy("table_id", "label")
        .agg(F.sum("weight").alias("total"))
    )


def top_label(score_col: str) -> Column:
    """Aggregate: return the `label` with the highest `score_col`, breaking ties alphabetically."""
    sort_key = when(isnotnull("label"), struct(negative(score_col), "label"))
    return F.min(sort_key)["label"]


def emotion_labels(
    articles: DataFrame,
    weights: DataFrame,
    max_tokens: int = CLASSIFIER_MAX_TOKENS,
    text_col: str = "content",
) -> DataFrame:
    """Return the matched `label` with the highest total weight and its logistic `score` per article.

    Articles with no matching terms are labelled 'neutral' with a score of 0.5.
    """
    return label_emotions_from_words(
        articles, first_words(text_col, max_tokens), weights
    )


def label_emotions_from_words(
    articles: DataFrame, words: Column, weights: DataFrame
) -> DataFrame:
    """Compute `emotion_labels` from an array column of already tokenized `words`."""
    return (
        sum_label_weights(articles, words, weights)
        .groupBy("table_id")
        .agg(
            coalesce(top_label("total"), lit(NEUTRAL)).alias("label"),
            expr("1 / (1 + exp(-coalesce(max(total), 0)))").alias("score"),
        )
    )


def get_majority_labels(votes: DataFrame) -> DataFrame:
    """Return the `human_label` chosen by the most distinct raters for each `table_id` with votes."""
    return (
        votes.dropna(subset=["label"])
        .groupBy("table_id", "label")
        .agg(count_distinct("rater_id").alias("n_raters"))
        .groupBy("table_id")
        .agg(top_label("n_raters").alias("human_label"))
    )
