"""Tokenize articles and join their words to a model table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode_outer

from feedlake.functions.text import normalize_words
from feedlake.operators.partitioning import cluster, spread
from feedlake.operators.skew import adaptive_lookup


def tokenize_articles(articles: DataFrame, text_col: str = "content") -> DataFrame:
    """Return `table_id` and the `normalize_words` output as `line`, clustered by article.

    Tokenization runs before the shuffle, so repeated passes over the result reuse that work and
    per-article operations need no further shuffle.
    """
    texts = spread(articles.select("table_id", text_col))
    return cluster(
        texts.select("table_id", normalize_words(text_col).alias("line")), "table_id"
    )


def join_words_to_model(
    articles: DataFrame, words: Column, model: DataFrame, value_col: str
) -> DataFrame:
    """Return one row per word whose lowercase form has a non-null `value_col` in the model.

    The model must be unique by `term`. Each article's first row is always kept, even with a null
    value, so grouping by `table_id` returns every article without another join. All words of an
    article are in one task, so that grouping shuffles one row per article and group, and no text.
    """
    exploded_df = articles.select(
        "table_id", posexplode_outer(words).alias("place", "word")
    )
    terms = exploded_df.selectExpr("table_id", "place", "lower(word) AS term")
    joined_df = adaptive_lookup(terms, model, ["term"], ["table_id"])
    return joined_df.filter(
        f"`{value_col}` IS NOT NULL OR coalesce(place, 0) = 0"
    ).drop("place")
