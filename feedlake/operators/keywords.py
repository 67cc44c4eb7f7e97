"""Article embeddings and seeded keyword extraction, based on a table of term vectors."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    length,
    lower,
    row_number,
    sort_array,
    split,
    struct,
    when,
)

from feedlake.functions import vectors
from feedlake.functions.text import split_terms, words
from feedlake.operators.skew import adaptive_lookup
from feedlake.operators.terms import join_words_to_model, tokenize_articles
from feedlake.settings import KEYWORDS_PER_ARTICLE, VECTOR_SIZE

# Weight of the seed vector in the target vector that keyword candidates are scored against.
SEED_WEIGHT = 0.25


def filter_keyword_candidates(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Keep rows whose `term` has at least two characters and is not a stop word."""
    return terms.filter(length("term") >= 2).join(stop_words, "term", "left_anti")


@dataclass(frozen=True)
class TermEncoder:
    """Encodes a text as the mean vector of its terms.

    Attributes:
        term_vectors: `term` and `vector` columns. A valid vector has `size` finite values.
        stop_words: `term` column listing the terms to ignore in articles.
    """

    term_vectors: DataFrame
    stop_words: DataFrame
    size: int = VECTOR_SIZE

    @cached_property
    def usable(self) -> DataFrame:
        """The terms that have a valid vector."""
        return self.term_vectors.select("term", "vector").filter(
            vectors.is_valid_vector("vector", self.size)
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The terms used to encode articles, with their vectors."""
        return filter_keyword_candidates(self.usable, self.stop_words)

    def encode(self, articles: DataFrame, text_col: str = "content") -> DataFrame:
        """Return `n_terms` (including repeats) and the mean term `vector` per `table_id`.

        The vector is null for articles with no vocabulary terms.
        """
        return self.encode_words(articles, words(text_col))

    def encode_words(self, articles: DataFrame, tokens: Column) -> DataFrame:
        """Like `encode`, but take each article's words as an array column."""
        vector_sums = (
            join_words_to_model(articles, tokens, self.vocabulary, "vector")
            .groupBy("table_id")
            .agg(
                count("vector").alias("n_terms"),
                vectors.vector_sum("vector", self.size).alias("total"),
            )
        )
        mean_vector = when(
            col("n_terms") > 0, vectors.divide("total", "n_terms", self.size)
        )
        return vector_sums.select("table_id", "n_terms", mean_vector.alias("vector"))

    def seed_vector(self, seeds: DataFrame) -> list[float]:
        """Average the mean word vectors of the distinct seed terms; return zeros if none match."""
        seed_words = seeds.select(
            col("term").alias("seed"), explode(words("term")).alias("word")
        )
        # No need to deduplicate: a repeated seed repeats all its words, so their mean is unchanged.
        means = (
            seed_words.selectExpr("seed", "lower(word) AS term")
            .join(self.usable, "term")
            .selectExpr("seed", "posexplode(vector) AS (place, number)")
            .repartition("place")
            .groupBy("place", "seed")
            .agg(avg("number").alias("number"))
            .groupBy("place")
            .avg("number")
        )
        mean_by_dim = dict(means.collect())
        return [mean_by_dim.get(dim, 0.0) for dim in range(self.size)]


def extract_seeded_keywords(
    articles: DataFrame,
    encoder: TermEncoder,
    seed_vector: list[float],
    top_k: int = KEYWORDS_PER_ARTICLE,
    text_col: str = "content",
) -> DataFrame:
    """Return each article's `top_k` terms most similar to its vector blended with `seed_vector`."""
    return extract_keywords_from_lines(
        tokenize_articles(articles, text_col), encoder, seed_vector, top_k
    )


def extract_keywords_from_lines(
    lines: DataFrame,
    encoder: TermEncoder,
    seed_vector: list[float],
    top_k: int = KEYWORDS_PER_ARTICLE,
) -> DataFrame:
    """Like `extract_seeded_keywords`, but take the output of `tokenize_articles`."""
    encoded = lines.join(
        encoder.encode_words(lines, split_terms("line")).hint("merge"), "table_id"
    )
    lowercased = encoded.withColumn("line", lower("line"))
    return rank_keywords(lowercased, encoder.vocabulary, seed_vector, top_k)


def rank_keywords(
    encoded: DataFrame,
    vocabulary: DataFrame,
    seed_vector: list[float],
    top_k: int = KEYWORDS_PER_ARTICLE,
) -> DataFrame:
    """Return `rank_no`, `keyword` and cosine `score` for articles with a `line` and a `vector`."""
    # Hot path: with one non-null column per dimension, codegen emits plain multiplications.
    # With arrays, the extra checks make the generated code too large for the JVM to compile.
    dims = range(len(seed_vector))
    target_exprs = (
        f"coalesce(vector[{i}] * {1 - SEED_WEIGHT}D + {seed_value * SEED_WEIGHT!r}D, 0) AS t{i}"
        for i, seed_value in enumerate(seed_vector)
    )
    term_vectors = vocabulary.filter(vectors.is_nonzero("vector")).selectExpr(
        "term", "true AS known", *(f"coalesce(vector[{i}], 0) AS v{i}" for i in dims)
    )

    def dot_sql(left_prefix: str, right_prefix: str) -> str:
        return vectors.balanced_sum_sql(
            f"{left_prefix}{i} * {right_prefix}{i}" for i in dims
        )

    candidates = (
        encoded.dropna(subset=["vector"])
        .selectExpr("table_id", "line", *target_exprs)
        .withColumn("target_norm", expr(f"sqrt({dot_sql('t', 't')})"))
        .withColumn("term", explode(array_distinct(split("line", " "))))
    )
    term_vectors = term_vectors.withColumn("norm", expr(f"sqrt({dot_sql('v', 'v')})"))
    rank_window = Window.partitionBy("table_id").orderBy(desc("cosine"), "term")
    return (
        adaptive_lookup(candidates, term_vectors, ["term"], ["table_id"])
        .filter("known")
        .selectExpr(
            "table_id",
            "term",
            f"try_divide({dot_sql('v', 't')}, norm * target_norm) cosine",
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(f"rank_no <= {top_k} AND cosine IS NOT NULL")
        .selectExpr(
            "table_id", "rank_no", "term AS keyword", "round(cosine, 4) AS score"
        )
    )


def collect_keyword_lists(keywords: DataFrame) -> DataFrame:
    """Collect each article's `keyword` and `score` rows into a `keywords` array, in rank order."""
    ranked_entry = struct("rank_no", struct("keyword", "score").alias("entry"))
    return keywords.groupBy("table_id").agg(
        sort_array(collect_list(ranked_entry))["entry"].alias("keywords")
    )
