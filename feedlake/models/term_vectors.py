"""Term vectors trained on the article archive with latent semantic analysis (LSA).

Terms that occur in similar articles get similar vectors. The term-document matrix is IDF-weighted
and each article is normalized to unit length. Its leading singular vectors are computed by
randomized subspace iteration (Halko, Martinsson and Tropp, 2011). Each matrix multiplication is a
join and an aggregation, term pairs are never materialized, and only a `size` x `size` Gram matrix
is collected to the driver.

The vocabulary grows with the archive, but a bounded number of frequent terms accounts for most of
the matrix. Their vectors are broadcast, so only the entries of the remaining terms are shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from feedlake.functions import vectors
from feedlake.functions.binding import evaluate_once
from feedlake.functions.text import split_terms, normalize_terms
from feedlake.operators.keywords import filter_keyword_candidates
from feedlake.operators.partitioning import (
    max_broadcast_rows,
    spread,
    estimate_task_count,
)
from feedlake.session import write_down
from feedlake.settings import VECTOR_SIZE

# Bytes of stored terms per task. Each task shuffles one vector per term, so tasks are kept large.
_TASK_BYTES = 16 * 2**20


def learn_term_vectors(
    articles: DataFrame,
    stop_words: DataFrame,
    size: int = VECTOR_SIZE,
    min_articles: int = 2,
    num_iterations: int = 2,
) -> DataFrame:
    """Learn a unit `vector` for each candidate keyword `term` in at least `min_articles` articles.

    The result also includes each term's `n_articles` and can be used as a `TermEncoder`'s vectors.
    """
    distinct_terms = array_distinct(split_terms(normalize_terms("content"))).alias(
        "terms"
    )
    texts = spread(articles.select("table_id", "content"), "table_id")
    article_terms = write_down(texts.select("table_id", distinct_terms))
    idf = log1p(article_terms.count() / col("n_articles"))

    def aggregate_by_term(article_vectors: DataFrame) -> DataFrame:
        """Sum the article vectors for each term that occurs in at least `min_articles` articles."""
        return write_down(
            article_vectors.select("vector", explode("terms").alias("term"))
            .groupBy("term")
            .agg(
                count("*").alias("n_articles"),
                vectors.vector_sum("vector", size).alias("total"),
            )
            .filter(col("n_articles") >= min_articles)
        )

    terms = aggregate_by_term(
        article_terms.withColumn(
            "vector", evaluate_once(_random_vector("table_id", size))
        )
    )
    by_frequency = terms.select("term", "n_articles").orderBy(
        desc("n_articles"), "term"
    )
    # A broadcast row takes up to twice the raw size of its vector of doubles.
    frequent_terms = broadcast(
        write_down(by_frequency.limit(max_broadcast_rows(2 * 8 * size)))
    )
    occurrences = article_terms.select("table_id", explode("terms").alias("term"))
    rare_occurrences = write_down(occurrences.join(frequent_terms, "term", "anti"))
    n_tasks = estimate_task_count(article_terms, _TASK_BYTES)

    def aggregate_by_article(basis: DataFrame) -> DataFrame:
        """Compute the weighted mean of each article's term vectors."""
        sums = (
            occurrences.join(
                broadcast(basis.join(frequent_terms, "term", "semi")), "term"
            )
            .unionByName(
                rare_occurrences.join(
                    basis.join(frequent_terms, "term", "anti").hint("merge"), "term"
                )
            )
            .groupBy("table_id")
            .agg(
                vectors.vector_sum("vector", size, "weight").alias("total"),
                F.sum("weight").alias("weight"),
            )
            .repartition(n_tasks, "table_id")
        )
        return sums.select(
            "table_id", vectors.divide("total", "weight", size).alias("vector")
        )

    # A delimited string takes less than half the space of an array in shuffles and sorts.
    packed = article_terms.select("table_id", array_join("terms", " ").alias("line"))
    lines = packed.repartition(n_tasks, "table_id")
    for _ in range(num_iterations):
        basis = _orthonormalize(
            filter_keyword_candidates(terms, stop_words).withColumn("rarity", idf), size
        )
        article_vectors = lines.join(
            aggregate_by_article(basis).hint("merge"), "table_id"
        )
        terms = aggregate_by_term(
            article_vectors.withColumn("terms", split_terms("line"))
        )
    return (
        filter_keyword_candidates(terms, stop_words)
        .withColumn("length", vectors.norm("total", size))
        .filter("length > 0")
        .select(
            "term",
            "n_articles",
            vectors.divide("total", "length", size).alias("vector"),
        )
    )


def _random_vector(seed: str, size: int) -> Column:
    return transform(sequence(lit(1), lit(size)), lambda i: xxhash64(seed, i) / 2.0**63)


def _orthonormalize(terms: DataFrame, size: int) -> DataFrame:
    """Return each term's `weight` and its `total` projected so the dimensions are orthonormal."""
    weighted = terms.selectExpr("term", "total", "rarity * rarity AS weight")
    gram_rows = (
        weighted.select("*", posexplode("total"))
        .withColumn("factor", col("col") * col("weight"))
        .groupBy("pos")
        .agg(vectors.vector_sum("total", size, "factor"))
    )
    gram = np.zeros((size, size))
    for i, row in gram_rows.collect():
        gram[i] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # With fewer independent articles than dimensions, the matrix is rank-deficient.
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-12
    scales = np.divide(
        1, np.sqrt(np.abs(eigenvalues)), out=np.zeros(size), where=is_nonzero
    )
    projected = vectors.project("total", (eigenvectors * scales).T)
    return weighted.select("term", "weight", projected.alias("vector"))
