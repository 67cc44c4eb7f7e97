"""Cluster the archive into themes with k-means on normalized article vectors.

A single k-means run often merges two themes and splits a third, and restarts on the full dataset
are expensive. So, as in k-means|| (Bahmani et al., 2012), a few passes sample candidate centroids,
favouring articles far from earlier candidates, and the restarts run on the means of the candidates'
clusters. The best run initializes Lloyd's algorithm, which iterates over all articles until it
converges. No step depends on how the rows are partitioned.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    col,
    count_if,
    lit,
    log,
    xxhash64,
    zip_with,
)

from feedlake.functions import vectors
from feedlake.functions.binding import bind_value, evaluate_once
from feedlake.session import checkpoint
from feedlake.settings import VECTOR_SIZE
from feedlake.sources.table import Table

DEFAULT_NUM_THEMES = 12

# Number of initialization passes, and candidate centroids sampled per theme in each pass.
_INIT_PASSES = 4
_CANDIDATES_PER_THEME = 3
_NUM_RESTARTS = 20
_MAX_ITERATIONS_PER_RESTART = 100
_SEED = 1

# Stop iterating when at most this fraction of the articles is reassigned to another theme.
_CONVERGENCE_THRESHOLD = 0.005

# Unit vectors whose squared distance is below this differ only by rounding error.
_DISTANCE_EPSILON = 1e-12


def centroid_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the theme centroids."""
    return Table(spark, path, "theme_no int, n_members bigint, centre array<double>")


def cluster_themes(
    article_vectors: DataFrame,
    output_table: Table,
    k: int = DEFAULT_NUM_THEMES,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Cluster the articles that have a non-zero `vector` and write the centroids to `output_table`.

    Returns each article's `theme_no`, its `distance` to that theme's centroid, and the theme's
    `n_members`.
    """
    unit_vectors = (
        checkpoint(article_vectors.select("table_id", "vector"))
        .withColumn("length", vectors.norm("vector", size))
        .filter("length > 0")
        .select("table_id", vectors.divide("vector", "length", size).alias("unit"))
    )
    cluster_aggs = F.count("*").alias("n_members"), vectors.vector_mean(
        "unit", size
    ).alias("centre")
    rng = np.random.default_rng(_SEED)
    candidates = np.zeros((0, size))
    for iteration in range(_INIT_PASSES):
        candidates = _add_distant_candidates(
            unit_vectors, candidates, _CANDIDATES_PER_THEME * k, iteration
        )
    centroids = np.zeros((1, size))
    if len(candidates):
        clusters = sorted(
            unit_vectors.groupBy(_nearest_centroid(candidates))
            .agg(*cluster_aggs)
            .collect()
        )
        _, weights, means = map(np.array, zip(*clusters, strict=True))
        trials = (
            _weighted_kmeans(means, weights, k, rng) for _ in range(_NUM_RESTARTS)
        )
        _, centroids = min(trials, key=lambda trial: trial[0])

    previous_theme = lit(-1)
    for iteration in itertools.count(_INIT_PASSES):
        theme = _nearest_centroid(centroids)
        assigned = unit_vectors.withColumn("theme_no", theme)
        moved_count = count_if(col("theme_no") != previous_theme).alias("n_moved")
        themes = sorted(
            assigned.groupBy("theme_no").agg(*cluster_aggs, moved_count).collect()
        )
        previous_theme = theme
        centroids = np.reshape([t.centre for t in themes], (-1, size))
        if len(themes) < k:
            centroids = _add_distant_candidates(
                unit_vectors, centroids, k - len(themes), iteration
            )
        n_moved = sum(t.n_moved for t in themes)
        n_articles = sum(t.n_members for t in themes)
        if (
            len(centroids) == len(themes)
            and n_moved <= _CONVERGENCE_THRESHOLD * n_articles
        ):
            break

    output_table.replace(assigned.groupBy("theme_no").agg(*cluster_aggs))
    # Safe to broadcast: there are at most `k` centroids.
    return assigned.join(broadcast(output_table.read()), "theme_no", "left").select(
        "table_id",
        "theme_no",
        vectors.distance("unit", "centre", size).alias("distance"),
        "n_members",
    )


def _centroid_similarities(centroids: np.ndarray) -> Column:
    """Return (1 - squared distance) / 2 between a row's `unit` vector and each centroid."""
    half_sq_norms = vectors.vector_literal((centroids**2).sum(axis=1) / 2)
    return zip_with(
        vectors.project("unit", centroids),
        half_sq_norms,
        lambda dot, offset: dot - offset,
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid closest to a row's `unit` vector."""
    return bind_value(
        _centroid_similarities(centroids), lambda c: array_position(c, array_max(c)) - 1
    ).cast("int")


def _add_distant_candidates(
    unit_vectors: DataFrame, centroids: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Append up to `count` unit vectors, sampled by squared distance to the nearest centroid."""
    sq_distance = (
        1 - 2 * array_max(_centroid_similarities(centroids))
        if len(centroids)
        else lit(1.0)
    )
    uniform = xxhash64("table_id", lit(seed)) / 2.0**64 + 0.5
    sampled = (
        unit_vectors.withColumn("gap", evaluate_once(sq_distance))
        .filter(col("gap") > _DISTANCE_EPSILON)
        .orderBy(-log(uniform) / col("gap"), "table_id")
        .limit(count)
    )
    return np.vstack(
        [centroids, *sorted({tuple(row.unit) for row in sampled.collect()})]
    )


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the cost and at most `k` centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        sq_norms = (points**2).sum(axis=1, keepdims=True) + (centroids**2).sum(axis=1)
        return (sq_norms - 2 * points @ centroids.T).round(12).clip(min=0)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS_PER_RESTART):
        nearest = squared_distances(centroids).argmin(axis=1)
        member_weights = (nearest == np.unique(nearest)[:, None]) * weights
        previous, centroids = centroids, member_weights @ points / member_weights.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(previous, centroids):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids
