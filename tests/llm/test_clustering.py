import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from feedlake.llm import clustering, queries, queries_sql
from feedlake.llm.clustering import KMeansConfig, cluster_vectors
from feedlake.llm.va_file import Grid
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    has_clashing_columns,
    query_duckdb,
    sample,
    add_conflicting_columns,
)
from tests.rows import make_df

LONG_MAX = 2**63 - 1


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_vectors_df(spark, rows):
    return make_df(spark, "vec_id bigint, vector array<bigint>", rows).repartition(3)


def brute_force_kmeans(rows, config):
    """Return the centroids and each row's (squared distance, cluster) assignment."""

    def assign(vector):
        distances = (
            sum((x - y) ** 2 for x, y in zip(vector, c, strict=True)) for c in centroids
        )
        return min(
            (distance, cluster_id) for cluster_id, distance in enumerate(distances)
        )

    candidates = sorted(
        (key is None, sha256(f"{config.seed}:{key}"), vector) for key, vector in rows
    )
    centroids = [vector for *_, vector in candidates[: config.n_clusters]]
    for _ in range(config.rounds):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[assign(vector)[1]].append(vector)
        centroids = [
            [sum(values) // len(members) for values in zip(*members, strict=True)]
            or centroid
            for members, centroid in zip(clusters, centroids, strict=True)
        ]
    return centroids, [assign(vector) for _, vector in rows]


def assert_equals_brute_force(result, rows, config):
    centroids, assignments = brute_force_kmeans(rows, config)
    assert [
        row.centroid for row in result.clusters.sort("cluster").collect()
    ] == centroids
    actual = map(
        tuple, result.members.select("vec_id", "distance", "cluster").collect()
    )
    expected = [
        (row[0], min(distance, LONG_MAX), cluster)
        for row, (distance, cluster) in zip(rows, assignments, strict=True)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert result.inertia == min(sum(distance for distance, _ in assignments), LONG_MAX)


@pytest.mark.usefixtures("distributed")
@pytest.mark.parametrize("bits", [2, 8])
def test_matches_brute_force_with_ties_duplicates_and_empty_clusters(spark, bits):
    points = np.random.default_rng(0).integers(-6, 7, (600, 3))
    points[::3] = 50
    rows = list(enumerate(points.tolist(), -100))
    config = KMeansConfig(3, 9, rounds=4, seed=1, bits=bits)
    result = cluster_vectors(make_vectors_df(spark, rows), config)
    assert_equals_brute_force(result, rows, config)
    assert 0 in {row.n_members for row in result.clusters.collect()}


def test_handles_malformed_rows_and_extreme_values(spark):
    valid_rows = [
        (1, [3, 4]),
        (1, [3, 4]),
        (1, [-3, 0]),
        (None, [9, 9]),
        (2, [2**31, -7]),
    ]
    valid_rows += [
        (3, [LONG_MAX, 5]),
        (4, [LONG_MAX - 9, 5]),
        (5, [-LONG_MAX, -LONG_MAX]),
    ]
    rows = valid_rows + [(6, None), (7, []), (8, [1, None]), (9, [1] * 50_000)]
    input_df = add_conflicting_columns(make_vectors_df(spark, rows)).withColumn(
        "Cluster", lit("own")
    )
    config = KMeansConfig(2, 3, rounds=3)
    result = cluster_vectors(input_df, config)
    assert_equals_brute_force(result, valid_rows, config)
    assert all(map(has_clashing_columns, rows_of(result.members)))


def test_cluster_count_does_not_exceed_vector_count(spark):
    single = cluster_vectors(make_vectors_df(spark, [(1, [5])]), KMeansConfig(1, 4))
    assert single.clusters.collect() == [(0, [5], 1, 0)]
    empty = cluster_vectors(make_vectors_df(spark, []), KMeansConfig(1, 4))
    assert empty.members.isEmpty() and empty.clusters.isEmpty() and empty.inertia == 0
    assert empty.members.dtypes == single.members.dtypes
    with pytest.raises(ValueError):
        KMeansConfig(1, 4, bits=9)


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    rows = list(
        enumerate(np.random.default_rng(3).integers(-99, 99, (300, 3)).tolist())
    )
    first_run = cluster_vectors(
        make_vectors_df(spark, rows), KMeansConfig(3, 5, rounds=1)
    )
    first_run.clusters.write.parquet(f"{tmp_path}/clusters")
    saved_clusters = spark.read.parquet(f"{tmp_path}/clusters")
    resumed_run = cluster_vectors(
        make_vectors_df(spark, rows), KMeansConfig(3, 5, rounds=2), start=saved_clusters
    )
    assert_equals_brute_force(resumed_run, rows, KMeansConfig(3, 5, rounds=3))


def test_assigns_new_vectors_to_saved_centroids_at_any_distance(spark):
    def assign_to_centroids(rows, centroids):
        centroids_df = make_df(spark, "cluster int, centroid array<bigint>", centroids)
        return cluster_vectors(
            make_vectors_df(spark, rows),
            KMeansConfig(1, 3, rounds=0),
            start=centroids_df,
        )

    centroids = [(0, [2**32]), (1, [10]), (2, [0])]
    result = assign_to_centroids([(1, [0]), (2, [5]), (3, [9]), (4, None)], centroids)
    assert sorted(result.members.drop("vector").collect()) == [
        (1, 2, 0),
        (2, 1, 25),
        (3, 1, 1),
    ]
    assert assign_to_centroids([], centroids).clusters.collect() == [
        (*row, 0, 0) for row in centroids
    ]
    for invalid_centroids in (
        [],
        centroids[1:],
        [*centroids, (3, [7])],
        [(0, [1, 2])],
        [(0, None)],
    ):
        with pytest.raises(ValueError):
            assign_to_centroids([], invalid_centroids)


def test_approximations_are_compact_and_bound_exact_distances(spark):
    values = np.random.default_rng(1).standard_cauchy((2_000, 16)) * 100
    rows = list(enumerate(values.astype(int).tolist()))
    grid = Grid.over(make_vectors_df(spark, rows), bits=4)
    vectors = pa.array(dict(rows).values())
    approximations = grid.approximate(vectors)
    points = grid.points(vectors)
    assert {len(value) for value in approximations.to_pylist()} == {8}
    lower_bounds, upper_bounds = grid.intervals(grid.cells(approximations), points[:5])
    exact = ((points[:, None] - points[:5]) ** 2).sum(axis=2) - (points**2).sum(
        axis=1
    )[:, None]
    assert (lower_bounds <= exact).all() and (exact <= upper_bounds).all()


def test_fetches_few_full_vectors_after_first_iteration(spark, monkeypatch):
    rows = list(
        enumerate(np.random.default_rng(2).integers(0, 10_000, (3_000, 2)).tolist())
    )
    fetch_counts = []
    original_changes = clustering._changes

    def changes_spy(unresolved_df, *args):
        fetch_counts.append(unresolved_df.count())
        return original_changes(unresolved_df, *args)

    monkeypatch.setattr(clustering, "_changes", changes_spy)
    cluster_vectors(make_vectors_df(spark, rows), KMeansConfig(2, 4, rounds=6))
    assert fetch_counts[0] == len(rows) and fetch_counts[-1] < 0.15 * len(rows)


def test_sample_with_malformed_rows_matches_brute_force_and_sql(
    spark, tables, tmp_path
):
    valid_rows = [
        (row["vec_id"], row["embedding"]) for row in sample(tables, "embeddings")
    ]
    invalid_vectors = [
        [bad_value] + [1.0] * 63 for bad_value in (None, math.nan, math.inf)
    ] + [None, [1.0] * 63]
    input_df = make_df(
        spark,
        "vec_id bigint, embedding array<float>",
        [*valid_rows, *enumerate(invalid_vectors, -9)],
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(key, [math.floor(1024 * x) for x in vector]) for key, vector in valid_rows]
    centroids, assignments = brute_force_kmeans(
        rows, KMeansConfig(64, 8, rounds=10, seed=3)
    )
    inertias = [
        sum(distance for distance, cluster in assignments if cluster == i)
        for i in range(8)
    ]

    result = queries.vector_clusters(spark, str(tmp_path))

    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert sorted(result.collect()) == sorted(
        (
            key,
            cluster,
            distance,
            inertias[cluster],
            sum(inertias),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for (key, _), (distance, cluster) in zip(rows, assignments, strict=True)
    )
    assert_same_rows(
        rows_of(result), query_duckdb(queries_sql.VECTOR_CLUSTERS, tmp_path)
    )
