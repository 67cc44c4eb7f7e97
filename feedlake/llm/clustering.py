"""Exact k-means on integer vectors, using a VA-file to prune most full-vector computations.

Vectors are materialized once, together with their approximations. Each iteration first checks only
the approximations against the current and previous centroids, and skips vectors whose assignment
provably has not changed. Only the remaining vectors are sent to a Python worker in full, and those
that changed cluster update the running cluster sums. Vectors are never shuffled, and iterations
keep no state that would be lost on executor failure.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    count,
    forall,
    isnotnull,
    lit,
    sha2,
)

from feedlake.functions.binding import evaluate_once
from feedlake.llm.columns import restore_columns, stash_columns
from feedlake.llm.va_file import Grid, find_nearest_centroids, pack_rows, unpack_rows
from feedlake.session import ship_package, write_down

_LONG_MAX = 2**63 - 1
_ASSIGNMENT_SCHEMA = "struct<cluster: int, distance: bigint>"
_CLUSTERS_SCHEMA = pa.schema(
    {
        "cluster": pa.int32(),
        "centroid": pa.list_(pa.int64()),
        "n_members": pa.int64(),
        "cluster_inertia": pa.int64(),
    }
)


@dataclass(frozen=True)
class KMeansConfig:
    """Parameters for k-means clustering.

    Attributes:
        dimensions: the required vector length.
        n_clusters: the number of centroids. The driver only ever holds per-cluster data.
        rounds: the maximum number of assignment and centroid update iterations.
        seed: the initial centroids are the vectors with the smallest SHA-256 of '<seed>:<key>'.
        bits: approximation bits per dimension. More bits prune more vectors; results are identical.
    """

    dimensions: int
    n_clusters: int
    rounds: int = 10
    seed: int = 0
    bits: int = 6

    def __post_init__(self) -> None:
        if self.dimensions < 1 or self.n_clusters < 1:
            raise ValueError("dimensions and n_clusters must be positive")
        if not 2 <= self.bits <= 8:
            raise ValueError("bits must be from 2 to 8")


class ClusteringResult(NamedTuple):
    """K-means output. Distances are squared; they and their sums are capped at the bigint maximum.

    Attributes:
        members: the input rows with valid vectors, each with its `cluster` and `distance`.
        clusters: `centroid`, `n_members` and `cluster_inertia` per `cluster`, including empty ones.
        inertia: the sum of all distances.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int


def cluster_vectors(
    vectors_df: DataFrame,
    config: KMeansConfig,
    key: str = "vec_id",
    vector: str = "vector",
    start: DataFrame | None = None,
) -> ClusteringResult:
    """Run Lloyd's algorithm on an integer `vector` column, such as the output of `search.quantize`.

    Each vector is assigned to the nearest centroid, with ties going to the lower cluster ID. Each
    centroid is updated to the floored mean of its vectors, or left unchanged if it has none. Vectors
    that are null, contain a null or have the wrong length are dropped. Duplicate rows all count,
    and rows with a null key are chosen last as initial centroids. There are at most as many clusters
    as vectors, and none for empty input. Other columns are preserved, except `cluster` and
    `distance`, which are overwritten.

    To warm-start, pass the saved `clusters` of a previous run as `start`. They replace the sampled
    initial centroids and are all retained. This allows a long run to be resumed in stages or, with
    `rounds=0`, new vectors to be assigned without updating the centroids.
    """
    spark = vectors_df.sparkSession
    ship_package(spark)
    valid_df = stash_columns(
        vectors_df, id=col(key), vector=col(vector).cast("array<bigint>")
    ).filter((array_size("vector") == config.dimensions) & forall("vector", isnotnull))
    initial_centroids = (
        None if start is None else _collect_initial_centroids(start, config)
    )
    points_df = valid_df.select("vector")
    # The grid's range determines the integer width needed, so it must cover supplied centroids too.
    grid = Grid.over(
        points_df.union(start.select("centroid")) if initial_centroids else points_df,
        config.bits,
    )
    if grid is None:
        empty_df = valid_df.limit(0).withColumn(
            "found", lit(None).cast(_ASSIGNMENT_SCHEMA)
        )
        return _summarize_clusters(empty_df, [])
    approximate_udf = arrow_udf(lambda vectors: grid.approximate(vectors), "binary")
    indexed_df = write_down(valid_df.withColumn("cells", approximate_udf("vector")))
    centroids = _fit_centroids(
        indexed_df,
        grid,
        initial_centroids or _sample_initial_centroids(indexed_df, config),
        config,
    )

    def assign_clusters(cells: pa.Array, vectors: pa.Array) -> pa.Array:
        candidate_mask = grid.contenders(grid.cells(cells), centroids)
        cluster_ids, distances = find_nearest_centroids(
            grid.points(vectors), centroids, candidate_mask
        )
        columns = cluster_ids.astype(np.int32), np.minimum(distances, _LONG_MAX).astype(
            np.int64
        )
        return pa.StructArray.from_arrays(columns, ["cluster", "distance"])

    assigned_df = indexed_df.withColumn(
        "found", arrow_udf(assign_clusters, _ASSIGNMENT_SCHEMA)("cells", "vector")
    )
    return _summarize_clusters(assigned_df, (centroids + grid.origin).tolist())


def _collect_initial_centroids(
    clusters_df: DataFrame, config: KMeansConfig
) -> list[list[int]]:
    sorted_df = clusters_df.select("cluster", "centroid").orderBy("cluster")
    rows = sorted_df.limit(config.n_clusters + 1).collect()
    if not 0 < len(rows) <= config.n_clusters:
        raise ValueError(f"start must have from 1 to {config.n_clusters} clusters")
    for expected_id, (cluster_id, centroid) in enumerate(rows):
        if cluster_id != expected_id:
            raise ValueError(
                "the clusters of start must be numbered from 0 without gaps"
            )
        if len(centroid or ()) != config.dimensions or None in centroid:
            raise ValueError(
                f"centroid {cluster_id} does not have {config.dimensions} components"
            )
    return [row.centroid for row in rows]


def _sample_initial_centroids(
    indexed_df: DataFrame, config: KMeansConfig
) -> list[list[int]]:
    sample_hash = sha2(concat(lit(f"{config.seed}:"), col("id").cast("string")), 256)
    hashed_df = indexed_df.select(sample_hash.alias("draw"), "vector")
    rows = (
        hashed_df.orderBy(asc_nulls_last("draw"), "vector")
        .limit(config.n_clusters)
        .collect()
    )
    return [row.vector for row in rows]


def _fit_centroids(
    indexed_df: DataFrame,
    grid: Grid,
    initial_centroids: list[list[int]],
    config: KMeansConfig,
) -> np.ndarray:
    centroids = grid.points(pa.array(initial_centroids, pa.list_(pa.int64())))
    # One row per cluster: the per-dimension sums of its vectors, followed by the vector count.
    totals = np.zeros((len(centroids), config.dimensions + 1), object)
    prev_centroids = None
    for _ in range(config.rounds):
        candidates_df = _find_reassignment_candidates(
            indexed_df, grid, centroids, prev_centroids
        )
        for cluster_id, position, delta in _changes(
            candidates_df, grid, centroids, prev_centroids
        ).collect():
            totals[cluster_id, position] += int(delta)
        prev_centroids, counts = centroids, totals[:, -1:]
        means = totals[:, :-1] // np.maximum(counts, 1)
        centroids = np.where(counts > 0, means, prev_centroids).astype(
            prev_centroids.dtype
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return centroids


def _find_reassignment_candidates(
    indexed_df: DataFrame, grid: Grid, now: np.ndarray, before: np.ndarray | None
) -> DataFrame:
    """Return each `vector` that may have changed cluster.

    `contenders` packs its candidate masks for the current (`now`) and previous (`before`) centroids.
    """

    def find_candidate_centroids(approximations: pa.Array) -> pa.Array:
        cells = grid.cells(approximations)
        current_mask = grid.contenders(cells, now)
        prev_mask = (
            np.zeros_like(current_mask)
            if before is None
            else grid.contenders(cells, before)
        )
        is_unchanged = (current_mask.sum(axis=1) == 1) & (
            current_mask == prev_mask
        ).all(axis=1)
        return pc.if_else(
            is_unchanged, None, pack_rows(np.hstack([current_mask, prev_mask]))
        )

    candidate_masks = evaluate_once(
        arrow_udf(find_candidate_centroids, "binary")("cells")
    ).alias("contenders")
    return indexed_df.select("vector", candidate_masks).filter("contenders IS NOT NULL")


def _changes(
    fetched: DataFrame, grid: Grid, now: np.ndarray, before: np.ndarray | None
) -> DataFrame:
    """Compute deltas to the totals by `cluster` and position (`place`), pre-aggregated per task."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros((len(now), now.shape[1] + 1), object)
        for batch in batches:
            points = grid.points(batch["vector"])
            current_mask, prev_mask = np.hsplit(
                unpack_rows(batch["contenders"], 2 * len(now)), 2
            )
            new_ids = find_nearest_centroids(points, now, current_mask)[0]
            prev_ids = find_nearest_centroids(
                points, now[:0] if before is None else before, prev_mask
            )[0]
            contributions = np.hstack([points, np.ones_like(points[:, :1])])
            is_reassigned = new_ids != prev_ids
            for cluster_id, delta in enumerate(deltas):
                delta += (
                    contributions[is_reassigned & (new_ids == cluster_id)]
                    .sum(axis=0)
                    .astype(object)
                )
                delta -= (
                    contributions[is_reassigned & (prev_ids == cluster_id)]
                    .sum(axis=0)
                    .astype(object)
                )
        cluster_ids, positions = deltas.nonzero()
        nonzero_deltas = pa.array(
            deltas[cluster_ids, positions].tolist(), pa.decimal128(38)
        )
        yield pa.record_batch(
            {"cluster": cluster_ids, "place": positions, "change": nonzero_deltas}
        )

    partial_df = fetched.mapInArrow(
        aggregate_partition, "cluster bigint, place bigint, change decimal(38, 0)"
    )
    return partial_df.groupBy("cluster", "place").agg(F.sum("change"))


def _summarize_clusters(
    assigned_df: DataFrame, centroids: list[list[int]]
) -> ClusteringResult:
    members_df = write_down(assigned_df.drop("id", "vector", "cells")).select(
        "*", "found.*"
    )
    aggregates = count("*"), F.sum(col("distance").cast("decimal(38, 0)"))
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    for cluster_id, size, total_distance in (
        members_df.groupBy("cluster").agg(*aggregates).collect()
    ):
        sizes[cluster_id], inertias[cluster_id] = size, int(total_distance)
    columns = (
        range(len(centroids)),
        centroids,
        sizes,
        [min(x, _LONG_MAX) for x in inertias],
    )
    clusters_df = assigned_df.sparkSession.createDataFrame(
        pa.table(columns, schema=_CLUSTERS_SCHEMA)
    )
    inertia = min(sum(inertias), _LONG_MAX)
    return ClusteringResult(
        restore_columns(members_df, "cluster", "distance"), clusters_df, inertia
    )
