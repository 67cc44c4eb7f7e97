"""Exact maximum inner product search (MIPS) using one KD-tree per shard of the vectors.

Candidate vectors are shuffled only once, into shards of bounded size. Each task builds the tree
for one shard once, then streams the queries from shared storage in blocks. Shards are searched in
waves of increasing size. Each query's current kth best match becomes its threshold in the next
wave, so bounding boxes are pruned from the start and only better matches are shuffled. Pruning
depends on the data: it is negligible for vectors spread uniformly over many dimensions, where the
search falls back to scanning every leaf with matrix multiplication.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from feedlake.functions.binding import ColumnOrName
from feedlake.functions.vectors import is_finite
from feedlake.llm.batches import SharedRows, list_offsets
from feedlake.session import ship_package, write_down

SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192
LEAF_ROWS = 256

# Each wave multiplies the total number of shards searched by this factor.
_WAVE_GROWTH = 8

_LONG_MAX = 2**63 - 1
_MIN_SCORE = -(2**63)
_MATCHES_SCHEMA = "query_id bigint, match_id bigint, score bigint"


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Multiply each component by `scale` and floor it; return null if any is null or non-finite."""

    def quantize_component(x: Column) -> Column:
        return floor(least(greatest(x.cast("double") * scale, lit(-9e18)), lit(9e18)))

    return when(forall(vector, is_finite), transform(vector, quantize_component))


def top_matches(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
) -> DataFrame:
    """Return up to `k` best matches per query: `query_id`, 1-based `rank`, `match_id` and `score`.

    Both inputs need an integer `id_col` and an integer array `vector_col` (see `quantize`), so
    scores are exact, saturating at the bigint limits. Ties are broken by the smaller ID. With
    `exclude_self`, candidates with the same ID as the query are skipped. Rows with a null ID,
    vector or component are dropped, and shorter vectors are zero-padded. Duplicate candidates are
    kept, while queries are deduplicated by ID, keeping the smallest vector. Other columns are
    ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            col(id_col).cast("long"), col(vector_col).cast("array<long>")
        )
        return typed_df.toDF("id", "vector").filter(
            isnotnull("id") & forall("vector", isnotnull)
        )

    spark = candidates_df.sparkSession
    ship_package(spark)
    shard_hash = xxhash64(monotonically_increasing_id())
    valid_candidates_df = write_down(
        select_valid_vectors(candidates_df).withColumn("draw", shard_hash)
    )
    unique_queries_df = write_down(
        select_valid_vectors(queries_df)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    n_shards = math.ceil(valid_candidates_df.count() / SHARD_ROWS) or 1
    sharded_df = valid_candidates_df.select(
        "id", "vector", pmod("draw", n_shards).alias("shard")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "match_id")
    )

    top_k_df = spark.createDataFrame([], f"{_MATCHES_SCHEMA}, rank int").limit(0)
    start = 0
    while start < n_shards:
        end = min(max(start * _WAVE_GROWTH, 1), n_shards)
        thresholds_df = top_k_df.filter(col("rank") == k).withColumnRenamed(
            "query_id", "id"
        )
        # Shards are small but compute-heavy, so AQE must not coalesce their partitions.
        wave_df = sharded_df.filter(
            f"shard >= {start} AND shard < {end}"
        ).repartitionById(end - start, (col("shard") - start).cast("int"))
        matches_df = _search_shards(
            wave_df,
            unique_queries_df.join(thresholds_df, "id", "left"),
            k,
            exclude_self,
        )
        merged_df = (
            top_k_df.drop("rank").unionByName(matches_df).withColumn("rank", rank)
        )
        top_k_df = write_down(merged_df.filter(col("rank") <= k))
        start = end
    return top_k_df.select("query_id", "rank", "match_id", "score")


class KdTree:
    """KD-tree over integer points, split at the median of the widest dimension down to leaf size.

    The children of node `n` are `2n + 1` and `2n + 2`. Each node stores its minimal bounding box.
    """

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, leaf_size: int = LEAF_ROWS
    ) -> None:
        self.n_inner = 2 ** ((len(points) - 1) // leaf_size).bit_length() - 1
        node_rows, boxes = [np.arange(len(points))], []
        for node in range(2 * self.n_inner + 1):
            node_points = points[node_rows[node]]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append(np.concatenate([low, high]))
            if node < self.n_inner:
                split_dim = np.argmax(high.astype(float) - low)
                mid = len(node_points) // 2
                node_rows += np.split(
                    node_rows[node][np.argpartition(node_points[:, split_dim], mid)],
                    [mid],
                )
        self.boxes = np.array(boxes)
        self.leaves = [(points[rows], ids[rows]) for rows in node_rows[self.n_inner :]]

    def improve(
        self,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        exclude_ids: np.ndarray | None,
    ) -> int:
        """Update each query's top-k `scores` and `ids` in place; return the number of leaf visits.

        Runs a best-first search, vectorized across queries. At each step, every query expands the
        frontier node with the highest upper bound, or stops if that bound is below its kth score.
        """
        sign_split_queries = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        upper_bounds = _inner_products(sign_split_queries, self.boxes)
        frontier = np.full_like(upper_bounds, _MIN_SCORE)
        frontier[:, 0] = upper_bounds[:, 0]
        active, n_visits = np.arange(len(queries)), 0
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            best_bounds = frontier[active, nodes]
            can_improve = (best_bounds > _MIN_SCORE) & (
                best_bounds >= scores[active, -1]
            )
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = _MIN_SCORE
            is_inner = nodes < self.n_inner
            for child in (2 * nodes[is_inner] + 1, 2 * nodes[is_inner] + 2):
                frontier[active[is_inner], child] = upper_bounds[
                    active[is_inner], child
                ]
            for leaf in np.unique(nodes[~is_inner]):
                query_rows = active[nodes == leaf]
                points, point_ids = self.leaves[leaf - self.n_inner]
                leaf_scores = _inner_products(queries[query_rows], points)
                if exclude_ids is not None:
                    leaf_scores[exclude_ids[query_rows, None] == point_ids] = _MIN_SCORE
                _merge_top_k(scores, ids, query_rows, leaf_scores, point_ids)
                n_visits += len(query_rows)
        return n_visits


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using doubles only when results stay below 2**53."""
    if (
        left.shape[1]
        * np.abs(left, dtype=float).max()
        * np.abs(right, dtype=float).max()
        < 2**53
    ):
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    products = left.astype(object) @ right.astype(object).T
    return products.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    can_improve = new_scores.max(axis=1) >= scores[rows, -1]
    rows = rows[can_improve]
    new_scores = new_scores[can_improve]
    all_scores = np.hstack([scores[rows], new_scores])
    all_ids = np.hstack([ids[rows], np.broadcast_to(new_ids, new_scores.shape)])
    order = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
    scores[rows] = np.take_along_axis(all_scores, order, axis=1)
    ids[rows] = np.take_along_axis(all_ids, order, axis=1)


def _search_shards(
    shards_df: DataFrame, queries_df: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Search each partition for matches that outrank each query's current kth best."""
    query_blocks = SharedRows.of(queries_df, BLOCK_QUERIES)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            shard = pa.concat_batches(shard_batches)
            points = _to_matrix(shard["vector"])
            tree = KdTree(points, shard["id"].to_numpy())
            for block in query_blocks:
                yield _search_block(tree, points.shape[1], block, k, exclude_self)

    return shards_df.mapInArrow(search_partition, _MATCHES_SCHEMA)


def _search_block(
    tree: KdTree, n_dims: int, block: pa.RecordBatch, k: int, exclude_self: bool
) -> pa.RecordBatch:
    query_ids = block["id"].to_numpy()
    kth_score = block["score"].fill_null(_MIN_SCORE).to_numpy()[:, None]
    kth_id = block["match_id"].fill_null(_MIN_SCORE).to_numpy()[:, None]
    scores = kth_score.repeat(k, axis=1)
    ids = kth_id.repeat(k, axis=1)
    queries = _to_matrix(block["vector"], n_dims)[:, :n_dims]
    tree.improve(queries, scores, ids, query_ids if exclude_self else None)
    is_new = (scores != kth_score) | (ids != kth_id)
    return pa.record_batch(
        {
            "query_id": query_ids[is_new.nonzero()[0]],
            "match_id": ids[is_new],
            "score": scores[is_new],
        }
    )


def _to_matrix(vectors: pa.ListArray, min_dims: int = 1) -> np.ndarray:
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), max(lengths.max(), min_dims)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
