"""Vector approximation file (Weber et al., 1998): quantize each dimension to a few bits.

A vector's grid cells give lower and upper bounds on its distance to each centroid. The full vector
is needed to find the nearest centroid only when the intervals of several centroids overlap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, percentile_approx

from feedlake.llm.batches import flatten_to_bytes
from feedlake.session import ship_package

# Fraction of values in each outermost cell, so that outliers do not widen the inner cells.
_OUTLIER_FRACTION = 0.001

_BOUNDS_SCHEMA = (
    "dimension bigint, least bigint, low bigint, high bigint, greatest bigint"
)


@dataclass(frozen=True)
class Grid:
    """A per-dimension quantization grid. All arithmetic is on integers, relative to `origin`.

    Attributes:
        origin: the center of the grid.
        marks: cell boundaries per dimension: each cell's lower bound, then the maximum plus one.
            Stored as arbitrary-precision Python integers if squared distances could exceed 64 bits.
    """

    bits: int
    origin: np.ndarray
    marks: np.ndarray

    @classmethod
    def over(cls, vectors: DataFrame, bits: int) -> "Grid | None":
        """Fit a grid of equal-width cells that covers every `vector`; return None for empty input.

        Each batch reports a low and a high quantile, and their medians bound the inner cells.
        """
        ship_package(vectors.sparkSession)
        batch_bounds = (
            vectors.select("vector")
            .mapInArrow(_compute_dimension_bounds, _BOUNDS_SCHEMA)
            .groupBy("dimension")
        )
        inner_range = array(
            *(percentile_approx(bound, 0.5) for bound in ("low", "high"))
        )
        # Safe to collect: there is only one row per dimension.
        extents = batch_bounds.agg(
            F.min("least"), F.max("greatest"), inner_range
        ).collect()
        if not extents:
            return None
        boundaries = np.array(
            [
                _compute_cell_boundaries(*extent[1:], 2**bits)
                for extent in sorted(extents)
            ],
            object,
        )
        origin = boundaries[:, 2 ** (bits - 1)]
        fits_int64 = ((boundaries[:, -1] - boundaries[:, 0]) ** 2).sum() < 2**61
        dtype = np.int64 if fits_int64 else object
        return cls(
            bits, origin.astype(dtype), (boundaries - origin[:, None]).astype(dtype)
        )

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Return the full vectors as the rows of a matrix, relative to the origin."""
        return vectors.flatten().to_numpy().reshape(-1, len(self.origin)) - self.origin

    def approximate(self, vectors: pa.Array) -> pa.Array:
        """Quantize each vector to its cell indices, packed into `bits` bits per dimension."""
        columns = zip(self.marks[:, 1:-1], self.points(vectors).T, strict=True)
        cells = np.stack(
            [edges.searchsorted(values, "right") for edges, values in columns], axis=1
        )
        bit_planes = [cells.astype(np.uint8) >> bit & 1 for bit in range(self.bits)]
        return pack_rows(np.hstack(bit_planes))

    def cells(self, approximations: pa.Array) -> np.ndarray:
        """Unpack the cell indices produced by `approximate`."""
        bit_matrix = unpack_rows(approximations, self.bits * len(self.origin))
        return sum(
            plane << bit for bit, plane in enumerate(np.hsplit(bit_matrix, self.bits))
        )

    def intervals(
        self, cells: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance of each vector to each centroid.

        Both bounds omit the vector's own squared norm. It is the same for all centroids, and
        bounding it too would make the intervals several times as wide.
        """
        bounds = np.zeros((len(cells), 2, len(centroids)), self.marks.dtype)
        for boundaries, coords, cell_ids in zip(
            self.marks, centroids.T, cells.T, strict=True
        ):
            endpoints = np.stack([boundaries[:-1], boundaries[1:] - 1], axis=1)
            lookup = np.sort(coords * (coords - 2 * endpoints[:, :, None]), axis=1)
            bounds += lookup.take(cell_ids, axis=0)
        return bounds[:, 0], bounds[:, 1]

    def contenders(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate centroids for each vector.

        A centroid is a candidate if its lower bound does not exceed the smallest upper bound.
        """
        lower, upper = self.intervals(cells, centroids)
        return lower <= upper.min(axis=1, keepdims=True)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, candidate_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest candidate (lowest index on ties) and the squared distance."""
    nearest = np.full(len(points), -1)
    min_distances = np.zeros(len(points), points.dtype)
    for index, centroid in enumerate(centroids):
        rows = np.flatnonzero(candidate_mask[:, index])
        distances = ((points[rows] - centroid) ** 2).sum(axis=1)
        is_closer = (nearest[rows] < 0) | (distances < min_distances[rows])
        nearest[rows[is_closer]], min_distances[rows[is_closer]] = (
            index,
            distances[is_closer],
        )
    return nearest, min_distances


def pack_rows(bit_matrix: np.ndarray) -> pa.Array:
    """Pack each row of bits into one binary value."""
    packed = np.ascontiguousarray(np.packbits(bit_matrix, axis=1))
    buffers = [None, pa.py_buffer(packed)]
    return pa.Array.from_buffers(pa.binary(packed.shape[1]), len(packed), buffers).cast(
        pa.binary()
    )


def unpack_rows(values: pa.Array, width: int) -> np.ndarray:
    """Unpack binary values into rows of `width` bits. The inverse of `pack_rows`."""
    packed = flatten_to_bytes(values)[0].reshape(len(values), -(-width // 8))
    return np.unpackbits(packed, axis=1, count=width)


def _compute_dimension_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        values = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        n_outliers = int(_OUTLIER_FRACTION * len(batch))
        last = len(batch) - 1
        ranks = {
            "least": 0,
            "low": n_outliers,
            "high": last - n_outliers,
            "greatest": last,
        }
        partitioned = np.partition(values.T, list(ranks.values()))
        bounds = {name: partitioned[:, rank] for name, rank in ranks.items()}
        yield pa.record_batch({"dimension": np.arange(len(partitioned)), **bounds})


def _compute_cell_boundaries(
    minimum: int, maximum: int, inner_range: Sequence[int], n_cells: int
) -> list[int]:
    low, high = (min(max(quantile, minimum), maximum) for quantile in inner_range)
    inner = (low + (high - low) * step // (n_cells - 2) for step in range(n_cells - 1))
    return [minimum, *inner, maximum + 1]
