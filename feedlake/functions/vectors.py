"""Vector arithmetic on fixed-size `array<double>` columns.

Expressions are unrolled over all dimensions. Unlike `zip_with` and `aggregate`, they compile to
straight-line code, and vector sums become scalar sums that Spark pre-aggregates before a shuffle.
"""

import itertools
import json
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    expr,
    forall,
    lit,
    sqrt,
)


def _build_array(template: str, size: int) -> Column:
    return expr("array(" + ", ".join(template.format(i=i) for i in range(size)) + ")")


def _sum_over_dimensions(template: str, size: int) -> Column:
    return expr(balanced_sum_sql(template.format(i=i) for i in range(size)))


def balanced_sum_sql(terms: Iterable[str]) -> str:
    """Build a SQL sum, parenthesized to keep the expression tree shallow for hundreds of terms."""
    return " + ".join(
        f"({' + '.join(group)})" for group in itertools.batched(terms, 32)
    )


def vector_literal(values: Iterable[float]) -> Column:
    """Build an `array<double>` literal."""
    return expr("array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")")


def is_finite(number: Column) -> Column:
    """Return whether a double is not null, infinite or NaN (Spark orders NaN above infinity)."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def is_valid_vector(vector: str, size: int) -> Column:
    """Return whether the vector has exactly `size` elements, all finite."""
    return (array_size(vector) == size) & forall(vector, is_finite)


def is_nonzero(vector: str) -> Column:
    """Return whether any element is nonzero."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two vectors."""
    return _sum_over_dimensions(f"`{left}`[{{i}}] * `{right}`[{{i}}]", size)


def norm(vector: str, size: int) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return sqrt(dot(vector, vector, size))


def distance(left: str, right: str, size: int) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return sqrt(
        _sum_over_dimensions(f"pow(`{left}`[{{i}}] - `{right}`[{{i}}], 2)", size)
    )


def project(vector: str, axes: np.ndarray) -> Column:
    """Compute the dot product of the vector with each row of a constant matrix."""
    matrix_sql = f"from_json('{json.dumps(axes.tolist())}', 'array<array<double>>')"
    dot_sql = balanced_sum_sql(f"axis[{i}] * v[{i}]" for i in range(axes.shape[1]))
    return expr(
        f"transform(array(`{vector}`), v -> transform({matrix_sql}, axis -> {dot_sql}))[0]"
    )


def divide(vector: str, divisor: str, size: int) -> Column:
    """Divide each element of the vector by a numeric column."""
    return _build_array(f"`{vector}`[{{i}}] / `{divisor}`", size)


def vector_sum(vector: str, size: int, weight: str | None = None) -> Column:
    """Aggregate function: return the element-wise sum of a group's vectors, optionally weighted."""
    weight_sql = f" * `{weight}`" if weight else ""
    return _build_array(f"sum(`{vector}`[{{i}}]{weight_sql})", size)


def vector_mean(vector: str, size: int) -> Column:
    """Aggregate function: return the element-wise mean of a group's vectors."""
    return _build_array(f"avg(`{vector}`[{{i}}])", size)
