"""Helpers that avoid re-evaluating or rebuilding expensive expressions.

Catalyst inlines an expression wherever it is referenced: into lambdas, where it then runs once
per array element, and into filters, which are pushed down to the scan.
"""

import functools
from collections.abc import Callable, Hashable

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, explode_outer, get, transform

ColumnOrName = Column | str


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` as a top-level column that downstream filters and projections cannot inline."""
    return explode_outer(array(value))


def reusable[**P](build: Callable[P, Column]) -> Callable[P, Column]:
    """Memoize an expression builder by SparkContext and arguments.

    Building a large expression takes thousands of JVM calls, repeated for every micro-batch.
    """

    @functools.lru_cache(maxsize=32)
    def cached_build(
        context: SparkContext, *args: P.args, **kwargs: P.kwargs
    ) -> Column:
        return build(*args, **kwargs)

    @functools.wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Column:
        if all(isinstance(value, Hashable) for value in (*args, *kwargs.values())):
            return cached_build(SparkSession.active().sparkContext, *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper
