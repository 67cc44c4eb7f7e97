"""Measure overlap between cleaning filters and how filter order affects removal attribution.

Each text is scanned once to compute its statistics. Each document is then reduced to its *failure
pattern*, a bitmask of the filters it fails. Spark counts documents per group and pattern, and this
small aggregate is enough to derive each filter's effect at every step of every filter order.
"""

import itertools
import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    sha2,
    struct,
    unhex,
)

from feedlake.llm.columns import (
    aside,
    restore_columns,
    stash_columns,
    resolve_column_name,
)
from feedlake.llm.transducer import STATISTICS, SYMBOLS, text_statistics
from feedlake.operators.skew import with_aggregates
from feedlake.session import write_down

# Maps each filter name to a SQL predicate on document statistics that is true on failure.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}

# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, own: int, earlier: int>>"
_PAIRS_SCHEMA = "array<struct<filter: string, other: string, own: int, others: int>>"


def compute_document_stats(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    symbols: str = SYMBOLS,
) -> DataFrame:
    """Replace the text column with `STATISTICS` and `is_copy`, computed on the untruncated text.

    `is_copy` is true if any row with a smaller `key` has identical text. Duplicate rows therefore
    get the same result, and a row with a null key is never flagged and never causes another row to
    be flagged. Null text is treated as empty, and empty input gives empty output. Other columns are
    preserved unless an output column of the same name overwrites them. Text is never shuffled.
    """
    stats_df = stash_columns(
        documents,
        id=col(key),
        digest=unhex(sha2(coalesce(text, lit("")), 256)),
        statistics=text_statistics(text, symbols),
    )
    materialized_df = write_down(
        stats_df.drop(aside(resolve_column_name(documents, text)))
    )
    first_id_df = with_aggregates(
        materialized_df, ["digest"], [F.min("id").alias("first_id")], ["id"]
    )
    flagged_df = first_id_df.selectExpr(
        "*", "statistics.*", "(id > first_id) IS TRUE AS is_copy"
    )
    return restore_columns(flagged_df, *STATISTICS, "is_copy")


@dataclass(frozen=True)
class FilterAudit:
    """Failure pattern counts from which all reports are derived without rescanning the corpus.

    Attributes:
        filters: filter names. A filter's index here is its bit position in a pattern.
        tallies: names of the document categories that are also counted separately.
        parts: one row per group (`part`), with up to 2**7 `patterns` and their counts.
    """

    filters: tuple[str, ...]
    tallies: tuple[str, ...]
    parts: DataFrame

    @classmethod
    def of(
        cls,
        stats_df: DataFrame,
        group_col: str = "source",
        filters: Mapping[str, str] = FILTERS,
        tallies: Mapping[str, str] | None = None,
    ) -> "FilterAudit":
        """Count failure patterns per group. `filters` and `tallies` map names to SQL predicates.

        All rows are counted, including duplicates. A null predicate is treated as false, a null
        `group_col` value is treated as '', and empty input produces no groups.
        """
        if not 0 < len(filters) <= MAX_FILTERS:
            raise ValueError(f"there must be from 1 to {MAX_FILTERS} filters")
        tallies = tallies or {}
        bit_exprs = (
            f"if({predicate}, {1 << i}, 0)"
            for i, predicate in enumerate(filters.values())
        )
        counts = array(
            count("*"), *(count_if(expr(predicate)) for predicate in tallies.values())
        )
        patterns_df = stats_df.groupBy(
            coalesce(col(group_col).cast("string"), lit("")).alias("part"),
            expr(" | ".join(bit_exprs)).alias("failed"),
        ).agg(counts.alias("counts"))
        pattern_list = collect_list(struct("failed", "counts")).alias("patterns")
        return cls(
            tuple(filters),
            tuple(tallies),
            write_down(patterns_df.groupBy("part").agg(pattern_list)),
        )

    def steps(self) -> DataFrame:
        """Return one row per `part`, `filter_order` and 1-based `step`, including zero counts.

        `filter` is the filter applied at the step. `kept` counts the documents remaining after the
        step and `removed` those it drops. `redundant` counts documents that fail the filter but
        were dropped earlier, and `unique_fails` those that fail only this filter. Each tally column
        counts the removed documents in its category. `shapley` is the filter's removal count summed
        over all filter orders (an unnormalized Shapley value).
        """
        steps = [
            {"filter_order": "".join(order), "step": i + 1, "filter": name}
            | {"own": self._bits(name), "earlier": self._bits(*order[:i])}
            for order in itertools.permutations(self.filters)
            for i, name in enumerate(order)
        ]
        is_removed = "p.failed & (earlier | own) = own"
        # Among the filters a document fails, each comes first in the same number of permutations.
        n_orders = f"({math.factorial(len(self.filters))} DIV bit_count(p.failed))"
        return self._with_each(steps, _STEPS_SCHEMA).select(
            *("part", "filter_order", "step"),
            _sum_where("p.failed & (earlier | own) = 0").alias("kept"),
            _sum_where(is_removed).alias("removed"),
            _sum_where("p.failed & own != 0 AND p.failed & earlier != 0").alias(
                "redundant"
            ),
            _sum_where("p.failed = own").alias("unique_fails"),
            *(
                _sum_where(is_removed, f"p.counts[{i}]").alias(name)
                for i, name in enumerate(self.tallies, 1)
            ),
            _sum_where("p.failed & own != 0", f"p.counts[0] * {n_orders}").alias(
                "shapley"
            ),
            "filter",
        )

    def overlaps(self) -> DataFrame:
        """Per `part`, count documents failing `filter` (`n_failed`) and also `other` (`n_shared`)."""
        pairs = [
            {
                "filter": name,
                "other": other,
                "own": self._bits(name),
                "others": self._bits(other),
            }
            for name, other in itertools.permutations(self.filters, 2)
        ]
        return self._with_each(pairs, _PAIRS_SCHEMA).select(
            *("part", "filter", "other"),
            _sum_where("p.failed & own != 0").alias("n_failed"),
            _sum_where("p.failed & own != 0 AND p.failed & others != 0").alias(
                "n_shared"
            ),
        )

    def _bits(self, *names: str) -> int:
        return sum(1 << self.filters.index(name) for name in names)

    def _with_each(self, records: list[dict], schema: str) -> DataFrame:
        return self.parts.select(
            "*", inline(from_json(lit(json.dumps(records)), schema))
        )


def _sum_where(predicate: str, value_sql: str = "p.counts[0]") -> Column:
    """Sum `value_sql` over the group's patterns, bound to `p`, that satisfy `predicate`."""
    return expr(
        f"aggregate(patterns, 0L, (total, p) -> total + if({predicate}, {value_sql}, 0))"
    )
