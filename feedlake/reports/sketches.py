"""Approximate aggregates from mergeable sketches, which avoid the full shuffle of exact ones."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from feedlake.functions.dates import local_date
from feedlake.functions.text import word_count
from feedlake.settings import LOCAL_TIMEZONE

# 2^14 HyperLogLog registers give a standard error of 0.8%; small groups are nearly exact.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch of this size is off by at most 3.5 / 32768, about 0.01%, of the total.
_MAX_TRACKED_PHRASES = 20_000

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def distinct_links(entries: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Compute exact row counts and approximate distinct link counts in a single scan.

    Results are reported at the 'feed', 'day' and 'all' levels.
    """
    # The HLL sketch ignores empty strings, so hash the links to have those counted too.
    link_hash = when(isnotnull("link"), xxhash64("link"))
    feed_day_sketches = entries.groupBy(
        "feed_url", local_date("fetched_at", timezone).alias("day")
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(link_hash, _HLL_LG_CONFIG_K).alias("sketch"),
    )
    levels_sql = "stack(3, 'feed', feed_url, 'day', string(day), 'all', '')"
    return (
        feed_day_sketches.selectExpr(
            f"{levels_sql} AS (group_level, group_name)", "n_rows", "sketch"
        )
        .groupBy("group_level", "group_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_links"),
        )
    )


def length_quantiles(
    landing: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate word count percentiles per batch, with the exact article count and max length."""
    probabilities = [percentile / 100 for percentile in percentiles]
    batch_stats = (
        landing.dropna(subset=["content"])
        .select("extraction_date", word_count("content").alias("length"))
        .groupBy("extraction_date")
        .agg(
            count("*").alias("n_articles"),
            F.max("length").alias("max_length"),
            percentile_approx("length", probabilities, _QUANTILE_ACCURACY).alias(
                "lengths"
            ),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "lengths"))
    return batch_stats.select("*", quantiles.alias("pct", "approx_length")).select(
        "extraction_date", "pct", "n_articles", "max_length", "approx_length"
    )


def frequent_phrases(phrases: DataFrame, min_share: float = 0.00075) -> DataFrame:
    """Return the phrases estimated to make up at least `min_share` of all `n_total` occurrences.

    The default is further from both 0.05% and 0.1% than the sketch's error bound, so every phrase
    above 0.1% is reported and none below 0.05% is.
    """
    partial_sketches = (
        phrases.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .select("merge_group", explode("phrases").alias("phrase"))
        .groupBy("merge_group")
        .agg(
            count("*").alias("n_phrases"),
            expr(f"approx_top_k_accumulate(phrase, {_MAX_TRACKED_PHRASES})").alias(
                "sketch"
            ),
        )
    )
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_PHRASES})"
    n_candidates = min(2 * math.ceil(1 / min_share), _MAX_TRACKED_PHRASES)
    # Group by a constant so that empty input yields no rows; a global aggregate would produce a
    # merged sketch with no item type.
    top_k = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n_phrases").alias("n_total"),
        expr(f"approx_top_k_estimate({combine_sql}, {n_candidates})").alias("top"),
    )
    estimates = top_k.select(inline("top").alias("phrase", "approx_count"), "n_total")
    return estimates.filter(col("approx_count") >= col("n_total") * min_share)
