import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from feedlake.operators import partitioning, skew
from feedlake.operators.skew import (
    OrderedGroups,
    semi_join,
    salted_lookup,
    adaptive_lookup,
    bloom_prefilter,
    with_aggregates,
    anti_join_aggregated,
)
from tests.comparing import assert_same_rows, rows_of
from tests.expected import group

pytestmark = pytest.mark.usefixtures("distributed")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates and a third have a null key."""
    return spark.range(0, 30_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 4 + id % 2 * id END AS key",
        "if(id % 3 = 0, 0, id) AS id",
    )


@pytest.fixture
def names(spark):
    return spark.range(1_000).selectExpr("id AS key", "string(id) AS name")


def test_salted_lookup_matches_left_join_and_splits_hot_keys(skewed, names):
    joined_df = salted_lookup(skewed, names, ["key"], ["id"])
    actual = rows_of(joined_df.withColumn("task", spark_partition_id()))
    assert_same_rows(
        actual, rows_of(skewed.join(names, "key", "left")), ignore=["task"]
    )
    for key in (7, None):
        rows_by_partition = group(
            (row for row in actual if row["key"] == key), lambda row: row["task"]
        )
        assert max(map(len, rows_by_partition.values())) < 5_000


def test_salted_lookup_is_correct_when_only_some_hot_keys_are_salted(
    skewed, names, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEYS", 1)
    actual_df = salted_lookup(skewed, names, ["key"], ["id"])
    assert_same_rows(rows_of(actual_df), rows_of(skewed.join(names, "key", "left")))


def test_adaptive_lookup_joins_table_above_broadcast_threshold(
    skewed, names, monkeypatch
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 100)
    actual_df = adaptive_lookup(skewed, names, ["key"], ["id"])
    assert_same_rows(rows_of(actual_df), rows_of(skewed.join(names, "key", "left")))


def test_with_aggregates_matches_window_and_keeps_hot_key_distributed(skewed):
    result_df = with_aggregates(skewed, ["key"], [F.max("id").alias("top")], ["id"])
    actual = rows_of(result_df.withColumn("task", spark_partition_id()))
    expected_df = skewed.selectExpr(
        "*", "nvl2(key, max(id) OVER (PARTITION BY key), NULL) AS top"
    )
    assert_same_rows(actual, rows_of(expected_df), ignore=["task"])
    assert len({row["task"] for row in actual if row["key"] == 7}) > 2


@pytest.mark.parametrize("limit", [0, partitioning.BROADCAST_BYTES])
def test_semi_join_is_correct_with_and_without_broadcast(
    skewed, names, monkeypatch, limit
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", limit)
    actual_df = semi_join(skewed, names.union(names), ["key"])
    assert_same_rows(rows_of(actual_df), rows_of(skewed.join(names, "key", "semi")))


def test_anti_join_aggregated_matches_left_anti_join(skewed, names):
    counts_df = skewed.groupBy("key").count()
    unmatched_df = anti_join_aggregated(counts_df, names.union(names), ["key"])
    assert_same_rows(
        rows_of(unmatched_df), rows_of(counts_df.join(names, "key", "left_anti"))
    )


def test_lag_and_running_sum_span_partition_boundaries(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 7)) AS key",
        "id",
        "if(id % 1100 = 2, id, NULL) AS mark",
    )
    ordered = OrderedGroups.of(df, ["key"], ["id"])
    hot_key_df = ordered.rows.withColumn("task", spark_partition_id()).filter(
        "key = 'hot'"
    )
    assert hot_key_df.select("task").distinct().count() >= 3

    actual = ordered.with_previous("previous", col("mark")).with_running_sum(
        "total", col("id")
    )

    window = "OVER (PARTITION BY key ORDER BY id)"
    expected_df = df.selectExpr(
        "*",
        f"lag(mark) IGNORE NULLS {window} AS previous",
        f"sum(id) {window} AS total",
    )
    assert_same_rows(rows_of(actual.rows), rows_of(expected_df))


@pytest.mark.parametrize(
    ("n_words", "most_others"), [(1, 9_000), (256, 180), (2**21, 0)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, n_words, most_others
):
    monkeypatch.setattr(skew, "FILTER_WORDS", n_words)
    df = spark.range(10_000).selectExpr("id", "concat('key ', id) AS key")
    candidate_ids = [
        row.id for row in bloom_prefilter(df, df.filter("id < 1000"), ["key"]).collect()
    ]
    assert sorted(candidate_ids)[:1_000] == list(range(1_000))
    assert len(candidate_ids) <= 1_000 + most_others
    assert bloom_prefilter(df, df.limit(0), ["key"]).isEmpty()
