import itertools
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from feedlake.llm import queries
from feedlake.llm.packing import (
    DEFAULT_SHAPE,
    BatchShape,
    collate,
    optimal_boundaries,
    pack_sequences,
)
from tests.comparing import assert_same_rows, rows_of
from tests.expected import group
from tests.llm.corpus import has_clashing_columns, sample, add_conflicting_columns
from tests.rows import make_df

BATCH_SHAPE = BatchShape(max_length=50, n_buckets=4, token_budget=200)


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(x for x in boundaries if x >= length) for length, n in histogram.items()
    )


def assert_valid_packing(rows, shape):
    batches = group(rows, lambda row: row["batch_id"])
    assert sorted(batches) == list(range(len(batches)))
    boundaries = sorted({row["padded_length"] for row in rows})
    partial_batch_lengths = []
    for batch in batches.values():
        (padded_length,) = {row["padded_length"] for row in batch}
        assert sorted(row["slot"] for row in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= shape.token_budget
        partial_batch_lengths += [padded_length] * (
            len(batch) < shape.token_budget // padded_length
        )
    assert (
        len(partial_batch_lengths) == len(set(partial_batch_lengths))
        and len(boundaries) <= shape.n_buckets
    )
    for row in rows:
        assert boundaries[row["bucket"]] == min(
            x for x in boundaries if x >= row["length"]
        )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = itertools.combinations(shorter, min(n_buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*candidate, longest])
        for candidate in candidates
    )


@pytest.mark.usefixtures("distributed")
def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(4)
    token_counts = [(i, 17 if i % 3 == 0 else rng.randrange(120)) for i in range(900)]
    token_counts += [(900, None), (901, -1), (902, 5_001), (None, 3), (7, 9), (7, 9)]
    documents_df = add_conflicting_columns(
        make_df(spark, "doc_id bigint, n int, slot string", token_counts)
    )

    rows = rows_of(pack_sequences(documents_df, "n", shape=BATCH_SHAPE))

    assert_valid_packing(rows, BATCH_SHAPE)
    assert all(map(has_clashing_columns, rows))
    expected = [
        (doc_id, start, max(min((n or 0) - start, 50), 0))
        for doc_id, n in token_counts
        for start in range(0, max(n or 0, 1), 50)
    ]
    actual = [(row["doc_id"], row["token_start"], row["length"]) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_same_rows(
        rows_of(pack_sequences(documents_df.repartition(5), "n", shape=BATCH_SHAPE)),
        rows,
    )


def test_pack_sequences_minimizes_padding(spark):
    rng = random.Random(5)
    token_counts = [(i, int(rng.paretovariate(0.7)) % 120 + 1) for i in range(400)]
    rows = rows_of(
        pack_sequences(
            make_df(spark, "doc_id bigint, n int", token_counts), "n", shape=BATCH_SHAPE
        )
    )
    histogram = Counter(
        min(n - start, 50) for _, n in token_counts for start in range(0, n, 50)
    )
    *shorter, longest = sorted(histogram)
    candidates = itertools.combinations(shorter, BATCH_SHAPE.n_buckets - 1)
    min_padded_tokens = min(
        count_padded_tokens(histogram, [*candidate, longest])
        for candidate in candidates
    )
    assert sum(row["padded_length"] for row in rows) == min_padded_tokens


def test_columns_are_resolved_and_overwritten_case_insensitively(spark):
    documents_df = make_df(
        spark, "DOC_ID bigint, IDS array<int>, Length string", [(1, [7] * 52, "x")]
    )
    packed_df = pack_sequences(documents_df, "ids", shape=BATCH_SHAPE)
    assert sorted(packed_df.select("length", "IDS").collect()) == [
        (2, [7] * 2),
        (50, [7] * 50),
    ]


def test_skewed_sequence_lengths_yield_balanced_partitions(spark, distributed):
    documents_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 100 = 0, 4000, 1) AS n"
    )
    by_partition = (
        pack_sequences(documents_df, "n")
        .withColumn("task", spark_partition_id())
        .groupBy("task")
    )
    _, n_rows, n_tokens = zip(
        *by_partition.agg(count("slot"), F.sum("length")).collect()
    )
    assert max(n_rows) < 0.3 * sum(n_rows)
    assert max(n_tokens) < 0.3 * sum(n_tokens)


def test_token_arrays_are_split_and_collated_into_padded_batches(spark):
    arrays = [(1, list(range(1, 121))), (2, [7] * 19), (3, None), (4, [])]
    documents_df = make_df(spark, "doc_id bigint, ids array<int>", arrays)
    batches = rows_of(
        collate(
            pack_sequences(documents_df, "ids", shape=BatchShape(50, 2, 200)), "ids"
        )
    )
    assert {row["padded_length"]: sorted(row["input_ids"]) for row in batches} == {
        20: [[0] * 20, [0] * 20, [7] * 19 + [0], list(range(101, 121))],
        50: [list(range(1, 51)), list(range(51, 101))],
    }


def test_handles_empty_input_and_rejects_invalid_batch_shape(spark):
    assert pack_sequences(make_df(spark, "doc_id bigint, n int", []), "n").isEmpty()
    with pytest.raises(ValueError):
        BatchShape(max_length=10, token_budget=9)


def test_sample_data_packs_with_low_padding_overhead(spark, tables):
    rows = rows_of(queries.length_batches(spark, f"{tables}/sf0.01"))
    assert_valid_packing(rows, DEFAULT_SHAPE)
    chunks_by_doc = group(rows, lambda row: row["doc_id"])
    assert len(chunks_by_doc) == len(sample(tables))
    assert all(
        sum(row["length"] for row in chunks) == chunks[0]["n_tokens"]
        for chunks in chunks_by_doc.values()
    )
    assert sum(row["padded_length"] for row in rows) < 1.15 * sum(
        row["length"] for row in rows
    )
