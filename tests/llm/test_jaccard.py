import itertools
import random

import pytest
from pyspark.sql import functions as F

from feedlake.llm import jaccard, queries
from feedlake.llm.jaccard import JaccardJoin, drop_near_duplicates
from feedlake.llm.shingles import symmetric_difference_lower_bound, shingle_set
from feedlake.operators import skew
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    has_clashing_columns,
    find_similar_pairs,
    generate_text,
    sample,
    build_shingles,
    add_conflicting_columns,
)
from tests.rows import make_df


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choice([[], ["new"], ["other"]])
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate near-duplicates with and without their original, edit chains, and texts sharing a prefix."""
    rng = random.Random(9)
    texts = EDGE_CASE_TEXTS * 2 + [
        "Word",
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        generate_text(1, 30_000),
    ]
    texts += [apply_random_edits(texts[-1], rng, 50)]
    for seed in range(12):
        original = generate_text(seed, rng.randrange(20, 120))
        texts += [
            apply_random_edits(original, rng, rng.randint(seed % 2, 4))
            for _ in range(25)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    texts += [f"{generate_text(50, 60)} {generate_text(100 + i, i)}" for i in range(40)]
    texts += [" ".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("distributed")
@pytest.mark.parametrize("words, percent", [(4, 85), (2, 50)])
def test_links_and_components_match_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard, "TILE_SETS", 7)
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 5)
    texts = make_near_duplicate_texts()
    shingles = {i: build_shingles(text, words) for i, text in enumerate(texts)}

    join = JaccardJoin.of(
        add_conflicting_columns(documents(spark, texts)), words, percent
    )

    components = find_connected_components(shingles, percent)
    assert sorted(join.components().collect()) == [
        (i, len(shingles[i]), components[i]) for i in shingles
    ]
    canonical_ids = {frozenset(shingles[i]): i for i in reversed(shingles)}.values()
    actual = sorted((row[:2], row.overlap) for row in join.links().collect())
    assert actual == sorted(
        find_similar_pairs({i: shingles[i] for i in canonical_ids}, percent).items()
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each verification step."""
    counts = []
    original_verified = JaccardJoin._verified

    def verified_spy(self, pairs_df):
        counts.append(pairs_df.distinct().count())
        return original_verified(self, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", verified_spy)
    return counts


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(spark, compared):
    rng = random.Random(10)
    original = generate_text(3, 200)
    texts = [apply_random_edits(original, rng, 1) + f" {i}" for i in range(1_500)]
    components_df = JaccardJoin.of(documents(spark, texts)).components()
    assert {row["component_id"] for row in rows_of(components_df)} == {0}
    assert sum(compared) < 30 * len(texts)


def test_templated_pages_yield_few_candidate_pairs_and_balanced_fragments(
    spark, compared
):
    rng = random.Random(11)
    words = generate_text(5, 400).split()
    texts = []
    for _ in range(1_000):
        words[10::20] = rng.choices("0123456789", k=20)
        texts.append(" ".join(words))
    texts.append(apply_random_edits(texts[7], rng, 3))

    join = JaccardJoin.of(documents(spark, texts), words=4, percent=85)

    duplicates_df = (
        join.components().filter("id != component_id").select("id", "component_id")
    )
    assert duplicates_df.collect() == [(1_000, 7)]
    assert sum(compared) < 20 * len(texts)
    postings = dict(
        join.segments.groupBy("fragment").agg(F.sum(F.size("weights"))).collect()
    )
    assert max(postings.values()) < 1.5 * sum(postings.values()) / jaccard.N_FRAGMENTS


def test_parity_bound_never_exceeds_symmetric_difference(spark):
    words = [f"w{i}" for i in range(40_000)]
    sizes = (0, 1, 60, 63, 64, 70, 127, 128, 500, 520, 17_000, 17_100, 40_000)
    documents_df = documents(spark, [" ".join(words[:size]) for size in sizes]).orderBy(
        "doc_id"
    )
    parities = [
        row[0]
        for row in documents_df.select(shingle_set("text", 1)["parities"]).collect()
    ]
    pairs = itertools.product(zip(sizes, parities, strict=True), repeat=2)
    rows = [(abs(m - n), left, right) for (m, left), (n, right) in pairs]
    pairs_df = make_df(spark, "actual int, a array<bigint>, b array<bigint>", rows)
    for actual, bound in pairs_df.select(
        "actual", symmetric_difference_lower_bound(pairs_df.a, pairs_df.b)
    ).collect():
        assert bound <= actual and bound % 2 == actual % 2
        assert bound >= actual / 2 or actual > 20


def test_link_counts_include_exact_duplicates(spark):
    texts = ["a b c d"] * 2 + ["a b c d e", "a b c d e f", "x", "", ""]
    counts_df = JaccardJoin.of(documents(spark, texts), words=1).link_counts()
    assert [n_links for _, n_links in sorted(counts_df.collect())] == [
        2,
        2,
        3,
        1,
        0,
        0,
        0,
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    words = generate_text(4, 14).split()
    full_text, above_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:12], words[3:])
    )
    rows = [
        (3, full_text),
        (3, full_text),
        (5, above_threshold),
        (6, below_threshold),
        (7, full_text.upper()),
    ]
    rows += [
        (8, None),
        (9, None),
        (None, full_text),
        (10, "one text"),
        (10, "another text"),
    ]
    input_df = add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    deduplicated = rows_of(drop_near_duplicates(input_df))
    assert sorted((row["doc_id"] for row in deduplicated), key=str) == [
        10,
        3,
        6,
        8,
        9,
        None,
    ]
    assert all(map(has_clashing_columns, deduplicated))


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        JaccardJoin.of(documents(spark, []), percent=0)


def test_sample_data_components_match_brute_force(spark, tables):
    shingles = {row["doc_id"]: build_shingles(row["text"], 4) for row in sample(tables)}
    components = find_connected_components(shingles, 85)
    actual = queries.near_duplicate_groups(spark, f"{tables}/sf0.01").collect()
    assert sorted(actual) == sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )
