"""Tests for learning term vectors. The vocabulary is synthetic."""

import random
import re

import numpy as np
import pytest

from feedlake.models import term_vectors
from feedlake.operators import partitioning
from feedlake.schemas import TERMS_SCHEMA
from feedlake.session import write_down
from tests.comparing import rows_of
from tests.rows import make_df


@pytest.mark.usefixtures("distributed")
def test_vocabulary_above_broadcast_threshold_shuffles_only_rare_terms(
    spark, monkeypatch, capsys
):
    rng = random.Random(21)
    words = [f"wug{n}" for n in range(80)]
    weights = [1 / (n + 1) for n in range(80)]
    texts = [" ".join(rng.choices(words, weights, k=20)) for _ in range(60)] + [
        "",
        None,
        "x",
    ]
    articles_df = make_df(spark, "table_id bigint, content string", enumerate(texts))

    def learn_vectors():
        vectors_df = term_vectors.learn_term_vectors(
            articles_df, make_df(spark, TERMS_SCHEMA, [("wug0",)]), 4
        )
        rows = rows_of(vectors_df.sort("term"))
        vectors = np.array([row.pop("vector") for row in rows])
        return rows, vectors @ vectors.T

    def write_down_spy(df):
        df.explain()
        return write_down(df)

    expected_terms, expected_cosines = learn_vectors()
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(term_vectors, "write_down", write_down_spy)
    terms, cosines = learn_vectors()

    assert terms == expected_terms and len(terms) > 60
    assert np.allclose(cosines, expected_cosines, rtol=0, atol=1e-9)
    join_strategies = re.findall(
        r"(\w+Join) \[term#\d+\], \[term#\d+\], Inner", capsys.readouterr().out
    )
    assert set(join_strategies) == {"BroadcastHashJoin", "SortMergeJoin"}
