import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from feedlake.llm import queries, tokens
from feedlake.llm.lattice import suffix_array
from feedlake.llm.merging import BpeMerger
from feedlake.llm.tokens import SentencePieces
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_clashing_columns,
    generate_text,
    sample,
    add_conflicting_columns,
)
from tests.rows import evaluate_expression


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return SentencePieceProcessor(model_proto=tokenizer.model)


@pytest.fixture(scope="module")
def hard_texts(library):
    rng = random.Random(7)
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
    alphabet = [*"aaeth  \n\r.=-é漢😀\U0010ffff", "    "]
    return [
        *EDGE_CASE_TEXTS,
        *(unit * count + "x" for unit in " =a" for count in range(70)),
        *("".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(1_500)),
        *("".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(1_500)),
        " " * 70_001 + "x",
        "ab" * 40_000,
        generate_text(1, 20_000).replace(" ", ""),
        generate_text(2, 50_000),
    ]


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 9))
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth):
    prefixes = [
        symbols[start : start + depth]
        for start in suffix_array(np.array(symbols), depth)
    ]
    assert prefixes == sorted(
        symbols[start : start + depth] for start in range(len(symbols))
    )


def test_token_ids_match_sentencepiece(spark, tokenizer, library, hard_texts):
    actual = evaluate_expression(spark, tokenizer.encode("value"), hard_texts)
    assert actual == library.encode([text or "" for text in hard_texts])


def test_token_counts_match_sentencepiece(spark, tokenizer, library, hard_texts):
    actual = evaluate_expression(spark, tokenizer.count("value"), hard_texts)
    assert actual == [len(library.encode(text or "")) for text in hard_texts]


@pytest.mark.parametrize(
    "unit", ["=", " ", "ab", "abc", "-=", " " * 37 + "x", "letters"]
)
def test_long_pre_tokens_are_counted_in_few_merge_rounds(
    tokenizer, library, unit, monkeypatch
):
    text = (
        generate_text(3, 11_000).replace(" ", "")
        if unit == "letters"
        else unit * (60_001 // len(unit))
    )
    rounds, original_choose = [], BpeMerger._choose
    monkeypatch.setattr(
        BpeMerger, "_choose", lambda *args: rounds.append(1) or original_choose(*args)
    )
    monkeypatch.delattr(tokens, "lattice_of")
    counts = tokens._PreTokenCache(tokenizer.model, tokens._segment_with_merges).count(
        pa.array([text])
    )
    assert counts.to_pylist() == [len(library.encode(text))]
    assert len(rounds) < 60


@pytest.mark.parametrize("n_ranks", [1, 3, 50, 30_000])
def test_runs_and_early_merges_match_sentencepiece_with_random_ranks(
    tokenizer, n_ranks
):
    rng = random.Random(n_ranks)
    proto = ModelProto.FromString(tokenizer.model)
    for piece in proto.pieces:
        piece.score = -rng.randrange(n_ranks)
    model = proto.SerializeToString()
    units = [*" =-*#./_aelox", "in", "ha", "the"]
    texts = [
        "".join(
            unit * rng.choice([1, 2, 3, rng.randrange(90)]) for unit in sampled_units
        )
        for sampled_units in (rng.choices(units, k=8) for _ in range(1_500))
    ]
    actual = tokens._PreTokenCache(model, tokens._segment_with_merges).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=model).encode(texts)


def test_duplicate_rows_get_identical_tokens_and_preserve_columns(
    spark, tokenizer, library
):
    input_df = add_conflicting_columns(documents(spark, ["the same words"]))
    columns = {"ids": tokenizer.encode("text"), "n_tokens": tokenizer.count("text")}
    rows = rows_of(
        input_df.union(input_df).union(input_df).coalesce(2).withColumns(columns)
    )
    expected = library.encode("the same words")
    assert [(row["ids"], row["n_tokens"]) for row in rows] == [
        (expected, len(expected))
    ] * 3
    assert all(map(has_clashing_columns, rows))


def test_encode_decode_round_trip(spark, tokenizer, hard_texts):
    actual = evaluate_expression(
        spark, tokenizer.decode(tokenizer.encode("value")), hard_texts
    )
    assert actual == [(text or "").replace("\u2581", " ") for text in hard_texts]
    checked_rows = evaluate_expression(
        spark, tokenizer.encode_checked("value"), [None, " a  b", "a\u2581b"]
    )
    assert [row["round_trip"] for row in checked_rows] == [True, True, False]


def test_decode_handles_special_null_and_out_of_range_ids(spark, tokenizer, library):
    the_id, space_id, invalid_byte_id = map(
        library.piece_to_id, ["\u2581the", "<0x20>", "<0xFF>"]
    )
    in_vocab_lists = [
        [],
        [1, the_id, 2, the_id],
        [space_id, the_id],
        [0, the_id],
        [the_id, invalid_byte_id, the_id],
        [1, 2],
    ]
    id_lists = [*in_vocab_lists, None, [None, -1, 10**6]]
    actual = evaluate_expression(
        spark, tokenizer.decode("value"), id_lists, "array<int>"
    )
    assert actual == [
        *map(library.decode, in_vocab_lists),
        "",
        library.decode([0, 0, 0]),
    ]


@pytest.mark.parametrize(
    "segment", [tokens._segment_with_lattice, tokens._segment_with_merges]
)
def test_encoding_matches_sentencepiece_with_tied_unordered_ranks_and_full_cache(
    tokenizer, hard_texts, segment, monkeypatch
):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 20_000)
    rng = random.Random(8)
    proto = ModelProto.FromString(tokenizer.model)
    for piece in proto.pieces:
        piece.score = -rng.randrange(20)
    model = proto.SerializeToString()
    cache = tokens._PreTokenCache(model, segment)
    reference = SentencePieceProcessor(model_proto=model)
    for start in range(1, 3_000, 200):
        texts = hard_texts[start : start + 200]
        assert cache.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_handles_batches_without_tokens_and_invalid_utf8(spark, tokenizer, library):
    columns = tokenizer.count("text"), tokenizer.decode(tokenizer.encode("text"))
    assert documents(spark, []).select(*columns).collect() == []
    assert documents(spark, [None, ""]).select(*columns).collect() == [(0, "")] * 2
    invalid_utf8_df = spark.range(1).select(
        tokenizer.encode(unhex(lit("61FF")).cast("string"))
    )
    assert invalid_utf8_df.first()[0] == library.encode("a\ufffd")


def test_load_rejects_non_bpe_model(tokenizer, tmp_path):
    proto = ModelProto.FromString(tokenizer.model)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="byte-pair"):
        SentencePieces.load(tmp_path / "other.model")


def test_sample_data_token_ids_and_counts_match_sentencepiece(spark, tables, library):
    texts = {row["doc_id"]: row["text"] for row in sample(tables)}
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    encoded = rows_of(queries.piece_encoding(spark, f"{tables}/sf0.01"))
    assert {row["doc_id"]: row["token_ids"] for row in encoded} == expected
    assert all(row["round_trip"] for row in encoded)
    assert sorted(queries.token_counts(spark, f"{tables}/sf0.01").collect()) == sorted(
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 4_096)
        for doc_id, ids in expected.items()
    )
