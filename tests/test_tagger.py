"""Tests for contextual part-of-speech tagging. Sentences and out-of-vocabulary words are synthetic."""

import itertools
import random
import re

import pytest

from feedlake.functions.viterbi import viterbi_decode
from feedlake.models.tagger import (
    ContextTagger,
    evaluate_tags,
    tagger_table,
    train_tagger,
)
from feedlake.operators import partitioning
from feedlake.operators.terms import tokenize_articles
from feedlake.session import write_down
from tests.comparing import rows_of
from tests.rows import evaluate_expression, make_df

WORDS_BY_TAG = {
    "DET": "the a",
    "NOUN": "dog cat road mill barn",
    "ADJ": "old red foolish",
    "VERB": "saw took painted",
    "ADV": "soon gladly",
    "PROPN": "ada bo",
}


def articles(spark, texts):
    return make_df(spark, "table_id bigint, content string", enumerate(texts))


@pytest.fixture(scope="module")
def tagger(spark, tmp_path_factory):
    rng = random.Random(14)

    def make_sentence():
        tags = rng.choice(
            ["DET NOUN VERB DET ADJ NOUN", "DET ADJ NOUN ADV VERB PROPN"]
        ).split()
        words = [rng.choice(WORDS_BY_TAG[tag].split()) for tag in tags]
        return " ".join(
            w.title() if t == "PROPN" else w for w, t in zip(words, tags, strict=True)
        )

    terms = [
        (term, tag)
        for tag, tag_words in WORDS_BY_TAG.items()
        for term in tag_words.split()
    ]
    lexicon_df = write_down(make_df(spark, "term string, tag string", terms))
    training_df = articles(
        spark,
        [f"{make_sentence()}. {make_sentence()}" for _ in range(200)] + [None, "?"],
    )
    model_table = tagger_table(spark, str(tmp_path_factory.mktemp("tagger")))
    model_table.replace(train_tagger(training_df, lexicon_df))
    return ContextTagger(lexicon_df, model_table.read())


def test_viterbi_decode_matches_brute_force(spark):
    rng = random.Random(15)

    def make_weights():
        return [rng.randrange(-(10**6), 10**6) for _ in range(3)]

    def decode_brute_force(emissions):
        positions = sorted({pos for pos, _ in emissions})

        def score_path(states):
            state_at = dict(zip(positions, states, strict=True))
            transition_score = sum(
                transitions[state_at[pos - 1]][state_at[pos]]
                for pos in positions
                if pos - 1 in state_at
            )
            return transition_score + sum(
                weights[state_at[pos]] for pos, weights in emissions
            )

        return list(
            max(itertools.product(range(3), repeat=len(positions)), key=score_path)
        )

    transitions = [make_weights() for _ in range(3)]
    cases = [
        [(rng.randrange(7), make_weights()) for _ in range(n % 11)] for n in range(300)
    ]
    long_sequence = [(pos, [0, 0, 10**7]) for pos in range(20_000)]
    data_type = "array<struct<place: int, weights: array<int>>>"
    actual = evaluate_expression(
        spark,
        viterbi_decode("value", transitions),
        [*cases, None, long_sequence],
        data_type,
    )
    assert actual == [*map(decode_brute_force, cases), [], [2] * len(long_sequence)]


def test_out_of_vocabulary_word_is_tagged_from_context(spark, tagger):
    texts = [
        "The wug wug the wug wug",
        "(a dog wugly took Wug)",
        "wug saw cat",
        "...",
        None,
    ]
    actual = rows_of(tagger.tag(articles(spark, texts)).sort("table_id"))
    assert [" ".join(word["tag"] for word in row["words"]) for row in actual] == [
        "DET NOUN VERB DET ADJ NOUN",
        "DET NOUN ADV VERB PROPN",
        "NOUN VERB NOUN",
        "",
        "",
    ]
    assert [row["phrases"] for row in actual] == [["wug wug"], ["wug"], [], [], []]


def test_tagging_shuffles_texts_once(spark, tagger, monkeypatch, capsys):
    monkeypatch.setattr(partitioning, "SPLIT_BYTES", 0)
    tagger.tag(articles(spark, ["a wug"])).explain()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "table_id"
    ]


def test_rejects_untrained_model(spark, tagger):
    with pytest.raises(ValueError, match="not been trained"):
        ContextTagger(tagger.lexicon, tagger.model.limit(0)).tag(
            articles(spark, ["wug"])
        )


@pytest.mark.usefixtures("distributed")
def test_plans_avoid_windows_sort_merge_joins_and_grouping_by_position(
    spark, tagger, capsys
):
    tagged_df = tagger.tag(articles(spark, ["a wug"]))
    tagged_df.explain()
    evaluate_tags(tagged_df, tagger.lexicon).explain()
    assert not re.search(
        r"Window|SortMergeJoin|keys=\[[^]]*place", capsys.readouterr().out
    )


def test_tokenization_partition_count_scales_with_input_size(spark, monkeypatch):
    texts_df = write_down(articles(spark, [f"wug {n}" for n in range(1_000)]))
    target_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        partitioning,
        "TASK_TEXT_BYTES",
        partitioning.estimate_input_bytes(texts_df) // target_partitions,
    )
    tokenized_df = tokenize_articles(texts_df)
    assert (
        target_partitions <= tokenized_df.rdd.getNumPartitions() < 2 * target_partitions
    )
    assert tokenized_df.count() == 1_000
