import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from feedlake.models import emotions
from feedlake.models.pretrained import PretrainedAnnotator
from feedlake.operators.inference import score_texts
from feedlake.operators.keywords import TermEncoder, extract_seeded_keywords
from feedlake.operators.phrases import noun_phrases
from feedlake.schemas import (
    EMOTION_VOTES_SCHEMA,
    LANDING_SCHEMA,
    TAG_LEXICON_SCHEMA,
    TERM_VECTORS_SCHEMA,
    TERMS_SCHEMA,
)
from tests.comparing import rows_of
from tests.rows import TODAY, article, collect_sorted_column, make_df


def make_texts_df(spark, *contents):
    return make_df(spark, "table_id bigint, content string", enumerate(contents))


def test_extracts_noun_phrases(spark):
    lexicon = [
        ("old", "ADJ"),
        ("red", "ADJ"),
        ("the", "DET"),
        ("may", "AUX"),
        ("qv", "PROPN"),
    ]
    cases = {
        "The old red barn door": ["old red barn door"],
        "old barn red door frame": ["old barn", "red door frame"],
        "Ann\xa0\nLee qv town hall": ["ann lee qv", "town hall"],
        "barn, door; old red. May Ann_Lee": ["ann", "lee"],
        "İzmir old": ["İzmir".lower()],
        "old " * 50_000 + ". Ann": ["ann"],
        "": [],
        None: [],
    }
    phrases_df = noun_phrases(
        make_texts_df(spark, *cases), make_df(spark, TAG_LEXICON_SCHEMA, lexicon)
    )
    assert [row["phrases"] for row in rows_of(phrases_df.sort("table_id"))] == list(
        cases.values()
    )


def test_seed_terms_affect_keyword_ranking_and_ties_break_alphabetically(spark):
    vectors = {
        "north": [0.0, 1.0],
        "east": [1.0, 0.0],
        "west": [-1.0, 0.0],
        "zero": [0.0, 0.0],
    }
    encoder = TermEncoder(
        make_df(spark, TERM_VECTORS_SCHEMA, vectors.items()),
        make_df(spark, TERMS_SCHEMA, []),
        2,
    )
    articles_df = make_texts_df(spark, "North east zero", "east west", "zero")

    def extract_keywords(*seed_terms):
        seed_vector = encoder.seed_vector(
            make_df(spark, TERMS_SCHEMA, [(term,) for term in seed_terms])
        )
        keywords_df = extract_seeded_keywords(articles_df, encoder, seed_vector).sort(
            "table_id", "rank_no"
        )
        return [(row["table_id"], row["keyword"]) for row in rows_of(keywords_df)]

    assert extract_keywords() == [(0, "east"), (0, "north")]
    assert extract_keywords("far north") == [
        (0, "north"),
        (0, "east"),
        (1, "east"),
        (1, "west"),
    ]


def test_scores_texts_with_custom_model_and_token_limit(spark):
    def load_model():
        return lambda inputs: np.array(
            [[len(text), text.count("!")] for text in inputs], float
        )

    scored_df = score_texts(
        make_texts_df(spark, "Hi, you!", "Hi, you! More", "", None), load_model, 2
    )
    assert [tuple(row)[1:] for row in scored_df.sort("table_id").collect()] == [
        (2, False, [8, 1]),
        (2, True, [7, 0]),
        (0, False, [0, 0]),
        (0, False, None),
    ]


def test_annotates_articles_with_pretrained_models(spark):
    """All three models are stubs; the encoder outputs 384 dimensions to match a real one."""

    def load_encoder():
        return lambda inputs: np.array(
            [[t.count("a"), t.count("o")] * 192 for t in inputs], float
        )

    def load_classifier():
        return lambda inputs: np.array([[0.5, 0.9 * ("!" in text)] for text in inputs])

    annotator = PretrainedAnnotator(
        load_tagger=lambda: lambda text: text.split()[-1:],
        load_encoder=load_encoder,
        load_classifier=load_classifier,
        labels=["neutral", "surprise"],
        seed_terms=make_df(spark, TERMS_SCHEMA, [("oooooooooooo",)]),
        stop_words=make_df(spark, TERMS_SCHEMA, [("and",)]),
    )
    first, second = rows_of(
        annotator(make_texts_df(spark, "cat and dog!", "...")).sort("table_id")
    )

    assert first["content_nouns"] == ["dog!"]
    assert [keyword["keyword"] for keyword in first["content_keywords"]] == [
        "dog",
        "cat",
    ]
    assert first["content_emotions"] == {"label": "surprise", "score": 0.9}
    assert (second["content_keywords"], second["content_emotions"]["label"]) == (
        [],
        "neutral",
    )


def test_classifier_learns_only_predictive_terms(spark):
    examples = [(f"news {n} hooray", "joy") for n in range(12)]
    examples += [(f"news {n}", "neutral") for n in range(30)]
    train_df = emotions.extract_word_features(
        make_df(spark, "content string, human_label string", examples)
    )
    model_df = emotions.train(train_df)
    assert {row["term"] for row in rows_of(model_df)} == {None, "hooray"}
    unlabelled_df = emotions.extract_word_features(
        make_texts_df(spark, "HOORAY, news", "unseen", None)
    )
    predictions_df = emotions.classify_emotions(unlabelled_df, model_df)
    assert [row["label"] for row in rows_of(predictions_df.sort("table_id"))] == [
        "joy",
        *["neutral"] * 2,
    ]


def test_holdout_votes_do_not_leak_into_training(spark, tmp_path):
    train_article = article(1, extraction_date=TODAY - datetime.timedelta(days=1))
    articles_df = make_df(
        spark, LANDING_SCHEMA, [train_article, article(2), article(3)]
    )
    votes_df = make_df(
        spark, EMOTION_VOTES_SCHEMA, [(1, 1, "joy"), (2, 1, "grief"), (3, 1, "grief")]
    )
    model_table = emotions.classifier_table(spark, str(tmp_path / "model"))
    predictions_df = emotions.train_and_label(
        articles_df, votes_df, lit(TODAY), model_table
    )
    assert collect_sorted_column(model_table.read(), "label") == ["joy"]
    assert collect_sorted_column(predictions_df, "label") == ["joy"] * 3
