import string
import zlib

import numpy as np
import pytest

from feedlake.llm import language, queries
from feedlake.llm.byte_network import PAD_BYTE, ByteNetwork
from feedlake.llm.language import LanguageModel, TrainingConfig, filter_by_language
from tests.comparing import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    has_clashing_columns,
    generate_text,
    sample,
    add_conflicting_columns,
)
from tests.rows import collect_sorted_column, evaluate_expression, make_df

# Synthetic languages, distinguishable by their alphabets.
ALPHABETS = {"aa": "etaoinsh", "bb": "kuzemvwä", "cc": "абвгдежз"}
FAST_TRAINING_CONFIG = TrainingConfig(max_windows=300, steps=120)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(i, 60, letters), lang)
        for lang, letters in ALPHABETS.items()
        for i in range(40)
    ]
    rows += [rows[0]] * 500 + [(None, "dd"), ("123", "dd"), ("unlabelled", None)]
    return add_conflicting_columns(make_df(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, training=FAST_TRAINING_CONFIG)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (256, 8), (24, 5), (5,), (5, 3), (3,)
    network = ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))
    windows = rng.integers(0, 256, (6, 12), np.uint8)
    labels = np.arange(6) % 3

    def compute_loss(weights):
        return -np.log(weights.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled, model):
    assert (
        100
        < language._sample_windows(
            labelled, "text", "lang", FAST_TRAINING_CONFIG
        ).num_rows
        <= FAST_TRAINING_CONFIG.max_windows
    )
    retrained = LanguageModel.fit(
        labelled.repartition(7), training=FAST_TRAINING_CONFIG
    )
    assert retrained.languages == model.languages == list(ALPHABETS)
    assert all(map(np.array_equal, retrained.network, model.network))


def predict_reference(model, text):
    network = model.network
    window_size = model.window_bytes
    text_bytes = text.encode().lower()
    votes = np.zeros(len(network.output_bias))
    overlap = network.span - 1
    for start in range(0, max(len(text_bytes) - overlap, 1), window_size - overlap):
        window = list(
            text_bytes[start : start + window_size].ljust(
                window_size, bytes([PAD_BYTE])
            )
        )
        patches = (
            window[offset : offset + network.span]
            for offset in range(window_size - overlap)
        )
        activations = [
            network.embedding[patch].ravel() @ network.filters for patch in patches
        ]
        hidden = np.maximum(np.max(activations, axis=0) + network.filter_bias, 0)
        exp_logits = np.exp(hidden.astype(float) @ network.output + network.output_bias)
        votes += (
            exp_logits
            / exp_logits.sum()
            * sum(ord("a") <= byte < PAD_BYTE for byte in window)
        )
    return model.languages[votes[:-1].argmax()], votes[:-1].max() / votes.sum()


def test_predictions_match_reference_implementation(spark, model):
    mixed_text = (
        generate_text(80, 30, ALPHABETS["aa"])
        + generate_text(81, 25, ALPHABETS["bb"]).upper()
        + " 1234" * 40
    )
    texts = [
        mixed_text[:length] for length in (1, 3, 4, 125, 128, 129, 253, 254, 400, 600)
    ]
    texts += [
        EDGE_CASE_TEXTS[3],
        *EDGE_CASE_TEXTS[5:],
        generate_text(82, 90, ALPHABETS["cc"]),
    ]
    for text, row in zip(
        texts, evaluate_expression(spark, model.predict("value"), texts), strict=True
    ):
        lang, score = predict_reference(model, text)
        assert row == {"lang_pred": lang, "score": pytest.approx(score, abs=1e-4)}


@pytest.mark.parametrize("learned", ["true", "lang = 'en'"])
def test_filter_keeps_clean_text_and_drops_gibberish_and_unseen_scripts(
    spark, tables, learned
):
    corpus_df = queries.read_corpus(spark, f"{tables}/sf0.1").filter(learned)
    fitted_model = LanguageModel.fit(corpus_df.filter("doc_id % 2 = 0"))
    high_quality_df = queries.read_corpus(spark, f"{tables}/sf0.1", "labels").filter(
        "quality = 1"
    )
    clean_df = corpus_df.filter("doc_id % 2 = 1").join(
        high_quality_df, "doc_id", "semi"
    )
    assert (
        filter_by_language(clean_df, fitted_model).count()
        >= 0.99 * clean_df.count()
        > 100
    )

    for first, last in ("az", "اي", "一龥", "ая", "αω", "가힣"):
        letters = "".join(map(chr, range(ord(first), ord(last) + 1)))
        gibberish_df = documents(
            spark, [generate_text(i, 10 + 3 * i, letters) for i in range(60)]
        )
        assert filter_by_language(gibberish_df, fitted_model).count() <= 3
    (prediction,) = evaluate_expression(
        spark,
        fitted_model.predict("value"),
        [generate_text(0, 99, string.ascii_lowercase)],
    )
    assert (
        prediction["lang_pred"] in fitted_model.languages and prediction["score"] < 0.1
    )


def test_prediction_uses_entire_text(spark, model):
    mixed_text = generate_text(90, 5_000, ALPHABETS["aa"]) + generate_text(
        91, 100_000, ALPHABETS["bb"]
    )
    texts = [generate_text(99, 3, letters) for letters in ALPHABETS.values()]
    texts += [mixed_text, texts[0].upper(), "1234 " * 500 + texts[0]]
    predictions = evaluate_expression(spark, model.predict("value"), texts)
    assert [row["lang_pred"] for row in predictions] == [*ALPHABETS, "bb", "aa", "aa"]
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_text_without_letters_is_undetermined(spark, model):
    predictions = evaluate_expression(
        spark, model.predict("value"), [None, "", " \n", "12 + 3", "😀 €", "漢", "x"]
    )
    assert predictions[:5] == [{"lang_pred": "und", "score": 0.0}] * 5
    assert all(row["lang_pred"] in ALPHABETS for row in predictions[5:])


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    texts = [generate_text(98, 30, letters) for letters in ALPHABETS.values()] + [
        None,
        "42",
    ]
    input_df = add_conflicting_columns(documents(spark, texts))
    assert collect_sorted_column(
        filter_by_language(input_df.union(input_df), model), "doc_id"
    ) == [0, 0, 1, 1, 2, 2]
    (row,) = rows_of(filter_by_language(input_df, model, wanted=["bb"]))
    assert row["doc_id"] == 1 and has_clashing_columns(row)


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    texts = [generate_text(97, 20, letters) for letters in ALPHABETS.values()]
    for name, original in {
        "learned": model,
        "blank": LanguageModel((), None, 128),
    }.items():
        original.save(spark, f"{tmp_path}/{name}")
        loaded = LanguageModel.load(spark, f"{tmp_path}/{name}")
        assert all(
            evaluate_expression(
                spark, loaded.predict("value") == original.predict("value"), texts
            )
        )
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, f"{tmp_path}/absent")


def test_model_fitted_without_labels_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(documents(spark, []))
    assert evaluate_expression(spark, empty_model.predict("value"), ["word"]) == [
        {"lang_pred": "und", "score": 0.0}
    ]
    assert collect_sorted_column(
        filter_by_language(documents(spark, ["word", "42", None]), empty_model),
        "doc_id",
    ) == [0]


def test_held_out_documents_are_classified_correctly_without_label_leakage(
    spark, tables, tmp_path
):
    ground_truth = {row["doc_id"]: row for row in sample(tables)}
    held_out_ids = {
        doc_id for doc_id in ground_truth if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "xx"} if doc_id in held_out_ids else row
        for doc_id, row in ground_truth.items()
    ]
    make_df(spark, DOCUMENTS_SCHEMA, masked_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = rows_of(queries.predicted_languages(spark, str(tmp_path)))

    assert len(rows) == len(ground_truth)
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids
    assert "xx" not in {row["lang_pred"] for row in rows}
    is_correct = [
        row["lang_pred"] == ground_truth[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
