"""Language identification with a byte-level convolutional network.

The network is trained on a bounded, class-balanced sample of labelled windows drawn with Spark. At
inference, each text is split into fixed-length windows that cover it entirely, and the window
probabilities are averaged, weighted by letter count. Prediction needs no shuffle and reads only the
text column.

A softmax over the known languages alone would force every text into one of them, so the network has
an extra "unknown" class. It is trained on negative samples, made by replacing the letters in
sampled windows, and calibrated on a holdout set.
"""

import io
import itertools
import random
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    substring,
    xxhash64,
)

from feedlake.functions.binding import ColumnOrName, evaluate_once
from feedlake.llm.batches import (
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from feedlake.llm.byte_network import PAD_BYTE, ByteNetwork
from feedlake.llm.columns import restore_columns, stash_columns
from feedlake.operators.skew import adaptive_lookup
from feedlake.session import write_down
from feedlake.sources import files

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Every Nth window is held out for calibration; this fraction of them must be classified as known.
_HOLDOUT_INTERVAL = 8
_HOLDOUT_PASS_RATE = 0.95

# Extra logit penalty on the unknown class, divided by the number of holdout windows.
_UNCERTAINTY_PENALTY = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and network hyperparameters.

    Attributes:
        max_windows: maximum sample size, split equally among the languages. Only the sample is
            collected to the driver.
        windows_per_text: number of windows per sampled text, spread over its full length.
        foreign_windows: number of negative (unknown-language) examples generated from the sample.
        window_bytes: window length in bytes.
        widths: convolution filter widths in bytes.
        filters_per_width: increase this and `steps` for more than a dozen languages.
        steps: number of gradient steps.
    """

    max_windows: int = 16_000
    windows_per_text: int = 4
    foreign_windows: int = 6_000
    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 500
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier of a few kilobytes: one output per language, then one for unknown."""

    languages: Sequence[str]
    network: ByteNetwork | None
    window_bytes: int

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        text: str = "text",
        label: str = "lang",
        training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    ) -> "LanguageModel":
        """Train on the rows that have a label and at least one letter. Duplicates count once.

        Sampling is based on text hashes, so it is independent of row order and partitioning. A
        smaller sample makes the model less likely to classify a text as unknown. If no rows
        qualify, the returned model has no languages.
        """
        sample = _sample_windows(labelled, text, label, training)
        if not sample.num_rows:
            return cls((), None, training.window_bytes)
        label_names = sample["label"].to_numpy()
        known_windows = sample["window"].to_pylist()
        languages, first_indices, labels = np.unique(
            label_names, return_index=True, return_inverse=True
        )
        labels = np.append(labels, np.full(training.foreign_windows, len(languages)))
        examples = pa.array(
            [*known_windows, *_generate_negative_samples(known_windows, training)]
        )
        windows, _ = _extract_windows(examples, training.window_bytes, overlap=0)
        train_mask = np.ones(len(windows), bool)
        (
            train_mask[: len(known_windows) : _HOLDOUT_INTERVAL],
            train_mask[first_indices],
        ) = (False, True)
        widths = training.widths * training.filters_per_width
        steps = training.steps
        network = ByteNetwork.train(
            windows[train_mask], labels[train_mask], widths, steps, training.seed
        )
        calibrated = _calibrate(network, windows[~train_mask])
        return cls(languages.tolist(), calibrated, training.window_bytes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model from a file written by `save`."""
        if (content := files.read(spark, path)) is None:
            raise FileNotFoundError(path)
        arrays = dict(np.load(io.BytesIO(content)))
        languages = arrays.pop("languages").tolist()
        window_bytes = int(arrays.pop("window_bytes"))
        return cls(languages, ByteNetwork(**arrays) if arrays else None, window_bytes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file so that later jobs can classify unlabelled texts."""
        buffer = io.BytesIO()
        weights = self.network._asdict() if self.network else {}
        np.savez(
            buffer, languages=self.languages, window_bytes=self.window_bytes, **weights
        )
        files.write(spark, path, buffer.getvalue())

    def predict(self, text: ColumnOrName) -> Column:
        """Predict the language of a full text as a struct of `lang_pred` and `score` (0 to 1).

        A text in an unknown language gets the closest known language, with a score near 0. The
        result is 'und' with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the language that sorts first. Texts can be any length, and identical
        texts get identical results.
        """
        return map_texts(
            text, lambda: self._predict, "struct<lang_pred: string, score: double>"
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        label_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self.network and len(texts):
            windows, window_offsets = _extract_windows(
                texts, self.window_bytes, self.network.span - 1
            )
            # Approximate the letter count for any script by counting a-z and all non-ASCII bytes.
            letter_counts = ((windows >= ord("a")) & (windows != PAD_BYTE)).sum(
                axis=1, keepdims=True
            )
            class_scores = np.add.reduceat(
                self.network.probabilities(windows) * letter_counts, window_offsets
            )
            has_letters = np.asarray(
                pc.match_substring_regex(texts, _LETTER).fill_null(False)
            )
            language_scores = class_scores[has_letters, : len(self.languages)]
            label_indices[has_letters] = language_scores.argmax(axis=1) + 1
            scores[has_letters] = language_scores.max(axis=1) / class_scores[
                has_letters
            ].sum(axis=1)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(label_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents confidently classified as a `wanted` language (default: any known language).

    Texts in other scripts, gibberish, nulls and texts without letters are dropped. A model with no
    languages drops only the last two. Duplicate rows are kept or dropped together, all columns are
    returned unchanged regardless of their names, and empty input yields empty output.
    """
    if not model.languages:
        return documents.filter(col(text).rlike(_LETTER))
    predictions = stash_columns(documents, guess=evaluate_once(model.predict(text)))
    is_wanted = col("guess.lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    return restore_columns(
        predictions.filter(is_wanted & (col("guess.score") >= min_score))
    )


def _sample_windows(
    labelled: DataFrame, text: str, label: str, training: TrainingConfig
) -> pa.Table:
    """Collect up to `max_windows` distinct (`label`, `window`) rows in deterministic hash order."""
    valid_rows = (
        labelled.select(
            col(label).cast("string").alias("label"), col(text).alias("text")
        )
        .filter(isnotnull("label") & col("text").rlike(_LETTER))
        .withColumn("draw", xxhash64(lit(training.seed), "text"))
    )
    n_texts = approx_count_distinct("draw").alias("n_texts")
    label_counts = write_down(valid_rows.groupBy("label").agg(n_texts))
    texts_per_label = (
        training.max_windows / training.windows_per_text / max(label_counts.count(), 1)
    )
    sampled = adaptive_lookup(valid_rows, label_counts, ["label"], ["draw"]).filter(
        (col("draw") / 2.0**64 + 0.5) * col("n_texts") <= texts_per_label
    )
    text_bytes = col("text").cast("binary")
    max_start = greatest(length(text_bytes) - training.window_bytes, lit(0))
    stride = max_start / training.windows_per_text
    starts = (stride * (i + 0.5) for i in range(training.windows_per_text))
    windows = (
        substring(text_bytes, start.cast("int") + 1, training.window_bytes)
        for start in starts
    )
    return (
        sampled.select("label", explode(array(*windows)).alias("window"))
        .distinct()
        .orderBy(xxhash64("window"), "label")
        .limit(training.max_windows)
        .toArrow()
    )


def _calibrate(network: ByteNetwork, holdout_windows: np.ndarray) -> ByteNetwork:
    """Lower the unknown-class bias until enough holdout windows are classified as known."""
    bias_shift = np.inf
    bias = network.output_bias.copy()
    if len(holdout_windows):
        probs = network.probabilities(holdout_windows).clip(min=1e-30)
        unknown_log_odds = np.log(probs[:, -1] / probs[:, :-1].sum(axis=1))
        bias_shift = np.quantile(
            unknown_log_odds, _HOLDOUT_PASS_RATE
        ) + _UNCERTAINTY_PENALTY / len(holdout_windows)
    bias[-1] -= max(bias_shift, 0)
    return network._replace(output_bias=bias)


def _generate_negative_samples(
    known_windows: Sequence[bytes], training: TrainingConfig
) -> Iterator[bytes]:
    """Yield unknown-language examples by replacing the letters in known windows.

    Cycles through four strategies: random letters from the window itself, from a-z, or from another
    script, and a substitution cipher, which looks like natural language but is not.
    """
    rng = random.Random(training.seed)
    strategies = itertools.cycle(range(4))
    for window, strategy in zip(
        rng.choices(known_windows, k=training.foreign_windows), strategies
    ):
        text = window.decode(errors="ignore").lower()
        source_letters = (
            sorted(set(filter(str.isalpha, text))) or string.ascii_lowercase
        )
        if strategy == 3:
            alphabet = sorted({*source_letters, *string.ascii_lowercase})
            synthetic = text.translate(
                dict(
                    zip(
                        map(ord, source_letters),
                        rng.sample(alphabet, len(source_letters)),
                    )
                )
            )
        else:
            alphabet = (
                (source_letters, string.ascii_lowercase)[strategy]
                if strategy < 2
                else _random_alphabet(rng)
            )
            replacements, replace_all = (
                rng.choices(alphabet, k=len(text)),
                rng.random() < 0.2,
            )
            synthetic = "".join(
                new if replace_all or old.isalpha() else old
                for old, new in zip(text, replacements)
            )
        yield synthetic.encode()[: training.window_bytes]


def _random_alphabet(rng: random.Random) -> list[str]:
    """Sample a range of letters beyond Latin, favouring low code points, where most scripts are."""
    letters: list[str] = []
    while len(letters) < 16:
        start = int(0x370 * (0x20000 / 0x370) ** rng.random())
        block = map(chr, range(start, start + rng.choice((32, 64, 512))))
        letters = list(filter(str.isalpha, block))
    return letters


def _extract_windows(
    texts: pa.Array, window_size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, ASCII-lowercased windows over the texts and each text's first window index."""
    text_bytes, offsets = flatten_to_bytes(texts)
    lowercased = np.frombuffer(
        text_bytes.tobytes().lower() + bytes(window_size), np.uint8
    )
    stride = window_size - overlap
    window_counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
    starts = concat_ranges(offsets[:-1], window_counts, stride)
    windows = sliding_window_view(lowercased, window_size)[starts]
    windows[
        np.arange(window_size)
        >= (np.repeat(offsets[1:], window_counts) - starts)[:, None]
    ] = PAD_BYTE
    return windows, lengths_to_offsets(window_counts)[:-1]
