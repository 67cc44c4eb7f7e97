"""Batch inference on a text column with a Python model."""

import re
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, isnotnull, least, lit, when
from pyspark.sql.types import ArrayType, DoubleType

from feedlake.functions.binding import ColumnOrName, evaluate_once
from feedlake.functions.text import first_words, truncate_to_words
from feedlake.functions.vectors import is_finite
from feedlake.operators.partitioning import fits_broadcast
from feedlake.session import ship_package
from feedlake.settings import CLASSIFIER_MAX_TOKENS

TextModel = Callable[[np.ndarray], np.ndarray]
"""Takes an array of n texts and returns an array of n score vectors."""

ModelLoader = Callable[[], TextModel]
"""Builds a model. It runs once per Python worker, and the model is cached across tasks."""

BATCH_SIZE = 256


def predict(
    load_model: ModelLoader, text: ColumnOrName, batch_size: int = BATCH_SIZE
) -> Column:
    """Return each text's score vector. Null texts yield null; the model never receives a null."""
    ship_package(SparkSession.active())
    predict_udf = predict_batch_udf(
        load_model, return_type=ArrayType(DoubleType()), batch_size=batch_size
    )
    return when(isnotnull(text), predict_udf(coalesce(text, lit(""))))


def score_texts(
    articles: DataFrame,
    load_model: ModelLoader,
    max_tokens: int = CLASSIFIER_MAX_TOKENS,
    text: str = "content",
) -> DataFrame:
    """Return the model's `scores` per `table_id`, truncating each text to `max_tokens` words.

    `n_tokens` is the number of words passed to the model; `truncated` flags texts that had more.
    """
    capped_word_count = coalesce(array_size(first_words(text, max_tokens + 1)), lit(0))
    is_truncated = col("_seen") > max_tokens
    input_text = when(is_truncated, truncate_to_words(text, max_tokens)).otherwise(
        col(text)
    )
    inputs = articles.withColumn("_seen", evaluate_once(capped_word_count)).select(
        "table_id",
        least("_seen", lit(max_tokens)).alias("n_tokens"),
        is_truncated.alias("truncated"),
        input_text.alias("input"),
    )
    return inputs.withColumn("scores", predict(load_model, "input")).drop("input")


def make_weight_model_loader(weights: DataFrame) -> ModelLoader:
    """Build a model loader from a table of term weights.

    The model returns the sigmoid of the summed term weights for each label, in sorted label order.
    """
    if not fits_broadcast(weights):
        raise ValueError(
            "too many weights for a worker's memory; join them with emotion_labels"
        )
    finite_weight = when(is_finite(col("weight")), col("weight")).alias("weight")
    weights_pdf = weights.select("term", "label", finite_weight).toArrow().to_pandas()
    pivoted = weights_pdf.pivot(index="term", columns="label", values="weight").fillna(
        0.0
    )
    weights_bc = weights.sparkSession.sparkContext.broadcast(
        (list(pivoted.index), pivoted.to_numpy(float))
    )

    def load_model() -> TextModel:
        terms, matrix = weights_bc.value
        term_index = {term: i for i, term in enumerate(terms)}
        tokenize = re.compile(r"[^\W_]+").findall

        def compute_logits(text: str) -> np.ndarray:
            indices = [
                term_index[term]
                for term in map(str.lower, tokenize(text))
                if term in term_index
            ]
            return matrix[indices].sum(axis=0)

        return lambda texts: np.exp(
            -np.logaddexp(0, -np.stack([compute_logits(t) for t in texts]))
        )

    return load_model
