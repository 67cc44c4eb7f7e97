"""Annotate articles with pretrained models instead of model tables.

Spark still handles the relational steps: it deduplicates the batch's candidate words, encodes each
once instead of once per article, and ranks them with the same joins used for term vectors. The
loaders at the end of the module need optional dependencies, which are imported only on workers.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    element_at,
    explode,
    lit,
    posexplode_outer,
)

from feedlake.functions.text import split_terms, normalize_terms
from feedlake.operators.annotations import join_annotations
from feedlake.operators.inference import ModelLoader, TextModel, predict, score_texts
from feedlake.operators.keywords import filter_keyword_candidates, rank_keywords
from feedlake.operators.partitioning import spread
from feedlake.session import checkpoint, ship_package, write_down

PhraseTagger = Callable[[str], list[str]]
"""Takes a text and returns its noun phrases."""


@dataclass(frozen=True)
class PretrainedAnnotator:
    """An `Annotator` that combines a phrase tagger, a text encoder and a classifier.

    Attributes:
        labels: the emotion labels, in the order of the classifier's scores.
        seed_terms: a DataFrame with a `term` column and at least one row.
    """

    load_tagger: Callable[[], PhraseTagger]
    load_encoder: ModelLoader
    load_classifier: ModelLoader
    labels: Sequence[str]
    seed_terms: DataFrame
    stop_words: DataFrame
    text: str = "content"

    @cached_property
    def seed(self) -> list[float]:
        """The mean embedding of the distinct seed terms."""
        encoded = self.seed_terms.distinct().select(
            predict(self.load_encoder, "term").alias("v")
        )
        means = (
            encoded.select(posexplode_outer("v")).groupBy("pos").avg("col").collect()
        )
        if not means:
            raise ValueError("there are no seed terms")
        return [mean for _, mean in sorted(means)]

    def __call__(self, articles: DataFrame) -> DataFrame:
        return join_annotations(
            articles,
            self._phrases(articles),
            self._keywords(articles),
            self._emotions(articles),
        )

    def _phrases(self, articles: DataFrame) -> DataFrame:
        load_tagger = self.load_tagger

        @arrow_udf("array<string>")
        def find_phrases(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tagger = load_tagger()
            for texts in batches:
                yield pa.array(
                    [tagger(text.as_py() or "") for text in texts],
                    pa.list_(pa.string()),
                )

        ship_package(articles.sparkSession)
        return articles.select("table_id", find_phrases(self.text).alias("phrases"))

    def _keywords(self, articles: DataFrame) -> DataFrame:
        # Encoding is by far the most expensive step, so materialize its results.
        encoded = checkpoint(
            articles.select(
                "table_id",
                normalize_terms(self.text).alias("line"),
                predict(self.load_encoder, self.text).alias("vector"),
            )
        )
        terms = encoded.select(explode(split_terms("line")).alias("term")).distinct()
        candidates = spread(filter_keyword_candidates(terms, self.stop_words))
        vocabulary = candidates.withColumn("vector", predict(self.load_encoder, "term"))
        return rank_keywords(encoded, write_down(vocabulary), self.seed)

    def _emotions(self, articles: DataFrame) -> DataFrame:
        best_index = array_position("scores", array_max("scores")).cast("int")
        return score_texts(articles, self.load_classifier, text=self.text).select(
            "table_id",
            element_at(lit(list(self.labels)), best_index).alias("label"),
            array_max("scores").alias("score"),
        )


def load_textblob_tagger() -> PhraseTagger:
    """Load the noun phrase extractor from the `textblob` package."""
    from textblob import TextBlob

    return lambda text: [str(phrase) for phrase in TextBlob(text).noun_phrases]


def load_sentence_encoder(name: str) -> TextModel:
    """Load a `sentence_transformers` model by name or local path."""
    from sentence_transformers import SentenceTransformer

    model = SentenceTransformer(name)
    return lambda texts: model.encode(texts.tolist()).astype(float)


def load_text_classifier(name: str, labels: Sequence[str]) -> TextModel:
    """Load a `transformers` classifier by name or local path, with scores in `labels` order."""
    from transformers import pipeline

    classifier = pipeline("text-classification", name, top_k=None, truncation=True)

    def predict_scores(texts: np.ndarray) -> np.ndarray:
        predictions = (
            {s["label"]: s["score"] for s in result}
            for result in classifier(texts.tolist())
        )
        return np.array([[scores[label] for label in labels] for scores in predictions])

    return predict_scores
