"""Extractive summarization: select sentences from the source text, with no model required."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedlake.functions.binding import evaluate_once
from feedlake.functions.extracts import extract
from feedlake.operators.partitioning import fits_broadcast, spread


@dataclass(frozen=True)
class ExtractiveSummarizer:
    """A `Summarizer` that runs in the JVM, needs no shuffle and processes one text at a time."""

    stop_words: frozenset[str]
    max_words: int = 300

    @classmethod
    def from_table(
        cls, stop_words: DataFrame, max_words: int = 300
    ) -> "ExtractiveSummarizer":
        """Create a summarizer with stop words from the `term` column of a small table."""
        if not fits_broadcast(stop_words):
            raise ValueError("this table is too large to be a list of stop words")
        return cls(
            frozenset(row.term for row in stop_words.select("term").collect()),
            max_words,
        )

    def __call__(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        summary = evaluate_once(extract("text", self.stop_words, self.max_words))
        return spread(texts, *keys).withColumn("summary", summary).drop("stage", "text")
