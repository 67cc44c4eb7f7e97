"""Extractive summarization (based on Luhn, 1958) as a single column expression.

Word frequencies are per text, so they are computed within each row. Exploding and grouping the
words would shuffle all texts and sort far more data per task than fits in memory.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    array_size,
    array_union,
    arrays_zip,
    flatten,
    get,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from feedlake.functions.arrays import slice_array, map_runs
from feedlake.functions.binding import ColumnOrName, bind_value, reusable
from feedlake.functions.text import split_sentences, truncate_to_words, trim, words


@reusable
def extract(text: ColumnOrName, stop_words: frozenset[str], max_words: int) -> Column:
    """Return the top-scoring sentences that fit `max_words`, in original order; null for null.

    A sentence's score is the mean frequency, across the whole text, of its non-stop words.
    Sentences are selected by descending score until the next would not fit. If the top sentence
    alone is too long, it is truncated. Segments with no words are ignored.
    """

    def summarize(sentences: Column) -> Column:
        def select_sentences(sentence_words: Column) -> Column:
            word_counts = transform(sentence_words, array_size)
            indices = F.filter(
                _array_indices(sentence_words),
                lambda i: array_size(get(sentence_words, i)) > 0,
            )
            # Sentences with only stop words have no score and rank last, in original order.
            ranking = array_union(_rank_sentences(sentence_words, stop_words), indices)
            top_sentences = bind_value(
                ranking,
                lambda ranked: _select_top_sentences(
                    sentences, sentence_words, ranked, max_words
                ),
            )
            # A text within the limit keeps all its sentences, so scoring is skipped.
            return when(_array_sum(word_counts) > max_words, top_sentences).otherwise(
                _take_by_indices(sentences, indices)
            )

        return bind_value(transform(sentences, words), select_sentences)

    return array_join(
        transform(bind_value(split_sentences(text), summarize), trim), " "
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _array_indices(array: Column) -> Column:
    return transform(array, lambda _, i: i)


def _take_by_indices(array: Column, indices: Column) -> Column:
    return transform(indices, lambda i: get(array, i))


def _with_sorted_pairs(
    keys: Column, values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Sort two parallel arrays by key and return `func(keys, values)`."""
    pairs = sort_array(arrays_zip(keys.alias("key"), values.alias("value")))
    return bind_value(
        pairs,
        lambda p: bind_value(
            p["key"], lambda k: bind_value(p["value"], lambda v: func(k, v))
        ),
    )


def _rank_sentences(sentence_words: Column, stop_words: frozenset[str]) -> Column:
    """Return the indices of scored sentences, ordered by descending score.

    Uses two sort-based groupings: by term to compute frequencies, then by sentence to score.
    """

    def extract_terms(tokens: Column) -> Column:
        terms = transform(tokens, lower)
        return F.filter(terms, lambda term: ~term.isin(sorted(stop_words)))

    def group_by_term(sentence_terms: Column) -> Column:
        indices = transform(
            sentence_terms, lambda terms, i: array_repeat(i, array_size(terms))
        )
        return _with_sorted_pairs(
            flatten(sentence_terms), flatten(indices), group_by_sentence
        )

    def group_by_sentence(terms: Column, indices: Column) -> Column:
        frequencies = flatten(
            map_runs(terms, lambda _, count: array_repeat(count, count))
        )
        return _with_sorted_pairs(indices, frequencies, rank_by_score)

    def rank_by_score(indices: Column, frequencies: Column) -> Column:
        def build_sort_key(start: Column, count: Column) -> Column:
            score = _array_sum(slice_array(frequencies, start, count)) / count
            return struct(-score, get(indices, start).alias("place"))

        return sort_array(map_runs(indices, build_sort_key))["place"]

    return bind_value(transform(sentence_words, extract_terms), group_by_term)


def _select_top_sentences(
    sentences: Column, sentence_words: Column, ranking: Column, max_words: int
) -> Column:
    """Return as many top-ranked sentences as fit `max_words`, in original order."""

    def add_sentence(acc: Column, index: Column) -> Column:
        length = acc["length"] + array_size(get(sentence_words, index))
        count = acc["count"] + (length <= max_words).cast("int")
        return struct(length.alias("length"), count.alias("count"))

    def take_top(count: Column) -> Column:
        selected = _take_by_indices(sentences, sort_array(F.slice(ranking, 1, count)))
        truncated = F.array(truncate_to_words(get(sentences, ranking[0]), max_words))
        return when(count > 0, selected).otherwise(truncated)

    initial_state = struct(lit(0).alias("length"), lit(0).alias("count"))
    return bind_value(
        aggregate(ranking, initial_state, add_sentence)["count"], take_top
    )
