"""Tokenizer protocol for the summary jobs, and a word-based implementation that runs in the JVM."""

from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    flatten,
    lit,
    split,
    struct,
    transform,
    when,
)

from feedlake.functions.binding import ColumnOrName, bind_value, reusable
from feedlake.functions.packing import pack_spans, slice_by_span
from feedlake.functions.text import (
    BLANK_LINE,
    has_min_words,
    literal_pattern,
    trim,
    word_count,
)

# Split points for oversized chunks, coarse to fine: before line feeds, before spaces, anywhere.
FALLBACK_SPLIT_PATTERNS = ("(?=\n)", "(?= )", "")


class Tokenizer(Protocol):
    """Counts tokens and chunks text using a single unit, such as words or model tokens."""

    def count(self, text: ColumnOrName) -> Column:
        """Return the number of tokens as a bigint; 0 for null."""

    def chunks(self, text: ColumnOrName, limit: int, overlap: int) -> Column:
        """Pack whole paragraphs into an array of `(text, n_tokens)` chunks of up to `limit` tokens.

        Oversized chunks are split further into parts that overlap by up to `overlap` tokens.
        Chunks are trimmed and never empty; only whitespace is discarded.
        """

    def count_chunks(self, text: ColumnOrName, limit: int, overlap: int) -> Column:
        """Return the number of chunks that `chunks` produces."""


def _make_chunk(text: Column, n_tokens: Column) -> Column:
    return struct(text.alias("text"), n_tokens.alias("n_tokens"))


def _measured(text: Column) -> Column:
    return _make_chunk(text, word_count(text))


def _drop_empty_chunks(chunks: Column) -> Column:
    return F.filter(chunks, lambda chunk: chunk["text"] != "")


def _split_oversized(pieces: Column, pattern: str, limit: int) -> Column:
    def split_piece(piece: Column) -> Column:
        splits = transform(split(piece["text"], pattern), _measured)
        return when(piece["n_tokens"] > limit, splits).otherwise(array(piece))

    return flatten(transform(pieces, split_piece))


class WordTokenizer:
    """Tokenizer that treats each word as a token, implemented entirely with Spark expressions."""

    def count(self, text: ColumnOrName) -> Column:
        return word_count(text)

    @reusable
    def paragraph_chunks(
        self, text: ColumnOrName, limit: int, separator: str = BLANK_LINE
    ) -> Column:
        """Pack paragraphs into chunks of up to `limit` words. Longer paragraphs are not split."""

        def pack_paragraphs(pieces: Column) -> Column:
            def build_chunk(span: Column) -> Column:
                joined = array_join(slice_by_span(pieces, span)["text"], separator)
                return _make_chunk(trim(joined), span["total"])

            return transform(pack_spans(pieces["n_tokens"], limit), build_chunk)

        paragraphs = split(coalesce(text, lit("")), literal_pattern(separator))
        return _drop_empty_chunks(
            bind_value(
                transform(array_remove(paragraphs, ""), _measured), pack_paragraphs
            )
        )

    @reusable
    def chunks(self, text: ColumnOrName, limit: int, overlap: int) -> Column:
        def pack_with_overlap(pieces: Column) -> Column:
            spans = bind_value(
                pieces["n_tokens"], lambda sizes: pack_spans(sizes, limit, overlap)
            )
            return transform(
                spans,
                lambda span: trim(array_join(slice_by_span(pieces, span)["text"], "")),
            )

        def split_if_oversized(chunk: Column) -> Column:
            pieces = array(chunk)
            for pattern in FALLBACK_SPLIT_PATTERNS:
                pieces = _split_oversized(pieces, pattern, limit)
            subchunks = _drop_empty_chunks(
                transform(bind_value(pieces, pack_with_overlap), _measured)
            )
            return when(chunk["n_tokens"] > limit, subchunks).otherwise(array(chunk))

        return flatten(
            transform(self.paragraph_chunks(text, limit), split_if_oversized)
        )

    def count_chunks(self, text: ColumnOrName, limit: int, overlap: int) -> Column:
        # A text within the limit is one chunk, or none if blank, so chunking can be skipped.
        unsplit_count = coalesce(trim(text) != "", lit(False)).cast("int")
        split_count = array_size(self.chunks(text, limit, overlap))
        return when(has_min_words(text, limit + 1), split_count).otherwise(
            unsplit_count
        )


WORD_TOKENIZER = WordTokenizer()
