"""Encode, decode and count SentencePiece tokens, matching the SentencePiece library's output.

Texts are split into pre-tokens at every boundary that no piece can span. Each task segments a
distinct pre-token once and caches the result, using suffix-array matching (`lattice`) to encode and
vectorized merges (`merging`) to count. There is no shuffle, and only the model file is sent to the
executors.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from feedlake.functions.binding import ColumnOrName
from feedlake.llm.batches import (
    list_offsets,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    slice_by_size,
)
from feedlake.llm.lattice import INDEX_SYMBOLS, lattice_of
from feedlake.llm.merging import merger_of
from feedlake.llm.vocabulary import Vocabulary, vocabulary_of
from feedlake.session import ship_package

# A task clears its cache once the cached pre-tokens exceed this size.
MEMO_BYTES = 8 * 2**20

# Match batches are sized to fit one suffix array, and merge batches so that their arrays stay in
# the CPU cache. A pre-token larger than the batch size is still processed whole.
_MATCH_BATCH_BYTES = INDEX_SYMBOLS - 1_024
_MERGE_BATCH_BYTES = 2**16

_DECODE_BATCH_TOKENS = 2**20

_Segmenter = Callable[[Vocabulary, pa.Array], pa.ListArray]


@dataclass(frozen=True)
class SentencePieces:
    """Column functions for a SentencePiece BPE model with byte fallback and no normalization.

    Texts are encoded without truncation or BOS/EOS tokens. Strings such as '<s>' are treated as
    plain text, and merges of equal rank are applied leftmost first. Each function is row-wise and
    reads only its input column, so duplicate rows give identical results and empty input gives
    empty output.
    """

    model: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "SentencePieces":
        """Load a `.model` file, needed only on the driver. Unsupported model types raise."""
        model = Path(path).read_bytes()
        vocabulary_of(model)
        return cls(model)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an `array<int>` of token IDs; null or empty text gives an empty array."""
        return map_texts(
            text,
            lambda: _PreTokenCache(self.model, _segment_with_lattice).encode,
            "array<int>",
        )

    def encode_checked(self, text: ColumnOrName) -> Column:
        """Return a struct of `token_ids` and `round_trip`, true if the IDs decode to the input.

        Uses half as many Python workers as calling `encode` and `decode` separately.
        """
        return_type = "struct<token_ids: array<int>, round_trip: boolean>"
        return map_texts(
            text,
            lambda: _PreTokenCache(self.model, _segment_with_lattice).encode_checked,
            return_type,
        )

    def count(self, text: ColumnOrName) -> Column:
        """Count the tokens in the text; null or empty text gives 0."""
        return map_texts(
            text,
            lambda: _PreTokenCache(self.model, _segment_with_merges).count,
            "bigint",
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs to text; a null or empty array gives an empty string.

        This inverts `encode`, except that the model's whitespace marker, U+2581, decodes to a
        space. Control IDs are dropped, null and out-of-vocabulary IDs decode to the unknown-token
        marker, and invalid UTF-8 bytes become replacement characters.
        """

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            batches = slice_by_size(
                id_lists, pc.list_value_length(id_lists), _DECODE_BATCH_TOKENS
            )
            return pa.concat_arrays(map(vocabulary_of(self.model).decode, batches))

        ship_package(SparkSession.active())
        return make_valid_utf8(arrow_udf(decode_ids, "binary")(ids).cast("string"))


class _PreTokenCache:
    """Per-task cache that maps pre-tokens to their piece IDs."""

    def __init__(self, model: bytes, segmenter: _Segmenter) -> None:
        self._vocabulary = vocabulary_of(model)
        self._segment = segmenter
        self._known = pa.array([], pa.large_binary())
        self._pieces = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        cache_indices, offsets = self._look_up(texts)
        pieces = self._pieces.take(cache_indices)
        return to_list_array(pieces.flatten(), list_offsets(pieces)[offsets])

    def encode_checked(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        round_trip = pc.equal(
            self._vocabulary.decode(ids), texts.cast(pa.binary()).fill_null(b"")
        )
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["token_ids", "round_trip"]
        )

    def count(self, texts: pa.Array) -> pa.Array:
        cache_indices, offsets = self._look_up(texts)
        piece_counts = pc.list_value_length(self._pieces).to_numpy()
        return pa.array(
            np.diff(lengths_to_offsets(piece_counts[cache_indices])[offsets])
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new pre-tokens; return each pre-token's cache index and per-text offsets."""
        if self._known.nbytes > MEMO_BYTES:
            self._known, self._pieces = self._known[:0], self._pieces[:0]
        pre_tokens, offsets = self._vocabulary.pre_tokens(texts)
        # Dictionary indices are assigned by first occurrence, so cached pre-tokens keep theirs.
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, pre_tokens]).dictionary_encode()
        new_pieces = self._segment(self._vocabulary, encoded.dictionary[n_cached:])
        self._known, self._pieces = encoded.dictionary, pa.concat_arrays(
            [self._pieces, new_pieces]
        )
        return encoded.indices.to_numpy()[n_cached:], offsets


def _segment_with_lattice(vocabulary: Vocabulary, pre_tokens: pa.Array) -> pa.ListArray:
    order = pc.sort_indices(pre_tokens).to_numpy()
    sorted_pre_tokens = pre_tokens.take(order)
    lattice = lattice_of(vocabulary)
    batches = slice_by_size(
        sorted_pre_tokens,
        pc.add(pc.binary_length(sorted_pre_tokens), 1),
        _MATCH_BATCH_BYTES,
    )
    pieces = [to_list_array(*lattice(vocabulary.symbols(batch))) for batch in batches]
    return pa.concat_arrays(pieces).take(np.argsort(order))


def _segment_with_merges(vocabulary: Vocabulary, pre_tokens: pa.Array) -> pa.ListArray:
    batches = slice_by_size(
        pre_tokens, pc.binary_length(pre_tokens), _MERGE_BATCH_BYTES
    )
    merger = merger_of(vocabulary)
    return pa.concat_arrays(
        [to_list_array(*merger(vocabulary.symbols(batch))) for batch in batches]
    )
