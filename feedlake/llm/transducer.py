"""Text statistics from one pass of a finite-state transducer over UTF-8 bytes.

A transition table maps each state and byte to the next state and to output flags: code point,
uppercase letter, symbol, word start or word end. Word spans are inserted into an open-addressing
hash table that verifies hash matches byte by byte, so the distinct word count is exact.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from feedlake.functions.binding import ColumnOrName
from feedlake.llm.batches import (
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)

STATISTICS = ("n_words", "n_distinct_words", "n_capitals", "n_code_points", "n_symbols")
SYMBOLS = "#$%&*|"

# Inside a word, the state is the number of continuation bytes left in the current character.
_BETWEEN_WORDS_STATE = 4
_CODE_POINT, _CAPITAL, _SYMBOL, _WORD_START, _WORD_END = (1 << bit for bit in range(5))

# Sentinel appended to every text. This byte never occurs in valid UTF-8.
_END_BYTE = 0xFF

# The stream is split into lanes that advance in lockstep. The state depends only on the last
# character, so each lane recovers its initial state by replaying the end of the previous lane.
_LANE_BYTES = 250
_WARMUP_BYTES = 4

# Words are hashed and compared eight bytes at a time.
_CHUNK_BYTES = 8
# Fibonacci hashing constant: the odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(text: ColumnOrName, symbols: str = SYMBOLS) -> Column:
    """Return a struct of `STATISTICS` for the full text, all 0 if the text is null or empty.

    Words are delimited by ASCII whitespace and are case-sensitive. Capitals are A to Z, and
    `symbols` may be any ASCII characters.
    """
    if not symbols.isascii():
        raise ValueError("symbols must be ASCII characters")
    table = _build_transition_table(symbols)
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    return map_texts(
        text, lambda: partial(_compute_statistics, table), f"struct<{fields}>"
    )


def _build_transition_table(symbols: str) -> np.ndarray:
    """Build a table that maps the index `state << 8 | byte` to `next_state << 8 | output`."""

    def transition(state: int, byte: int) -> tuple[int, int]:
        flags = _CAPITAL * (chr(byte) in string.ascii_uppercase) | _SYMBOL * (
            chr(byte) in symbols
        )
        if byte == _END_BYTE or chr(byte) in string.whitespace:
            end_flag = _WORD_END * (state != _BETWEEN_WORDS_STATE)
            return _BETWEEN_WORDS_STATE, flags | end_flag | _CODE_POINT * (
                byte != _END_BYTE
            )
        if byte & 0xC0 == 0x80:
            bytes_left = max(state - 1, 0)
        else:
            bytes_left = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
        start_flag = _WORD_START * (state == _BETWEEN_WORDS_STATE)
        return bytes_left, flags | start_flag | _CODE_POINT * (bytes_left == 0)

    entries = (
        transition(state, byte)
        for state in range(_BETWEEN_WORDS_STATE + 1)
        for byte in range(256)
    )
    return np.array([state << 8 | output for state, output in entries], np.uint16)


def _compute_statistics(table: np.ndarray, texts: pa.Array) -> pa.Array:
    content, offsets = flatten_to_bytes(texts)
    stream = np.insert(content, offsets[1:], _END_BYTE)
    outputs = _transduce(table, stream)
    boundaries = offsets + np.arange(len(offsets))

    def find_positions(flag: int) -> np.ndarray:
        return np.flatnonzero(outputs & flag != 0)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(positions.searchsorted(boundaries))

    starts = find_positions(_WORD_START)
    n_words = count_per_text(starts)
    inserted = _ByteSpans(stream, starts, find_positions(_WORD_END)).insert(n_words)
    counts = (
        n_words,
        count_per_text(starts[inserted]),
        count_per_text(find_positions(_CAPITAL)),
        np.add.reduceat(outputs & _CODE_POINT, boundaries[:-1], dtype=np.int64),
        count_per_text(find_positions(_SYMBOL)),
    )
    return pa.StructArray.from_arrays(counts, STATISTICS)


def _transduce(table: np.ndarray, stream: np.ndarray) -> np.ndarray:
    """Run the transducer and return the output flags for every byte."""
    padded = np.pad(stream, (_WARMUP_BYTES, _LANE_BYTES), constant_values=_END_BYTE)
    steps = sliding_window_view(padded, _WARMUP_BYTES + _LANE_BYTES)[
        ::_LANE_BYTES
    ].T.copy()
    states = np.full(steps.shape[1], _BETWEEN_WORDS_STATE << 8, np.uint16)
    for lanes in steps:
        entries = table.take(states | lanes)
        lanes[:], states = entries & 0xFF, entries & 0xFF00
    return steps[_WARMUP_BYTES:].T.ravel()[: len(stream)]


class _ByteSpans:
    """Spans of a byte stream, each stored as a sequence of 64-bit chunks."""

    def __init__(
        self, stream: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        self.lengths = ends - starts
        self.n_chunks = -(-self.lengths // _CHUNK_BYTES)
        self.firsts = lengths_to_offsets(self.n_chunks)[:-1]
        chunk_starts = concat_ranges(starts, self.n_chunks, _CHUNK_BYTES)
        self.remaining = (ends.repeat(self.n_chunks) - chunk_starts).astype(np.uint64)
        unaligned_view = np.ndarray(
            len(stream), "<u8", np.pad(stream, (0, _CHUNK_BYTES)), strides=(1,)
        )
        excess_bits = 8 * (_CHUNK_BYTES - np.minimum(self.remaining, _CHUNK_BYTES))
        self.chunks = unaligned_view[chunk_starts] << excess_bits >> excess_bits

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of every span."""
        mixed = (self.chunks + self.remaining * _HASH_MULTIPLIER) * _HASH_MULTIPLIER
        mixed = (mixed ^ mixed >> 32) * _HASH_MULTIPLIER
        return (np.add.reduceat(mixed, self.firsts) >> 32).astype(np.int64)

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of spans, given by index, contains the same bytes."""
        n_chunks = np.minimum(self.n_chunks[left], self.n_chunks[right])
        lhs, rhs = (
            self.chunks[concat_ranges(self.firsts[side], n_chunks)]
            for side in (left, right)
        )
        chunks_equal = np.logical_and.reduceat(
            lhs == rhs, lengths_to_offsets(n_chunks)[:-1]
        )
        return chunks_equal & (self.lengths[left] == self.lengths[right])

    def insert(self, counts: np.ndarray) -> np.ndarray:
        """Deduplicate the spans within each group and return a mask of those inserted.

        `counts` gives the sizes of consecutive groups, each of which has its own hash table with a
        load factor of at most 0.5. All spans use linear probing in parallel: a span stops at a slot
        that holds the same bytes, and moves to the next slot on a collision.
        """
        hashes = self.hashes()
        capacities = (2 * counts).repeat(counts)
        base_offsets = 2 * lengths_to_offsets(counts)[:-1].repeat(counts)
        table = np.full(2 * len(hashes), -1)
        inserted = np.zeros(len(hashes), bool)
        pending = np.arange(len(hashes))
        probes = hashes % capacities
        while len(pending):
            slots = base_offsets[pending] + probes
            is_empty = table[slots] < 0
            table[slots[is_empty]] = pending[is_empty]
            occupants = table[slots]
            done = occupants == pending
            inserted[pending[done]] = True
            hits = np.flatnonzero(~done & (hashes[occupants] == hashes[pending]))
            done[hits] = self.equal(pending[hits], occupants[hits])
            pending = pending[~done]
            probes = (probes[~done] + 1) % capacities[pending]
        return inserted
