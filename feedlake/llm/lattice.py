"""Byte-pair encoding (BPE) by matching all vocabulary pieces against a suffix array of the text.

The pre-tokens in a batch are concatenated and their suffixes sorted. Two binary searches then find
all occurrences of a piece, each of which becomes a lattice edge from its start to its end position.
Edges are sorted by position and relaxed from left to right.

In a BPE model, the correct path is not the one with the highest total score. It is the unique path
on which every pair of adjacent pieces, encoded in isolation, yields the same two pieces (Berglund
and van der Merwe, 2023). An edge is therefore relaxed only if its piece is compatible with the
piece ending at its start. This matches standard BPE merging exactly, in time linear in the text.
"""

import itertools
import math
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedlake.llm.batches import concat_ranges
from feedlake.llm.vocabulary import RaggedArray, Vocabulary

# Symbols indexed per chunk, and the size limit of each worker's pair compatibility cache.
INDEX_SYMBOLS = 2**17
_MAX_CACHED_PAIRS = 2**20

# Edges are converted to Python ints in batches of this size.
_EDGE_BATCH_SIZE = 2**12

# Big-endian, so that rows of ids sort in the same order as their byte strings.
_ID_DTYPE = np.dtype(">u4")


class Lattice:
    """Segments sequences of character ids into vocabulary pieces.

    A prefix shared with the previous sequence is relaxed only once, so sorted input is the fastest
    to encode.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merges = vocabulary.merges
        self._gap = vocabulary.none
        ranks = vocabulary.ranks.tolist()
        self._ranks = {pair: ranks[piece] for pair, piece in self._merges.items()}
        # The separator between sequences is treated as a piece that never merges.
        self._spellings = vocabulary.spellings | {self._gap: [self._gap]}
        self._pieces = np.array(sorted(self._spellings, key=self._spellings.get))
        piece_symbols = [self._spellings[piece] for piece in self._pieces.tolist()]
        self._lengths = np.array(list(map(len, piece_symbols)))
        self._depth = int(self._lengths.max())
        self._lowest, self._highest = (
            _rows_as_bytes(
                np.array(
                    [
                        ids + [pad_id] * (self._depth - len(ids))
                        for ids in piece_symbols
                    ],
                    _ID_DTYPE,
                )
            )
            for pad_id in (0, self._gap)
        )
        self._history = cache(self._history)
        self._verdicts: list[dict[int, bool]] = [{} for _ in range(self._gap + 1)]

    def __call__(self, sequences: RaggedArray) -> RaggedArray:
        text = np.insert(sequences.ids, sequences.offsets[1:], self._gap)
        canonical_pos = _shared_prefix_positions(text, np.diff(sequences.offsets) + 1)
        last_piece = np.array(self._relax(text, canonical_pos))[canonical_pos].tolist()
        pos = len(text)
        path = []
        while pos:
            path.append(last_piece[pos])
            pos -= len(self._spellings[last_piece[pos]])
        pieces = np.array(path[::-1], np.int32)
        separators = np.flatnonzero(pieces == self._gap)
        return RaggedArray(
            pieces[pieces != self._gap],
            np.append(0, separators - np.arange(len(separators))),
        )

    def _relax(self, text: np.ndarray, canonical_pos: np.ndarray) -> list[int]:
        """Return the last piece of the encoding that ends at each canonical position."""
        last_piece = [self._gap] * (len(text) + 1)
        resolved_end = 0
        pair_cache = self._verdicts
        for chunk_start in range(0, len(text), INDEX_SYMBOLS):
            if sum(map(len, pair_cache)) > _MAX_CACHED_PAIRS:
                pair_cache[:] = [{} for _ in pair_cache]
            for start, end, piece in self._edges(text, canonical_pos, chunk_start):
                if end > resolved_end:
                    left = last_piece[start]
                    if (is_compatible := pair_cache[left].get(piece)) is None:
                        is_compatible = pair_cache[left][piece] = self._may_follow(
                            left, piece
                        )
                    if is_compatible:
                        last_piece[end], resolved_end = piece, end
        return last_piece

    def _edges(
        self, text: np.ndarray, canonical_pos: np.ndarray, chunk_start: int
    ) -> Iterator[tuple[int, ...]]:
        """Return (start, end, piece) for the matches in a chunk, ordered by end, longest first."""
        offset = max(chunk_start - self._depth, 0)
        chunk = text[offset : chunk_start + INDEX_SYMBOLS]
        suffixes = suffix_array(chunk, self._depth)
        padded = np.pad(chunk, (0, self._depth)).astype(_ID_DTYPE)
        index = _rows_as_bytes(sliding_window_view(padded, self._depth)[suffixes])
        lower_bounds = np.searchsorted(index, self._lowest)
        match_counts = np.searchsorted(index, self._highest, "right") - lower_bounds
        starts = suffixes[concat_ranges(lower_bounds, match_counts)] + offset
        ends = starts + np.repeat(self._lengths, match_counts)
        canonical_edges = np.flatnonzero(canonical_pos[ends] == ends)
        order = canonical_edges[
            np.argsort(ends[canonical_edges] << 32 | starts[canonical_edges])
        ]
        edges = np.stack(
            [canonical_pos[starts], ends, np.repeat(self._pieces, match_counts)],
            dtype=np.int32,
        )
        batches = np.split(order, range(_EDGE_BATCH_SIZE, len(order), _EDGE_BATCH_SIZE))
        return itertools.chain.from_iterable(
            zip(*edges[:, batch].tolist()) for batch in batches
        )

    def _history(self, piece: int) -> list[tuple[float, int, int]]:
        """Return a piece's merge history: each step's rank and the first and last symbol before it.

        The history is empty if the piece is unreachable by merging.
        """
        symbols, steps = list(self._spellings[piece]), []
        while True:
            ranks = [
                self._ranks.get(pair, math.inf) for pair in itertools.pairwise(symbols)
            ]
            min_rank = min(ranks, default=math.inf)
            steps.append((min_rank, symbols[0], symbols[-1]))
            if min_rank == math.inf:
                return [] if ranks else steps
            pos = ranks.index(min_rank)
            symbols[pos : pos + 2] = [self._merges[symbols[pos], symbols[pos + 1]]]

    def _may_follow(self, left: int, right: int) -> bool:
        """Check that both pieces are fully merged before any merge across their boundary applies."""
        left_history = self._history(left)
        right_history = self._history(right)
        i = 0
        j = 0
        while i < len(left_history) and right_history:
            (left_rank, _, last_symbol), (right_rank, first_symbol, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get((last_symbol, first_symbol), math.inf)
            # When ranks are tied, the leftmost merge is applied first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
        return bool(right_history)


@lru_cache(maxsize=2)
def lattice_of(vocabulary: Vocabulary) -> Lattice:
    """Return the lattice for a vocabulary, cached on each worker across tasks."""
    return Lattice(vocabulary)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by their first `depth` symbols, using prefix doubling."""
    ranks, span = symbols.astype(np.int64) + 1, 1
    while True:
        keys = ranks << 32
        keys[:-span] |= ranks[span:]
        order, span = np.argsort(keys), 2 * span
        if span >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


def _shared_prefix_positions(text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Map each position to its canonical position.

    That is the same offset in the first of the consecutive sequences sharing the prefix up to it.
    """
    positions = np.arange(len(text))
    depths = concat_ranges(np.zeros_like(lengths), lengths)
    prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
    is_mismatch = (prev_lengths == 0) | (text != text[positions - prev_lengths])
    is_canonical = (
        np.maximum.accumulate(np.where(is_mismatch, positions, 0)) >= positions - depths
    )
    by_depth = np.argsort(depths, kind="stable")
    canonical_pos = np.zeros(len(text) + 1, np.int64)
    canonical_pos[by_depth + 1] = (
        by_depth[np.maximum.accumulate(np.where(is_canonical[by_depth], positions, 0))]
        + 1
    )
    return canonical_pos


def _rows_as_bytes(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.itemsize * rows.shape[1]}").ravel()
