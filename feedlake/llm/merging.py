"""Vectorized byte-pair encoding (BPE) merges over pre-tokens stored as ragged numpy arrays.

In each round, every sequence merges its lowest-ranked pair, with ties going to the leftmost. Pairs
that no lower-ranked merge can affect are merged in the same round, since they are guaranteed to
merge eventually. The output matches merging one pair at a time, but the number of rounds does not
grow with sequence length.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

from feedlake.llm.batches import lengths_to_offsets, concat_ranges
from feedlake.llm.vocabulary import RaggedArray, Vocabulary

# Sentinel row index for adjacent symbols that no merge joins, and for the end of a sequence.
_NO_PAIR = -1


class BpeMerger:
    """Applies BPE merges to sequences of character ids in rounds, until no merge applies.

    The lookup tables have one row per adjacent symbol pair. They store the pair's merged piece and
    rank, and the lowest rank at which the two could join after the left or right symbol has been
    merged into a larger piece. To break ties, a pair's delay is 1 if such a join always ranks
    after the merges that extend the left symbol.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        trees = _MergeTrees(vocabulary)
        none_id = vocabulary.none
        rows: dict[tuple[int, int], list[int]] = defaultdict(lambda: [none_id] * 3)
        zero_delay_pairs = set()
        for piece in sorted(trees.parts, key=trees.ranks.__getitem__, reverse=True):
            left, right = trees.parts[piece]
            rows[left, right][0] = piece
            for suffix in trees.outer_parts(left, side=1):
                rows[suffix, right][1] = piece
                if trees.ranks[piece] <= trees.latest(left):
                    zero_delay_pairs.add((suffix, right))
            for prefix in trees.outer_parts(right, side=0):
                rows[left, prefix][2] = piece
        table = np.array([*rows.values(), [none_id] * 3]).T.copy()
        self._pairs = pd.Index([left << 32 | right for left, right in rows])
        self._pieces, pieces = table[0], table[0].tolist()
        self._ranks, self._left_grown, self._right_grown = vocabulary.ranks.astype(
            np.int32
        )[table]
        self._delays = np.array(
            [*(pair not in zero_delay_pairs for pair in rows), 0], np.int32
        )
        self._may_go_early = np.array(list(map(trees.may_go_early, pieces)))
        self._strides, self._run_pieces = np.array(list(map(trees.run_step, pieces))).T
        self._reach = trees.reach

    def __call__(self, sequences: RaggedArray) -> RaggedArray:
        symbols = sequences.ids.astype(np.int64)
        lengths = np.diff(sequences.offsets)
        output_mask, stale = np.ones((2, len(symbols)), bool)
        # For each active symbol: its original position, and the table row of the pair it starts.
        positions = np.arange(len(symbols))
        rows = np.full(len(symbols), _NO_PAIR)
        while len(positions):
            stale_indices = np.flatnonzero(stale[:-1])
            offsets = lengths_to_offsets(lengths)
            pair_keys = (
                symbols[positions[stale_indices]] << 32
                | symbols[positions[stale_indices + 1]]
            )
            rows[stale_indices] = self._pairs.get_indexer(pair_keys)
            rows[offsets[1:] - 1] = _NO_PAIR
            selected, has_merges = self._choose(rows, offsets[:-1])
            active_mask = np.repeat(has_merges, lengths)
            stale = np.zeros(len(positions), bool)
            for starts, pieces, consumed in self._merges(rows, selected):
                symbols[positions[starts]] = pieces
                output_mask[positions[consumed]] = active_mask[consumed] = False
                stale[starts] = stale[starts - 1] = True
            active_indices = np.flatnonzero(active_mask)
            positions = positions[active_indices]
            rows = rows[active_indices]
            stale = stale[active_indices]
            lengths = np.diff(active_indices.searchsorted(offsets))[has_merges]
        return RaggedArray(
            symbols[output_mask].astype(np.int32),
            lengths_to_offsets(output_mask)[sequences.offsets],
        )

    def _choose(
        self, rows: np.ndarray, sequence_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the pairs to merge this round and a mask of unfinished sequences."""
        ranks = self._ranks[rows]
        sort_keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
        min_indices = np.minimum.reduceat(sort_keys, sequence_starts) & 0xFFFFFFFF
        has_merges = ranks[min_indices] < self._ranks[_NO_PAIR]
        left_bounds, right_bounds = self._soonest(rows, ranks)
        selected_mask = self._may_go_early[rows]
        selected_mask[1:] &= ranks[1:] < left_bounds[:-1]
        selected_mask[:-1] &= ranks[:-1] <= right_bounds[1:]
        selected_mask[min_indices[has_merges]] = True
        return np.flatnonzero(selected_mask), has_merges

    def _soonest(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower bounds on each pair's merge rank, for pieces growing from the left and right."""
        left = ranks.copy()
        right = ranks.copy()
        delays = self._delays[rows[1:]]
        left_grown = self._left_grown[rows[1:]]
        right_grown = self._right_grown[rows[:-1]]
        for _ in range(self._reach):
            np.minimum(
                left[1:], np.maximum(left[:-1] + delays, left_grown), out=left[1:]
            )
            np.minimum(right[:-1], np.maximum(right[1:], right_grown), out=right[:-1])
        return left, right

    def _merges(
        self, rows: np.ndarray, selected: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start indices and ids of new pieces, and the indices of the symbols they consume.

        If a selected pair starts a run of one repeated symbol, the run is merged in bulk, unless
        the preceding symbol could merge into it first. The last few symbols of the run are
        deferred, since a piece growing from the right may consume them.
        """
        yield selected, self._pieces[rows[selected]], selected + 1
        run_starts = selected[self._strides[rows[selected]] > 0]
        run_starts = run_starts[
            self._right_grown[rows[run_starts - 1]] > self._ranks[rows[run_starts]]
        ]
        run_ends = np.flatnonzero(rows[1:] != rows[:-1])
        mergeable_lengths = np.maximum(
            run_ends[run_ends.searchsorted(run_starts)] - run_starts - self._reach, 0
        )
        counts = mergeable_lengths // self._strides[rows[run_starts]]
        run_rows = rows[run_starts].repeat(counts)
        strides = self._strides[run_rows]
        starts = run_starts.repeat(counts) + strides * concat_ranges(
            np.zeros_like(counts), counts
        )
        yield starts, self._run_pieces[run_rows], concat_ranges(starts + 1, strides - 1)


class _MergeTrees:
    """Binary merge trees for a vocabulary, where `parts` maps each piece to its two children.

    A piece is built by the same merges in any context as it is in isolation.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ranks: list[int] = vocabulary.ranks.tolist()
        self.reach = max(map(len, vocabulary.spellings.values()))
        self.parts: dict[int, tuple[int, ...]] = {}
        self._wholes: dict[int, set[int]] = defaultdict(set)
        self._merges = vocabulary.merges
        self._none = vocabulary.none
        for piece, char_ids in vocabulary.spellings.items():
            for _, symbols in self._steps(char_ids):
                if len(symbols) == 2:
                    left, right = self.parts[piece] = tuple(symbols)
                    self._wholes[left].add(piece)
                    self._wholes[right].add(piece)
                    break

    def outer_parts(self, piece: int, side: int) -> Iterator[int]:
        """Yield a piece's leftmost (side 0) or rightmost (side 1) descendants, largest first."""
        while piece in self.parts:
            piece = self.parts[piece][side]
            yield piece

    def latest(self, piece: int) -> int:
        """Return the highest rank in a piece's merge tree, or -1 for a single character."""
        if piece not in self.parts:
            return -1
        return max(self.ranks[piece], *map(self.latest, self.parts[piece]))

    def may_go_early(self, piece: int) -> bool:
        """Return whether a piece can be merged out of rank order, i.e. all its parents rank higher."""
        return piece in self.parts and not self._due(piece, self.ranks[piece])

    def run_step(self, piece: int) -> tuple[int, int]:
        """Return the stride and resulting piece for merging a run of one repeated symbol.

        The stride is the number of symbols merged before the run's next pair. It is 2 unless the
        piece immediately consumes more symbols, as happens with spaces. It is 0 if the piece is
        not a doubled symbol, or if the run does not split into equal steps.
        """
        if piece not in self.parts or len(set(self.parts[piece])) > 1:
            return 0, piece
        symbol = self.parts[piece][0]
        rank = self.ranks[piece]
        run = [symbol] * (self.reach + 2)
        for merge_rank, (first, *rest) in itertools.islice(self._steps(run), 1, None):
            if merge_rank > rank:
                break
            if set(rest) == {symbol} and not self._due(first, rank):
                return len(run) - len(rest), first
        return 0, piece

    def _steps(self, initial_symbols: Sequence[int]) -> Iterator[tuple[int, list[int]]]:
        """Yield (merge rank, symbols) for a short sequence, initially and after each merge."""
        symbols, rank = list(initial_symbols), 0
        while len(symbols) > 1 and rank < self.ranks[self._none]:
            yield rank, symbols
            pieces = [
                self._merges.get(pair, self._none)
                for pair in itertools.pairwise(symbols)
            ]
            rank, index = min(
                (self.ranks[piece], index) for index, piece in enumerate(pieces)
            )
            symbols[index : index + 2] = [pieces[index]]

    def _due(self, piece: int, max_rank: int) -> list[int]:
        return [
            parent for parent in self._wholes[piece] if self.ranks[parent] <= max_rank
        ]


@lru_cache(maxsize=2)
def merger_of(vocabulary: Vocabulary) -> BpeMerger:
    """Return the merger for a vocabulary, cached so that a worker reuses it across tasks."""
    return BpeMerger(vocabulary)
