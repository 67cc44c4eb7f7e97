"""Vectorized Viterbi decoding for batches of short sequences (Viterbi, 1967)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from feedlake.functions.binding import ColumnOrName
from feedlake.session import ship_package


def viterbi_decode(
    emissions: ColumnOrName, transitions: Sequence[Sequence[int]]
) -> Column:
    """Return the decoded state index for each distinct position, in ascending position order.

    `emissions` is an unordered array of structs with a position (`place`) and integer `weights`,
    one per state. Weights at the same position are summed. Moving from state s to state t at
    consecutive positions adds `transitions[s][t]`. The highest-scoring path is selected, with ties
    going to the lower state index.
    """
    transition_scores = np.array(transitions, np.int64)

    def decode(batch: pa.Array) -> pa.Array:
        positions, weights = batch.flatten().flatten()
        row_ids = np.arange(len(batch)).repeat(
            pc.list_value_length(batch).fill_null(0).to_numpy()
        )
        keys, key_indices = np.unique(
            row_ids << 32 | positions.to_numpy(), return_inverse=True
        )
        scores = np.zeros((len(keys), len(transition_scores)), np.int64)
        np.add.at(
            scores,
            key_indices,
            weights.flatten().to_numpy().reshape(-1, len(transition_scores)),
        )
        states = _decode_batch(
            scores, np.flatnonzero(np.diff(keys, prepend=-2) != 1), transition_scores
        )
        offsets = keys.searchsorted(np.arange(len(batch) + 1) << 32)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), states.astype(np.int32)
        )

    ship_package(SparkSession.active())
    return arrow_udf(decode, "array<int>")(emissions)


def _decode_batch(
    scores: np.ndarray, starts: np.ndarray, transition_scores: np.ndarray
) -> np.ndarray:
    """Decode all sequences in lockstep, sorted by length so that the active ones form a slice."""
    lengths = np.diff(starts, append=len(scores))
    order = np.argsort(-lengths)
    n_active = (-lengths[order]).searchsorted(-np.arange(1, lengths.max(initial=0)))
    step_indices = [
        starts[order[:count]] + step for step, count in enumerate(n_active, 1)
    ]
    backpointers = np.zeros_like(scores)
    for indices in step_indices:
        candidate_scores = scores[indices - 1, :, None] + transition_scores
        backpointers[indices] = candidate_scores.argmax(axis=1)
        scores[indices] += candidate_scores.max(axis=1)
    states = scores.argmax(axis=1)
    for indices in reversed(step_indices):
        states[indices - 1] = backpointers[indices, states[indices]]
    return states
