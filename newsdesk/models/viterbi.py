"""Batched Viterbi decoding (Viterbi, 1967): the highest-scoring state path for each sequence."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def viterbi_decode(
    scores: Column, transitions: Sequence[Sequence[float]], start_state: int
) -> Column:
    """Return the state path that maximises the sum of state and transition scores.

    ``scores`` holds one array per step, with one score per state. A transition from state a to b
    adds ``transitions[a][b]``, and negative infinity forbids it. The first step transitions from
    ``start_state``. Ties go to the lexicographically greatest path.
    """

    @arrow_udf("array<int>")
    def decode_batch(sequences: pa.Array) -> pa.Array:
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        step_scores = (
            sequences.flatten().flatten().to_numpy().reshape(-1, len(transitions))
        )
        offsets = pa.array(np.append(0, lengths.cumsum()), pa.int32())
        states = decode(step_scores, lengths, transitions, start_state)
        return pa.ListArray.from_arrays(offsets, states, mask=sequences.is_null())

    return decode_batch(scores)


def decode(
    scores: np.ndarray,
    lengths: np.ndarray,
    transitions: Sequence[Sequence[float]],
    start_state: int,
) -> np.ndarray:
    """NumPy kernel of :func:`viterbi_decode`, for concatenated sequences with one row per step."""
    transition_matrix = np.array(transitions)
    longest_first = np.argsort(-lengths)
    offsets = (lengths.cumsum() - lengths)[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    # Backward pass: the best score from each step and state to the end, including that step.
    suffix_scores = np.array(scores, float)
    for step in range(len(n_active) - 1, 0, -1):
        rows = offsets[: n_active[step]] + step
        suffix_scores[rows - 1] += (
            transition_matrix.T[:, None] + suffix_scores[rows].T[:, :, None]
        ).max(axis=0)
    states = np.empty(len(scores), np.int32)
    prev_states = np.full(len(lengths), start_state)
    for step, count in enumerate(n_active):
        rows = offsets[:count] + step
        totals = transition_matrix[prev_states[:count]] + suffix_scores[rows]
        states[rows] = prev_states = (
            len(transition_matrix) - 1 - totals[:, ::-1].argmax(axis=1)
        )
    return states
