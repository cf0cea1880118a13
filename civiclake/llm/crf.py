"""Exact inference in linear-chain conditional random fields (Lafferty et al., 2001)."""

import numpy as np

from civiclake.llm.arrays import lengths_to_offsets, concat_ranges


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal label probabilities and the expected transition counts.

    `emissions` has one row per item, for concatenated sequences of the given `lengths`. Sequences
    are packed in time-major order, longest first, so each time step processes one contiguous slice.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    positions = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions, minlength=1))
    packed_indices = step_offsets[positions] + np.repeat(rank, lengths)
    step_offsets = step_offsets.tolist()
    steps = [
        (slice(prev, prev + end - start), slice(start, end))
        for prev, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:])
    ]

    emission_factors = np.empty(emissions.shape)
    emission_factors[packed_indices] = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=float
    )
    transition_factors = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1))
    forward = emission_factors.copy()
    forward[: step_offsets[1]] /= forward[: step_offsets[1]] @ ones
    for prev, curr in steps:
        curr_forward = forward[curr]
        curr_forward *= forward[prev] @ transition_factors
        scale = curr_forward @ ones
        curr_forward /= scale
        emission_factors[curr] /= scale

    backward = np.ones(emissions.shape)
    pairwise_sums = np.zeros(transition_factors.shape)
    for prev, curr in reversed(steps):
        weighted_backward = emission_factors[curr] * backward[curr]
        backward[prev] = weighted_backward @ transition_factors.T
        pairwise_sums += forward[prev].T @ weighted_backward
    forward *= backward
    return forward[packed_indices], pairwise_sums * transition_factors
