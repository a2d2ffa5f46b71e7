"""A linear-chain conditional random field with two labels and named binary features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from martwright.llm.optimizer import minimize

_ZERO_TRANSITIONS = ((0.0, 0.0), (0.0, 0.0))

# Training steps through all sequences in lockstep, so longer ones are split into segments.
_SEGMENT_LENGTH = 256


class Position(NamedTuple):
    """A sequence element: its features and the type of ``edge`` from the previous element."""

    features: Sequence[str]
    edge: str


@dataclass(frozen=True)
class ChainCrf:
    """A CRF whose ``weights`` score the true label and ``transitions[edge][previous][label]`` label pairs."""

    weights: Mapping[str, float]
    transitions: Mapping[str, Sequence[Sequence[float]]]

    def decode(self, sequence: Sequence[Position]) -> list[bool]:
        """Return the most likely labels (Viterbi). The initial state is false, and ties go to false."""
        false_score = 0.0
        true_score = -np.inf
        backpointers = []
        for features, edge in sequence:
            from_0, from_1 = self.transitions.get(edge, _ZERO_TRANSITIONS)
            to_0 = (false_score + from_0[0], true_score + from_1[0])
            to_1 = (false_score + from_0[1], true_score + from_1[1])
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            false_score = max(to_0)
            true_score = max(to_1) + sum(self.weights.get(x, 0.0) for x in features)
        label, labels = bool(true_score > false_score), []
        for previous in reversed(backpointers):
            labels.append(label)
            label = bool(previous[label])
        return labels[::-1]


def train_crf(
    sequences: Sequence[Sequence[Position]],
    labels: Sequence[Sequence[bool]],
    l2_penalty: float = 0.3,
    steps: int = 80,
) -> ChainCrf:
    """Fit a CRF by maximizing the conditional log-likelihood minus ``l2_penalty`` times half the
    squared weights. With no training data, the model decodes every label as false."""
    positions = [position for sequence in sequences for position in sequence]
    if not positions:
        return ChainCrf({}, {})
    feature_names, feature_ids = _factorize(
        [name for position in positions for name in position.features]
    )
    position_ids = segment_ids(
        lengths_to_offsets(np.array([len(position.features) for position in positions]))
    )
    sequence_steps = concat_ranges(
        0, np.array([len(sequence) for sequence in sequences])
    )
    segment_steps = sequence_steps % _SEGMENT_LENGTH
    split_mask = (segment_steps == 0) & (sequence_steps > 0)
    edge_types, edge_ids = _factorize(
        ["cut" if is_split else x.edge for x, is_split in zip(positions, split_mask)]
    )
    step_indices = np.split(
        np.argsort(segment_steps, kind="stable"),
        np.cumsum(np.bincount(segment_steps))[:-1],
    )

    targets = np.array(
        [label for sequence_labels in labels for label in sequence_labels], int
    )
    observed = np.zeros((len(positions), 2, 2))
    observed[
        np.arange(len(targets)), np.roll(targets, 1) * (segment_steps > 0), targets
    ] = 1

    def gradient(parameters: np.ndarray) -> np.ndarray:
        scores = parameters[len(feature_names) :].reshape(-1, 2, 2)[edge_ids]
        scores[:, :, 1] += np.bincount(
            position_ids, parameters[feature_ids], len(positions)
        )[:, None]
        residuals = pair_marginals(scores, step_indices) - observed
        transition_grad = [
            np.bincount(edge_ids, residual) for residual in residuals.reshape(-1, 4).T
        ]
        feature_grad = np.bincount(
            feature_ids,
            residuals[:, :, 1].sum(axis=1)[position_ids],
            len(feature_names),
        )
        return (
            np.append(feature_grad, np.transpose(transition_grad))
            + l2_penalty * parameters
        )

    fitted = minimize(
        gradient, np.zeros(len(feature_names) + 4 * len(edge_types)), steps, 0.4
    )
    transitions = fitted[len(feature_names) :].reshape(-1, 2, 2).tolist()
    return ChainCrf(
        dict(zip(feature_names, fitted.tolist())), dict(zip(edge_types, transitions))
    )


def pair_marginals(
    scores: np.ndarray, step_indices: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute each position's (previous label, current label) marginals with forward-backward.

    The sequences are concatenated in ``scores``. ``step_indices[n]`` lists the n-th position of
    each sequence, so that every time step is vectorized across sequences.
    """
    potentials = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    forward = np.zeros((len(potentials), 2))
    backward = np.ones((len(potentials), 2))
    forward[step_indices[0], 0] = 1
    for indices in step_indices[1:]:
        alpha = np.einsum("np,npl->nl", forward[indices - 1], potentials[indices - 1])
        forward[indices] = alpha / alpha.sum(axis=1, keepdims=True)
    for indices in reversed(step_indices[1:]):
        beta = np.einsum("npl,nl->np", potentials[indices], backward[indices])
        backward[indices - 1] = beta / beta.sum(axis=1, keepdims=True)
    joint = forward[:, :, None] * potentials * backward[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)


def _factorize(values: list[str]) -> tuple[list[str], np.ndarray]:
    codes = {name: code for code, name in enumerate(sorted(set(values)))}
    return list(codes), np.array([codes[value] for value in values], np.int64)
