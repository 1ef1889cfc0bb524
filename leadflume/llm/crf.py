"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from leadflume.llm.descent import minimize

UNLABELLED = -1


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF that scores `features @ weights` per item labelled 1, plus `transitions[a, b]` where b follows a."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for the sequences in `features` delimited by `offsets`. Ties go to label 1."""
        scores = (features * self.weights).sum(axis=1).tolist()
        transitions = self.transitions.tolist()
        paths = (
            _viterbi(scores[start:end], transitions)
            for start, end in zip(offsets, offsets[1:])
            if start < end
        )
        return np.array([label for path in paths for label in path], bool)


def fit_chain_model(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    prior: ChainModel,
    prior_weight: float = 5.0,
    n_steps: int = 60,
) -> ChainModel:
    """Fit a CRF to (features, labels) sequences by maximising the likelihood under a Gaussian prior centred on `prior`.

    `UNLABELLED` items are marginalised out, so they still propagate evidence between their neighbours.
    """
    if not sequences:
        return prior
    shape = (max(len(seq_labels) for _, seq_labels in sequences), len(sequences))
    features = np.zeros((*shape, len(prior.weights)))
    labels = np.full(shape, UNLABELLED)
    sequence_mask = np.zeros(shape, bool)
    for seq_index, (seq_features, seq_labels) in enumerate(sequences):
        seq_slice = np.s_[: len(seq_labels), seq_index]
        features[seq_slice], labels[seq_slice], sequence_mask[seq_slice] = (
            seq_features,
            seq_labels,
            True,
        )
    allowed_labels = np.stack([labels != 1, labels != 0], axis=-1)

    def compute_gradients(
        weights: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        model = ChainModel(weights, transitions)
        free_counts = compute_expected_counts(
            model, features, sequence_mask, np.ones_like(allowed_labels)
        )
        clamped_counts = compute_expected_counts(
            model, features, sequence_mask, allowed_labels
        )
        deltas = (weights - prior.weights, transitions - prior.transitions)
        return [
            expected - observed + prior_weight * delta
            for expected, observed, delta in zip(free_counts, clamped_counts, deltas)
        ]

    return ChainModel(
        *minimize(
            compute_gradients, (prior.weights, prior.transitions), n_steps, rate=0.2
        )
    )


def compute_expected_counts(
    model: ChainModel,
    features: np.ndarray,
    sequence_mask: np.ndarray,
    allowed_labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected feature sums and transition counts with forward-backward, restricted to `allowed_labels`.

    The arrays are indexed by position and sequence; `sequence_mask` is false for padding after a sequence ends.
    """
    half_scores = np.clip(features @ model.weights / 2, -50, 50)
    emissions = np.exp(np.stack([-half_scores, half_scores], axis=-1)) * allowed_labels
    exp_transitions = np.exp(model.transitions)
    forward = np.empty_like(emissions)
    for position, emission in enumerate(emissions):
        unnormalized = emission * (
            forward[position - 1] @ exp_transitions if position else 1
        )
        forward[position] = unnormalized / unnormalized.sum(axis=1, keepdims=True)

    marginals = forward.copy()
    transition_counts = np.zeros((2, 2))
    for position in range(len(emissions) - 1, 0, -1):
        is_active = sequence_mask[position]
        prev_forward = forward[position - 1, is_active]
        posterior_ratio = marginals[position, is_active] / (
            prev_forward @ exp_transitions
        )
        transition_counts += exp_transitions * (prev_forward.T @ posterior_ratio)
        marginals[position - 1, is_active] = prev_forward * (
            posterior_ratio @ exp_transitions.T
        )
    return marginals[sequence_mask, 1] @ features[sequence_mask], transition_counts


def _viterbi(scores: list[float], transitions: list[list[float]]) -> list[bool]:
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score in scores[1:]:
        backpointers.append(
            (
                best_1 + trans_10 >= best_0 + trans_00,
                best_1 + trans_11 >= best_0 + trans_01,
            )
        )
        best_0, best_1 = (
            max(best_0 + trans_00, best_1 + trans_10),
            max(best_0 + trans_01, best_1 + trans_11) + score,
        )
    labels = [best_1 >= best_0]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]
