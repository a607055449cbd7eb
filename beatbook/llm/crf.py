"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Each item has a set of named features, whose weights sum to the emission score for label 1, and a transition type
(stored in ``joints``): a small integer that encodes its relation to the previous item and selects the transition
matrix between their labels.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class LabelledSequence(NamedTuple):
    """A non-empty labelled sequence. Its first item follows an implicit start state with label 0."""

    features: Sequence[Collection[str]]
    joints: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature weights and transition scores, indexed as ``transitions[transition_type][previous_label][label]``."""

    weights: Mapping[str, float]
    transitions: list[list[list[float]]]

    def viterbi(
        self, features: Sequence[Collection[str]], transition_types: Sequence[int]
    ) -> list[int]:
        """Return the highest-scoring label sequence. Unknown features are ignored, and ties resolve to label 0."""
        best, backpointers = (0.0, -np.inf), []
        for names, transition_type in zip(features, transition_types, strict=True):
            from_0, from_1 = self.transitions[transition_type]
            path_scores = [
                (best[0] + from_0[label], best[1] + from_1[label]) for label in (0, 1)
            ]
            backpointers.append([int(via_1 > via_0) for via_0, via_1 in path_scores])
            best = max(path_scores[0]), max(path_scores[1]) + sum(
                self.weights.get(name, 0.0) for name in names
            )
        labels = [int(best[1] > best[0])]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def compute_pairwise_marginals(scores: np.ndarray) -> np.ndarray:
    """Compute the marginal probability of each adjacent label pair using the forward-backward algorithm.

    Both ``scores`` and the result are indexed by (step, sequence, previous label, label).
    """
    factors = np.exp(scores - scores.max(axis=(2, 3), keepdims=True))
    forward, backward = np.ones((2, *scores.shape[:3]))
    forward[0, :, 1] = 0
    for step in range(1, len(scores)):
        alpha = np.einsum("ca,cab->cb", forward[step - 1], factors[step - 1])
        beta = np.einsum("cab,cb->ca", factors[-step], backward[-step])
        forward[step] = alpha / alpha.sum(axis=1, keepdims=True)
        backward[-step - 1] = beta / beta.sum(axis=1, keepdims=True)
    joint = forward[..., None] * factors * backward[..., None, :]
    return joint / joint.sum(axis=(2, 3), keepdims=True)


def train(
    sequences: Sequence[LabelledSequence],
    n_transition_types: int,
    iterations: int = 80,
    penalty: float = 0.3,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with per-weight step sizes (Rprop)."""
    if not sequences:
        raise ValueError("There is nothing to train on.")
    items = [names for seq in sequences for names in seq.features]
    feature_ids = {name: i for i, name in enumerate(sorted(set().union(*items)))}
    rows, columns = np.array(
        [
            (row, feature_ids[name])
            for row, names in enumerate(items)
            for name in sorted(names)
        ]
    ).T
    type_ids = np.concatenate([seq.joints for seq in sequences])
    coords = tuple(
        np.array(
            [
                (step, i)
                for i, seq in enumerate(sequences)
                for step in range(len(seq.labels))
            ]
        ).T
    )
    label_pairs = np.concatenate(
        [2 * np.r_[0, seq.labels[:-1]] + seq.labels for seq in sequences]
    ).astype(int)
    observed = np.eye(4)[label_pairs]

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(feature_ids)], parameters[len(feature_ids) :].reshape(
            n_transition_types, 2, 2
        )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, transitions = unpack(parameters)
        # Shorter sequences are padded with zero scores for all labels, which leaves their marginals unchanged.
        scores = np.zeros((coords[0].max() + 1, len(sequences), 2, 2))
        scores[coords] = transitions[type_ids] + np.bincount(
            rows, weights[columns], len(items)
        )[:, None, None] * [0, 1]
        residuals = observed - compute_pairwise_marginals(scores)[coords].reshape(-1, 4)
        feature_grad = np.bincount(columns, residuals[:, 1::2].sum(axis=1)[rows])
        transition_grad = np.column_stack(
            [np.bincount(type_ids, resid, n_transition_types) for resid in residuals.T]
        )
        return np.r_[feature_grad, transition_grad.ravel()] - penalty * parameters

    parameters, step_sign = np.zeros((2, len(feature_ids) + 4 * n_transition_types))
    step_sizes = np.full_like(parameters, 0.1)
    for _ in range(iterations):
        grad_sign = np.sign(compute_gradient(parameters))
        sign_product = grad_sign * step_sign
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        step_sign = np.where(sign_product < 0, 0, grad_sign)
        parameters = parameters + step_sizes * step_sign
    weights, transitions = unpack(parameters)
    return LinearChainCRF(
        dict(zip(feature_ids, weights.tolist(), strict=True)), transitions.tolist()
    )
