"""Weak supervision: fit a label model to noisy votes, then train a classifier without labelled data.

Both steps use the distinct combinations of votes and features, weighted by count. The number of combinations
doesn't grow with the corpus, and the result equals fitting on every candidate. A vote is 1, -1, or 0 to
abstain. See Dawid and Skene (1979), and Ratner et al., "Data Programming" (2016).
"""

from collections.abc import Sequence
from itertools import product

import numpy as np

PRIOR_VOTES = 20
UNSUPPORTED_PROBABILITY = 0.05
DROPOUT_WEIGHT = 0.2

_EM_ITERATIONS = 100
_NEWTON_STEPS = 30
_L2_PENALTY = 0.05
_PRIOR_ROWS = 5


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return positive-class posteriors, assuming a uniform class prior and conditionally independent labelers."""
    return 1 / (1 + np.exp(votes @ np.log((1 - reliabilities) / reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray,
    is_known_positive: np.ndarray,
    counts: np.ndarray,
    priors: Sequence[float],
) -> np.ndarray:
    """Estimate each labeler's accuracy using expectation-maximisation.

    Rows flagged ``is_known_positive`` have their posterior fixed at 1. Each prior counts as ``PRIOR_VOTES`` votes.
    """
    reliabilities = priors = np.array(priors)
    for _ in range(_EM_ITERATIONS):
        posteriors = np.where(
            is_known_positive, 1.0, compute_posteriors(votes, reliabilities)
        )[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        reliabilities = (expected_correct + PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
    return reliabilities


def build_design_matrix(votes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Build the classifier inputs: an intercept, positive and negative vote indicators, and the features."""
    return np.column_stack([np.ones(len(votes)), votes > 0, votes < 0, features])


def train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    is_known_positive: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to the posteriors and return one weight per :func:`build_design_matrix` column.

    Each row is augmented with copies that mask one vote, so the features learn to compensate when a labeler abstains.
    A few pseudo-observations of every vote combination cover combinations missing from the corpus.
    """
    n_labelers = len(reliabilities)
    pseudo_votes = np.array(list(product((-1, 0, 1), repeat=n_labelers)))
    votes, features = np.r_[votes, pseudo_votes], np.pad(
        features, ((0, len(pseudo_votes)), (0, 0))
    )
    counts = np.r_[counts, np.full(len(pseudo_votes), _PRIOR_ROWS)]
    targets = np.where(
        votes.any(axis=1),
        compute_posteriors(votes, reliabilities),
        UNSUPPORTED_PROBABILITY,
    )
    targets[np.flatnonzero(is_known_positive)] = 1.0

    dropout_masks = np.r_[np.ones((1, n_labelers)), 1 - np.eye(n_labelers)]
    inputs = np.concatenate(
        [build_design_matrix(votes * mask, features) for mask in dropout_masks]
    )
    sample_weights = np.r_[counts, (DROPOUT_WEIGHT * counts * (votes != 0).T).ravel()]
    targets = np.tile(targets, len(dropout_masks))
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        gradient = (
            inputs.T @ (sample_weights * (probs - targets)) + _L2_PENALTY * weights
        )
        hessian = inputs.T * (
            sample_weights * probs * (1 - probs)
        ) @ inputs + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, abs(step).max())
    return weights
