"""Weak supervision: estimate labeler reliabilities with EM, then fit a classifier on soft labels.

This follows Dawid and Skene (1979) and Ratner et al., "Data Programming" (2016). It operates on
small aggregates whose size is independent of the corpus size.
"""

from __future__ import annotations

import numpy as np

# Prior on labeler reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
RELIABILITY_BOUNDS = (0.55, 0.99)

_EM_STEPS = 200
_DESCENT_STEPS = 300


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def log_odds(probability):
    return np.log(probability / (1 - probability))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their counts.

    Only candidates with two or more votes are informative.
    """
    has_overlap = (votes != 0).sum(axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        positive_prob = sigmoid(votes @ log_odds(reliabilities))[:, None]
        correct_votes = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        total_votes = counts @ (votes != 0)
        estimate = (correct_votes + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            total_votes + PRIOR_VOTES
        )
        reliabilities = estimate.clip(*RELIABILITY_BOUNDS)
    return reliabilities


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to rows of feature indices with soft labels.

    The weights have a unit-variance Gaussian prior centered on ``prior``. Each step divides the
    gradient by a bound on the curvature and applies Nesterov momentum.
    """

    def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(row_values, features.shape[1]), len(prior)
        )

    curvature = 1 + sum_by_feature(counts) * features.shape[1] / 4
    weights = lookahead = prior
    for step in range(_DESCENT_STEPS):
        errors = sigmoid(lookahead[features].sum(axis=1)) - labels
        gradient = sum_by_feature(counts * errors) + lookahead - prior
        new_weights = lookahead - gradient / curvature
        weights, lookahead = new_weights, new_weights + (
            new_weights - weights
        ) * step / (step + 3)
    return weights
