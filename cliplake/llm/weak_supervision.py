"""Learn from labelers' votes when no ground-truth labels exist.

Both fitting steps take one row per distinct pattern of votes and features, with its count. Spark
aggregates a corpus into that table, whose size depends on the labelers and not on the corpus.
"""

from __future__ import annotations

import numpy as np

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def log_odds(accuracies: np.ndarray) -> np.ndarray:
    """Convert each labeler's accuracy to the log-odds weight of its vote."""
    return np.log(accuracies / (1 - accuracies))


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class posterior for each pattern of votes (1, -1 or 0)."""
    return _logistic(votes @ log_odds(accuracies))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    This is the one-coin model of Dawid and Skene (1979). Only patterns with multiple votes carry
    information about agreement. A weak prior regularises labelers that rarely overlap with others,
    and accuracies are clipped at 0.5, so no labeler is treated as worse than chance.
    """
    informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[informative]
    counts = counts[informative]
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, accuracies)
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        prev_accuracies = accuracies
        accuracies = (
            (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY)
            / (total_votes + _PRIOR_VOTES)
        ).clip(0.5)
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft targets by Newton's method, L2-regularised towards ``prior``."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - targets * logits)
        return cross_entropy + np.sum((weights - prior) ** 2) / 2

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        predicted = _logistic(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while (
            compute_loss(weights - step) >= compute_loss(weights)
            and np.abs(step).max() >= _TOLERANCE
        ):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
