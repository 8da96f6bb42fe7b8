"""Weak supervision: fit models to the votes of noisy labelers, without ground-truth labels.

The fitting functions take distinct rows with their counts, so their cost doesn't grow with the corpus size.
"""

import numpy as np

# Prior on labeler accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20
# Clip accuracies so that no labeler gets a negative weight or is treated as always correct.
ACCURACY_RANGE = (0.55, 0.99)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's positive-class probability by expectation-maximisation.

    ``votes`` has one column per labeler: 1 for positive, -1 for negative, 0 to abstain. Labeler errors are assumed
    to be independent, as in Dawid and Skene (1979). The class prior is uniform, so class imbalance in the corpus
    doesn't outweigh the evidence for a row.
    """
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(500):
        posterior = sigmoid(votes @ np.log(accuracy / (1 - accuracy)))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        estimate = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        accuracy, prev_accuracy = np.clip(estimate, *ACCURACY_RANGE), accuracy
        if np.abs(accuracy - prev_accuracy).max() < 1e-7:
            break
    return accuracy, posterior


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    ridge: float = 0.1,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + ridge * weights
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-7:
            break
    return weights


def fit_sparse_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    n_weights: int,
    bias: float,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression like ``fit_logistic``, for rows of feature indices and with a fixed ``bias``.

    Uses gradient descent with Nesterov momentum, dividing each weight's gradient by an upper bound on its curvature.
    """

    def scatter_add(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, features.shape[1]), n_weights
        )

    curvature = scatter_add(counts) * features.shape[1] / 4 + ridge
    weights = lookahead = np.zeros(n_weights)
    for step in range(150):
        residuals = counts * (
            sigmoid(bias + lookahead[features].sum(axis=1)) - soft_labels
        )
        weights, prev_weights = (
            lookahead - (scatter_add(residuals) + ridge * lookahead) / curvature,
            weights,
        )
        lookahead = weights + (weights - prev_weights) * step / (step + 3)
    return weights
