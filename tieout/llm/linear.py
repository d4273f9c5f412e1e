"""Linear classifiers for the small, bounded feature matrices built from training samples."""

from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
_MAX_ITERATIONS = 40


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(0, 1 - margins)
    return slack * slack, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_linear(
    features: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    loss: Loss,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias of an L2-regularised linear classifier.

    Minimises ``loss`` weighted by ``sample_weights``, plus half the squared norm of the weights and
    bias. Uses Newton's method with a step-halving line search.
    """
    signed = np.column_stack([features, np.ones(len(features), features.dtype)])
    signed[~is_positive] *= -1
    weights = np.zeros(signed.shape[1])
    margins = np.zeros(len(signed))

    def objective(trial_weights: np.ndarray, trial_margins: np.ndarray) -> float:
        return (
            sample_weights @ loss(trial_margins)[0] + trial_weights @ trial_weights / 2
        )

    for _ in range(_MAX_ITERATIONS):
        _, slope, curvature = loss(margins)
        active = curvature > 0
        gradient = weights + (sample_weights * slope).astype(signed.dtype) @ signed
        scaled = signed[active] * np.sqrt(sample_weights * curvature)[
            active, None
        ].astype(signed.dtype)
        step = np.linalg.solve(scaled.T @ scaled + np.eye(len(weights)), -gradient)
        margin_delta = signed @ step.astype(signed.dtype)
        current_objective = objective(weights, margins)
        if -gradient @ step <= 1e-5 * current_objective:
            break
        while objective(weights + step, margins + margin_delta) > current_objective:
            step, margin_delta = step / 2, margin_delta / 2
        weights = weights + step
        margins = margins + margin_delta
    return weights[:-1], float(weights[-1])
