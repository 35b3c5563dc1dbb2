"""Logistic regression with soft labels and sparse binary features.

Spark first aggregates a bounded sample into distinct feature sets. The result is small enough that
Newton's method on the driver is faster than one of the hundred jobs a distributed optimiser would
run.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from instep.llm.arrays import Ragged

_L2_PENALTY = 0.05
_NEWTON_STEPS = 15
_CONJUGATE_GRADIENT_STEPS = 50


def _logits(feature_sets: Ragged, weights: np.ndarray) -> np.ndarray:
    return (
        np.bincount(
            feature_sets.owners(), weights[feature_sets.values], len(feature_sets)
        )
        + weights[-1]
    )


def predict_probabilities(feature_sets: Ragged, weights: np.ndarray) -> np.ndarray:
    """Return each feature set's positive-class probability. The last weight is the intercept."""
    return np.exp(-np.logaddexp(0, -_logits(feature_sets, weights)))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``A @ x = rhs`` for a positive definite ``A``, where ``matvec(v)`` returns ``A @ v``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if (squared_norm := residual @ residual) < 1e-16:
            break
        product = matvec(direction)
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution


def fit_weights(
    feature_sets: Ragged,
    counts: np.ndarray,
    label_sums: np.ndarray,
    features: int,
    penalty_factors: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit L2-regularised weights from each feature set's example count and label sum.

    The intercept has a negative prior, so predictions are negative in the absence of evidence.

    ``penalty_factors`` holds the sample weight of each feature's examples. The feature's penalty is
    scaled by it, as the penalty would otherwise outweigh the examples of a rare, oversampled feature.
    """
    set_idx = feature_sets.owners()
    prior = np.append(np.zeros(features), -1.0)
    factors = np.append(np.broadcast_to(penalty_factors, features), 1.0)
    # Precondition so that features with low sample weights do not slow the conjugate gradient solver.
    penalty = _L2_PENALTY * factors
    scale = factors**-0.5

    def sum_by_feature(set_values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(feature_sets.values, set_values[set_idx], features),
            set_values.sum(),
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = predict_probabilities(feature_sets, weights)
        gradient = sum_by_feature(counts * probs - label_sums) + penalty * (
            weights - prior
        )
        curvature = counts * probs * (1 - probs)

        def apply_hessian(direction: np.ndarray) -> np.ndarray:
            return (
                sum_by_feature(curvature * _logits(feature_sets, direction))
                + penalty * direction
            )

        return scale * _solve_conjugate_gradient(
            lambda v: scale * apply_hessian(scale * v), scale * gradient
        )

    def loss(weights: np.ndarray) -> float:
        logits = _logits(feature_sets, weights)
        delta = weights - prior
        return (
            counts @ np.logaddexp(0, logits)
            - label_sums @ logits
            + penalty * delta @ delta / 2
        )

    weights = prior
    for _ in range(_NEWTON_STEPS):
        step = newton_step(weights)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights
