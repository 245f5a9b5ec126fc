"""Logistic regression for positive-unlabelled (PU) learning on weighted points."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

_TRAINING_STEPS = 600
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 1e-3
# Features are proportions; floor the scale so that standardisation does not amplify tiny variations.
_MIN_SCALE = 0.1
# Failure probability of the confidence bound on the class prior.
_PRIOR_RISK = 0.1

# Maps margins to their losses for label 0 and the gradients of those losses.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LogisticModel:
    """Logistic model with separate feature weights above and below the positive mean. ``prior`` is the class prior."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            _build_design_matrix(features, self.centre, self.scale) @ self.weights
        )


def fit_positive_unlabelled(
    points: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> LogisticModel:
    """Fit a model to per-point example counts by minimising the non-negative PU risk (Kiryo et al., 2017).

    With the class prior ``p``, the risk is ``p R+(positives) + max(0, R-(unlabelled) - p R-(positives))``, where ``R+``
    and ``R-`` are the mean losses for labels 1 and 0. The second term clamps an unbiased estimate of the loss on
    negatives, which only overfitting can push below zero. If there are no positives, the model always predicts 0.5.
    """
    dimensions = points.shape[1]
    if not positive_counts.any():
        return LogisticModel(
            np.zeros(dimensions), np.ones(dimensions), np.zeros(2 * dimensions + 1), 0.5
        )
    positive_weights = positive_counts / positive_counts.sum()
    unlabelled_weights = unlabelled_counts / unlabelled_counts.sum()
    centre = positive_weights @ points
    scale = np.maximum(np.sqrt(unlabelled_weights @ (points - centre) ** 2), _MIN_SCALE)
    design = _build_design_matrix(points, centre, scale)

    def discriminator_gradient(margins: np.ndarray) -> np.ndarray:
        return unlabelled_weights * _sigmoid(margins) - positive_weights * _sigmoid(
            -margins
        )

    weights = np.zeros(design.shape[1])
    prior = _estimate_class_prior(
        design @ _minimise_with_adam(design, discriminator_gradient, weights),
        positive_counts,
        unlabelled_counts,
    )
    negative_weights = unlabelled_weights - prior * positive_weights

    def non_negative_risk_gradient(
        loss_fn: LossFunction, margins: np.ndarray
    ) -> np.ndarray:
        (negative_loss, negative_grad), (_, positive_grad) = loss_fn(margins), loss_fn(
            -margins
        )
        return (
            negative_weights * negative_grad * (negative_weights @ negative_loss > 0)
            - prior * positive_weights * positive_grad
        )

    # The bounded sigmoid loss is robust to noise in small samples, but saturates, so warm-start with the logistic loss.
    for loss_fn in (_logistic_loss, _sigmoid_loss):
        weights = _minimise_with_adam(
            design, partial(non_negative_risk_gradient, loss_fn), weights
        )
    return LogisticModel(centre, scale, weights, prior)


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins), _sigmoid(margins)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    losses = _sigmoid(margins)
    return losses, losses * (1 - losses)


def _estimate_class_prior(
    scores: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the positive class prior using best-bin estimation (Garg et al., 2021).

    The top-scoring bin is assumed to be all positive, so its ratio of unlabelled to positive fractions is the prior.
    The score threshold is chosen to minimise the upper confidence bound of that ratio.
    """
    order = np.argsort(-scores, kind="stable")
    top_positive, top_unlabelled = (
        np.cumsum(counts[order]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    error_bound = sum(
        math.sqrt(math.log(4 / _PRIOR_RISK) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_index = np.argmax(top_positive / (top_unlabelled + error_bound))
    return min(float(top_unlabelled[best_index] / top_positive[best_index]), 1.0)


def _minimise_with_adam(
    design: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. ``gradient_fn`` returns the risk gradient with respect to the margins."""
    weights, (first_moment, second_moment) = initial_weights.copy(), np.zeros(
        (2, len(initial_weights))
    )
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(design @ weights) @ design
        gradient[1:] += _WEIGHT_DECAY * weights[1:]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _build_design_matrix(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    standardised = (features - centre) / scale
    intercept = np.ones_like(standardised[..., :1])
    return np.concatenate(
        [intercept, np.maximum(standardised, 0), np.maximum(-standardised, 0)], axis=-1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
