"""Cumulative-link (proportional odds) regression on a sparse matrix.

P(grade <= k) = logistic(cutpoints[k] - weights . features): all grades share one weight vector and
differ only in their ordered cutpoints. See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FIT_ITERATIONS = 600
INITIAL_LEARNING_RATE = 0.5
GRADIENT_DECAY, SQUARE_DECAY = 0.9, 0.99


class CooMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format, storing the row, column and value of each entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> CooMatrix:
        return CooMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def grade_probabilities(scores: np.ndarray, cutpoints: np.ndarray) -> np.ndarray:
    """Return the probability of each grade for each linear score."""
    return np.diff(_cumulative_probabilities(scores, cutpoints), axis=1)


def fit_cumulative_link(
    features: CooMatrix, labels: np.ndarray, penalties: np.ndarray, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and cutpoints by minimising the negative log-likelihood plus a linear penalty.

    `labels` holds each row's zero-based grade, and `floors` holds each weight's lower bound. With a
    lower bound of 0, the penalty is equivalent to L1 (lasso) regularisation. To keep the cutpoints
    ordered, they are parameterised as the first cutpoint and the logarithms of the gaps.
    Optimisation uses full-batch projected Adam.
    """
    n_weights = features.shape[1]
    n_cutpoints = labels.max(initial=0)
    floors = np.concatenate([floors, np.full(n_cutpoints, -np.inf)])
    params, first_moment, second_moment = np.zeros((3, n_weights + n_cutpoints))
    for step in range(1, FIT_ITERATIONS + 1):
        gradient = _gradient(features, labels, params[:n_weights], params[n_weights:])
        gradient[:n_weights] += penalties
        first_moment += (1 - GRADIENT_DECAY) * (gradient - first_moment)
        second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
        direction = first_moment / (
            np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-9
        )
        params = np.maximum(
            params - INITIAL_LEARNING_RATE * (1 - step / FIT_ITERATIONS) * direction,
            floors,
        )
    return params[:n_weights], _cutpoints(params[n_weights:])


def _cutpoints(raw_cutpoints: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([raw_cutpoints[:1], np.exp(raw_cutpoints[1:])]))


def _cumulative_probabilities(scores: np.ndarray, cutpoints: np.ndarray) -> np.ndarray:
    bounds = np.concatenate([[-np.inf], cutpoints, [np.inf]])
    return 0.5 + 0.5 * np.tanh(0.5 * (bounds - scores[:, None]))


def _gradient(
    features: CooMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    raw_cutpoints: np.ndarray,
) -> np.ndarray:
    """Compute the negative log-likelihood gradient for the weights and unconstrained cutpoints.

    A row's likelihood is upper * (1 - lower) * (1 - exp(-gap)), where `lower` and `upper` are the
    cumulative probabilities bounding its grade. This form avoids division by near-zero values.
    """
    cumulative = _cumulative_probabilities(
        features.times(weights), _cutpoints(raw_cutpoints)
    )
    lower, upper = np.take_along_axis(cumulative, labels[:, None] + [0, 1], axis=1).T
    n_grades = len(raw_cutpoints) + 1
    cutpoint_grad = np.bincount(labels, upper - 1, n_grades)[:-1]
    cutpoint_grad = cutpoint_grad + np.bincount(labels, lower, n_grades)[1:]

    raw_grad = np.cumsum(cutpoint_grad[::-1], dtype=float)[::-1]
    gaps = np.exp(raw_cutpoints[1:])
    raw_grad[1:] = gaps * (raw_grad[1:] - np.bincount(labels)[1:-1] / np.expm1(gaps))
    return np.concatenate([features.transposed().times(1 - lower - upper), raw_grad])
