"""Cumulative-link regression with a logistic link (McCullagh, 1980), on sparse binary features.

An example's score is the sum of its features' weights. All grades share that score and differ only
in their ordered thresholds: ``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 800
_INITIAL_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class SparseExamples:
    """Binary feature matrix in COO format: example ``rows[i]`` has feature ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    n_features: int
    copies: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.copies))


def fit_ordinal(
    examples: SparseExamples, labels: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by penalised maximum likelihood.

    ``labels`` are zero-based. The optimiser is full-batch Adam, so training is deterministic.
    """
    n_features = examples.n_features
    n_thresholds = labels.max()
    # Parameter layout: the weights, the first threshold, then the log gaps between thresholds.
    params, first_moment, second_moment = (
        np.zeros(n_features + n_thresholds) for _ in range(3)
    )
    weights = params[:n_features]
    log_gaps = params[n_features + 1 :]

    def get_thresholds() -> np.ndarray:
        return np.cumsum([params[n_features], *np.exp(log_gaps)])

    for step in range(1, _TRAINING_STEPS + 1):
        weight_grad, threshold_grad = compute_gradients(
            examples, labels, weights, get_thresholds()
        )
        gap_grad = threshold_grad[::-1].cumsum()[::-1] * [1, *np.exp(log_gaps)]
        gradient = np.concatenate([weight_grad + l1 + l2 * weights, gap_grad])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params -= _INITIAL_LEARNING_RATE * (1 - step / _TRAINING_STEPS) ** 2 * update
        weights.clip(0, out=weights)
    return weights, get_thresholds()


def compute_gradients(
    examples: SparseExamples,
    labels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to weights and thresholds."""
    scores = examples.scores(weights)
    bounds = np.array([-np.inf, *thresholds, np.inf])
    lower, upper = bounds[labels], bounds[labels + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    score_grad = examples.copies * (prob_above - prob_below)
    bound_grad = np.bincount(
        labels, examples.copies * (prob_below + gap_term), len(bounds)
    )
    bound_grad -= np.bincount(
        labels + 1, examples.copies * (prob_above + gap_term), len(bounds)
    )
    weight_grad = np.bincount(
        examples.columns, score_grad[examples.rows], examples.n_features
    )
    return weight_grad, bound_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
