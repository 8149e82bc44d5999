"""Train a linear classifier from positive and unlabelled examples (PU learning).

The unlabelled examples contain both classes, so the loss on true negatives is estimated by treating
them all as negative and subtracting the positives' contribution. A model that overfits the
positives drives this estimate below zero. The non-negative risk estimator of Kiryo, Niu, du Plessis
and Sugiyama (2017) prevents that.
"""

import math
from typing import NamedTuple

import numpy as np

from holdings_spark.llm.rule_ensemble import sigmoid


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the training gradient with respect to each example's margin, using logistic loss.

    When the estimated negative-class risk is below zero, the gradient only moves it back towards
    zero.
    """
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    scores = sigmoid(margins)
    if negative_weights @ np.logaddexp(0, margins) < 0:
        return -negative_weights * scores
    return negative_weights * scores - positive_weights * (1 - scores)


def fit_linear(
    features: SparseMatrix,
    n_features: int,
    is_positive: np.ndarray,
    prior: float,
    l1_penalty: float,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative risk with Adam, and return the weights and bias.

    Weights are constrained to be non-negative, so a feature can raise a score but never lower it.

    Args:
        prior: fraction of positives among the unlabelled examples.
        l1_penalty: L1 regularization strength.
    """
    theta = np.append(np.zeros(n_features), math.log(prior / (1 - prior)))
    moment1 = np.zeros_like(theta)
    moment2 = np.zeros_like(theta)
    transposed = SparseMatrix(features.columns, features.rows, features.values)
    for step in range(1, steps + 1):
        margins = features.times(theta, len(is_positive)) + theta[-1]
        margin_grads = compute_risk_gradients(margins, is_positive, prior)
        weight_grads = transposed.times(margin_grads, n_features)
        gradient = np.append(weight_grads + l1_penalty, margin_grads.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-4)
        )
        theta -= 0.3 * (1 - step / steps) * direction
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta[:-1], float(theta[-1])
