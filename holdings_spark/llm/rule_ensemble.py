"""Sparse ensemble of conjunctive rules, based on RuleFit (Friedman and Popescu, 2008).

Candidate rules are the root-to-node paths of shallow boosted trees. Lasso logistic regression
selects a small subset of them, which compiles to a human-readable Spark expression.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 2
_PENALTIES = np.geomspace(0.1, 0.0002, 10)


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def column(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """A logistic model whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a Spark expression over a struct of statistics."""
        terms = [
            F.when(
                reduce(and_, [cond.column(statistics) for cond in rule]), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    n_trees: int = 80,
    max_depth: int = 3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to a feature matrix and binary (0 or 1) labels.

    The lasso penalty is tuned on a validation set of every fourth row. Rules and weights are then
    refitted on all rows. If either class is missing, returns an intercept-only model with smoothed
    log-odds.
    """
    if len(set(labels)) < 2:
        return RuleEnsemble(_log_odds(labels), {})
    columns = dict(zip(feature_names, features.T.copy()))
    rng = np.random.default_rng(seed)

    def build_candidates(rows: np.ndarray | slice) -> tuple[list[Rule], np.ndarray]:
        train_columns = {name: column[rows] for name, column in columns.items()}
        rules = _generate_candidate_rules(
            train_columns, labels[rows], n_trees, max_depth, rng
        )
        return rules, np.array([_evaluate_rule(rule, columns) for rule in [(), *rules]])

    is_holdout = np.arange(len(labels)) % 4 == 3
    _, rule_matrix = build_candidates(~is_holdout)
    weight_path = _lasso_path(
        rule_matrix[:, ~is_holdout], labels[~is_holdout], _PENALTIES
    )
    losses = [
        _log_loss(_compute_margins(w, rule_matrix)[is_holdout], labels[is_holdout])
        for w in weight_path
    ]

    rules, rule_matrix = build_candidates(slice(None))
    *_, weights = _lasso_path(rule_matrix, labels, _PENALTIES[: np.argmin(losses) + 1])
    rule_weights = {
        rule: weight for rule, weight in zip(rules, weights[1:].tolist()) if weight
    }
    return RuleEnsemble(float(weights[0]), rule_weights)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _generate_candidate_rules(
    columns: dict,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> list[Rule]:
    """Extract rules from boosted trees, keeping the shortest of any that match the same rows."""
    n = len(labels)
    margins = np.full(n, _log_odds(labels))
    rules_by_mask = {}
    for tree_idx in range(n_trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        curvature = probs * (1 - probs)
        rows = rng.permutation(n)[: min(math.ceil(0.75 * n), 100 + 12 * math.isqrt(n))]
        for rule, is_leaf in _grow_tree(
            (), rows, 1 + tree_idx % max_depth, columns, residuals, rng
        ):
            mask = _evaluate_rule(rule, columns)
            if is_leaf:
                step = residuals[mask].sum() / (curvature[mask].sum() + 1)
                margins[mask] += _LEARNING_RATE * step
            key = np.packbits(mask).tobytes()
            rules_by_mask[key] = min(rules_by_mask.get(key, rule), rule, key=len)
    return [rule for rule in rules_by_mask.values() if rule]


def _grow_tree(
    path: Rule,
    rows: np.ndarray,
    depth: int,
    columns: dict,
    residuals: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[tuple[Rule, bool]]:
    """Fit a regression tree to the residuals, yielding ``(path, is_leaf)`` for each node."""
    candidates = (
        rng.permutation(list(columns))[: (len(columns) + 1) // 2].tolist()
        if depth
        else []
    )
    splits = [
        (*_find_best_split(columns[name][rows], residuals[rows]), name)
        for name in candidates
    ]
    gain, threshold, name = max(splits, default=(0, 0, ""))
    is_leaf = gain < 1e-9
    yield path, is_leaf
    if not is_leaf:
        for above in (False, True):
            child_rows = rows[(columns[name][rows] > threshold) == above]
            other_conditions = [cond for cond in path if cond[:2] != (name, above)]
            child_path = (*other_conditions, Condition(name, above, threshold))
            yield from _grow_tree(
                child_path, child_rows, depth - 1, columns, residuals, rng
            )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its midpoint threshold."""
    order = np.argsort(values)
    values, n = values[order], len(values)
    n_left = np.arange(1, n)
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * n
        / (n_left * (n - n_left))
    )
    gains[
        (values[1:] == values[:-1]) | (np.minimum(n_left, n - n_left) < _MIN_LEAF_ROWS)
    ] = 0
    if not gains.any():
        return 0.0, 0.0
    best_idx = gains.argmax()
    return float(gains[best_idx]), float(values[best_idx] + values[best_idx + 1]) / 2


def _evaluate_rule(rule: Rule, columns: dict) -> np.ndarray:
    all_rows = np.ones(len(next(iter(columns.values()))), bool)
    return reduce(
        and_,
        [(columns[name] > threshold) == above for name, above, threshold in rule],
        all_rows,
    )


def _lasso_path(
    rule_matrix: np.ndarray, labels: np.ndarray, penalties: Sequence[float]
) -> Iterator:
    """Yield the weights for each penalty in a decreasing sequence, using proximal Newton steps.

    ``rule_matrix`` has one row per rule. The first row is the unpenalized intercept. Each step
    updates an active set: the nonzero weights plus the few whose gradients most exceed their
    L1 penalty.
    """
    design = rule_matrix.astype(np.float32)
    weights = np.zeros(len(rule_matrix))
    weights[0] = _log_odds(labels)
    for penalty in penalties:
        l1_penalties = np.where(np.arange(len(weights)), penalty * len(labels), 0.0)
        objective = _log_loss(
            _compute_margins(weights, rule_matrix), labels
        ) + l1_penalties @ abs(weights)
        for _ in range(30):
            probs = sigmoid(_compute_margins(weights, rule_matrix))
            gradient = design @ (probs - labels).astype(np.float32)
            candidates = np.argsort(l1_penalties - abs(gradient), kind="stable")[:8]
            active = np.union1d([0, *np.flatnonzero(weights)], candidates)
            hessian = (
                rule_matrix[active] * (probs * (1 - probs) + 1e-6)
            ) @ rule_matrix[active].T
            step = np.zeros(len(weights))
            step[active] = (
                _coordinate_descent(
                    hessian, gradient[active], weights[active], l1_penalties[active]
                )
                - weights[active]
            )
            for step_size in 0.5 ** np.arange(8):
                new_weights = weights + step_size * step
                gain = (
                    objective
                    - _log_loss(_compute_margins(new_weights, rule_matrix), labels)
                    - l1_penalties @ abs(new_weights)
                )
                if gain > 0:
                    weights, objective = new_weights, objective - gain
                    break
            if gain < 1e-4 * objective:
                break
        yield weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic by coordinate descent."""
    weights = initial_weights.copy()
    gradient = gradient.astype(float)
    for _ in range(50):
        prev_weights = weights.copy()
        for j in np.flatnonzero(hessian.diagonal()):
            rho = weights[j] * hessian[j, j] - gradient[j]
            new_weight = (
                math.copysign(max(abs(rho) - l1_penalties[j], 0), rho) / hessian[j, j]
            )
            gradient += (new_weight - weights[j]) * hessian[j]
            weights[j] = new_weight
        if abs(weights - prev_weights).max() < 1e-3:
            break
    return weights


def _compute_margins(weights: np.ndarray, rule_matrix: np.ndarray) -> np.ndarray:
    nonzero = np.flatnonzero(weights)
    return weights[nonzero] @ rule_matrix[nonzero]


def _log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    return float(np.logaddexp(0, margins).sum() - margins @ labels)


def _log_odds(labels: np.ndarray) -> float:
    return math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
