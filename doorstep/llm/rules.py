"""Sparse rule ensembles (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow boosted trees generate candidate rules: each path from a root is a conjunction of threshold conditions.
Lasso logistic regression then fits the rule weights, shrinking most to zero. The remaining rules are evaluated
as a single Spark column expression.
"""

import functools
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from doorstep.llm.labels import logistic, prior_margin

TREE_ROW_SHARE = 0.7
TREE_FEATURE_SHARE = 0.5
SHRINKAGE = 0.3
MIN_LEAF_ROWS = 2
NEWTON_STEPS = 30
MAX_SWEEPS = 50
TOLERANCE = 1e-4


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray] | Column) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, given a struct column of features."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.5,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. `penalty` is the L1 regularization strength, relative to total log loss.

    For single-class or empty input, the model has no rules and its intercept is the smoothed prior.
    """
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior_margin(labels), {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    candidates = sorted(
        _boosted_paths(
            features, labels, num_trees, max_depth, np.random.default_rng(seed)
        ),
        key=len,
    )
    rules = list(
        {
            np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
            for rule in reversed(candidates)
        }.values()
    )[::-1]
    design = np.column_stack(
        [
            np.ones(len(labels), bool),
            *[_evaluate_rule(rule, features) for rule in rules],
        ]
    )
    intercept, *weights = _lasso_logistic(design, labels, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {
            rule: weight
            for rule, weight in zip(rules, weights)
            if abs(weight) > TOLERANCE
        },
    )


def _evaluate_rule(
    rule: Rule, features: Mapping[str, np.ndarray] | Column
) -> np.ndarray | Column:
    return functools.reduce(
        operator.and_, (condition.holds(features) for condition in rule)
    )


def _boosted_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield candidate rules by fitting each tree to the current residuals, with row and feature subsampling."""
    orders = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    residuals = labels - labels.mean()
    for _ in range(num_trees):
        names = rng.choice(
            list(features),
            int(np.ceil(TREE_FEATURE_SHARE * len(features))),
            replace=False,
        ).tolist()
        in_bag = rng.random(len(labels)) < TREE_ROW_SHARE
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            sample_mask = node_mask & in_bag
            candidates = names if len(path) < max_depth else []
            splits = [
                _best_split(name, features[name], orders[name], sample_mask, residuals)
                for name in candidates
            ]
            gain, name, threshold = max(splits, default=(0, "", 0))
            if gain > TOLERANCE:
                for condition in (
                    Condition(name, False, threshold),
                    Condition(name, True, threshold),
                ):
                    nodes.append(
                        ((*path, condition), node_mask & condition.holds(features))
                    )
                    yield (*path, condition)
            elif sample_mask.any():
                residuals[node_mask] -= SHRINKAGE * residuals[sample_mask].mean()


def _best_split(
    name: str,
    values: np.ndarray,
    order: np.ndarray,
    sample_mask: np.ndarray,
    residuals: np.ndarray,
) -> tuple[float, str, float]:
    """Return (gain, feature name, threshold) for the split on one feature that most reduces squared error.

    The threshold is the midpoint between two adjacent values.
    """
    order = order[sample_mask[order]]
    if len(order) < 2 * MIN_LEAF_ROWS:
        return 0.0, name, 0.0
    values = values[order]
    prefix_sums = np.cumsum(residuals[order])
    num_left = np.arange(1, len(order))
    num_right = len(order) - num_left
    gains = (
        (prefix_sums[:-1] - num_left * prefix_sums[-1] / len(order)) ** 2
        * len(order)
        / (num_left * num_right)
    )
    gains[
        (values[1:] == values[:-1]) | (np.minimum(num_left, num_right) < MIN_LEAF_ROWS)
    ] = 0
    best = gains.argmax()
    return float(gains[best]), name, float(values[best] + values[best + 1]) / 2


def _lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit lasso logistic regression with proximal Newton steps over the distinct rows of a binary design matrix.

    The first column (the intercept) is not penalized.
    """
    packed = np.packbits(np.column_stack([design, labels > 0]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    design, labels = design[unique_indices].astype(float), labels[unique_indices]
    penalties = np.append(0, np.full(design.shape[1] - 1, penalty))

    def objective(weights: np.ndarray) -> float:
        margins = design @ weights
        return counts @ (
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = logistic(design @ weights)
        gradient = design.T @ (counts * (probs - labels))
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = (
            design[:, active]
            * np.sqrt(counts * np.maximum(probs * (1 - probs), 1e-6))[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        previous_loss = objective(weights)
        while objective(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - objective(weights) < TOLERANCE:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from `initial_weights` that minimizes the quadratic approximation plus the L1 penalty."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for j, curvature in enumerate(hessian.diagonal()):
            rho = curvature * weights[j] - gradient[j]
            new_weight = (
                max(rho - penalties[j], 0) + min(rho + penalties[j], 0)
            ) / curvature
            if new_weight != weights[j]:
                gradient += hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < TOLERANCE:
            break
    return weights - initial_weights
