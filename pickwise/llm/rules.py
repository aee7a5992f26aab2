"""Sparse rule ensembles (Friedman and Popescu, 2008): tree paths as rules, weighted by a lasso logistic fit."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from pickwise.llm.arrays import sigmoid

Features = Mapping[str, np.ndarray]

_SHRINKAGE = 0.2
_ROW_SAMPLE_FRACTION = 0.6
_FEATURE_SAMPLE_FRACTION = 0.5
_MIN_LEAF = 3
_MIN_GAIN = 1.0
_LASSO_STEPS = 2000


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    """Return whether all conditions hold, given a mapping of feature arrays or a struct column."""
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a Spark expression over a struct of features."""
        terms = [
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: Features,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels between 0 and 1.

    A larger ``penalty`` selects fewer rules. If no rules are selected, the model predicts the smoothed label mean.
    """
    base_logit = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    paths = _boosted_paths(
        features, labels, base_logit, n_trees, max_depth, np.random.default_rng(seed)
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    rules_by_mask = {}
    for rule in sorted(set(paths), key=lambda rule: (len(rule), rule)):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    if not rules:
        return RuleEnsemble(base_logit, {})
    activations = np.column_stack([evaluate_rule(rule, features) for rule in rules])
    intercept, *weights = lasso_logistic(activations, labels, penalty).tolist()
    ranked_rules = sorted(zip(rules, weights), key=lambda pair: -abs(pair[1]))
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in ranked_rules if weight}
    )


def lasso_logistic(
    activations: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights minimising mean log loss plus ``penalty`` times the weights' L1 norm (FISTA)."""
    _, unique_rows, pattern_ids = np.unique(
        np.packbits(activations, axis=1), return_index=True, return_inverse=True, axis=0
    )
    frequencies = np.bincount(pattern_ids) / len(labels)
    positive_frequencies = np.bincount(pattern_ids, labels) / len(labels)
    means = frequencies @ activations[unique_rows]
    design = np.column_stack(
        [np.ones(len(unique_rows)), activations[unique_rows] - means]
    )
    step_size = 4 / np.linalg.eigvalsh((design.T * frequencies) @ design)[-1]
    soft_thresholds = np.append(0, np.full(len(means), step_size * penalty))

    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        updated = (
            lookahead
            - step_size
            * (frequencies * sigmoid(design @ lookahead) - positive_frequencies)
            @ design
        )
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - soft_thresholds, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return np.append(weights[0] - means @ weights[1:], weights[1:])


def _boosted_paths(
    features: Features,
    labels: np.ndarray,
    base_logit: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, and yield the path to every non-root node."""
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    logits = np.full(len(labels), base_logit)
    for _ in range(n_trees):
        probs = sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sample_mask = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        sampled_features = rng.choice(
            list(features),
            math.ceil(_FEATURE_SAMPLE_FRACTION * len(features)),
            replace=False,
        ).tolist()
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            train_mask = node_mask & sample_mask
            splits = []
            for name in sampled_features if len(path) < max_depth else []:
                rows = sort_indices[name][train_mask[sort_indices[name]]]
                splits.append(
                    (
                        *_best_split(
                            features[name][rows], residuals[rows], hessians[rows]
                        ),
                        name,
                    )
                )
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain < _MIN_GAIN:
                logits[node_mask] += (
                    _SHRINKAGE
                    * residuals[train_mask].sum()
                    / (hessians[train_mask].sum() + 1)
                )
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                yield tuple(sorted((*path, condition)))


def _best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the Newton gain and midpoint threshold of the best split of the sorted ``values``."""
    candidates = np.flatnonzero(values[:-1] < values[1:])
    candidates = candidates[
        (candidates + 1 >= _MIN_LEAF) & (candidates < len(values) - _MIN_LEAF)
    ]
    if not len(candidates):
        return 0.0, 0.0
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    left_residual = np.cumsum(residuals)[candidates]
    left_hessian = np.cumsum(hessians)[candidates]
    gains = left_residual**2 / (left_hessian + 1) + (
        total_residual - left_residual
    ) ** 2 / (total_hessian - left_hessian + 1)
    best = candidates[gains.argmax()]
    return (
        float(gains.max() - total_residual**2 / (total_hessian + 1)),
        float(values[best] + values[best + 1]) / 2,
    )


def _balanced_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
