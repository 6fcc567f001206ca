"""A sparse logistic model over conjunctive rules.

Based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008): paths to the nodes of shallow boosted
trees form the candidate rules, and a lasso selects and weights a few. The model compiles to a column expression.
"""

import json
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.1
_SUBSAMPLE_FRACTION = 0.7
_MIN_LEAF_ROWS = 2
_LASSO_STEPS, _LASSO_TOLERANCE = 2000, 1e-4


class Condition(NamedTuple):
    """A threshold test (``>`` or ``<=``) on a single feature."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of feature arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold


Rule = tuple[Condition, ...]
Sample = dict[str, np.ndarray]


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose positive-class log-odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    rules: Sequence[tuple[Rule, float]] = ()

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a struct of features, using only built-in expressions."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def to_json(self) -> str:
        """Serialise the model to JSON so it can be saved and applied to other corpora."""
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Load a model serialised by ``to_json``."""
        payload = json.loads(text)
        rules = tuple(
            (tuple(Condition(*fields) for fields in rule), weight)
            for rule, weight in payload["rules"]
        )
        return cls(payload["intercept"], rules)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree, since a chain of additions can be too deep for Spark to analyse."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def fit_rule_ensemble(
    features: Sample,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on one array per feature and 0/1 labels. A larger ``penalty`` selects fewer rules.

    If no rule separates the labels, the model predicts their smoothed mean, which is 0.5 when there are no labels.
    """
    prior_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    candidate_rules = (
        _generate_boosted_rules(
            features, labels, n_trees, depth, np.random.default_rng(seed)
        )
        if len(labels)
        else []
    )
    # Deduplicate rules that split the sample identically, keeping the shortest.
    rule_by_split = {}
    for rule in sorted(candidate_rules, key=len):
        matches = _evaluate_rule(rule, features)
        rule_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(rule_by_split.values())
    if not rules:
        return RuleEnsemble(prior_log_odds)
    intercept, weights = _fit_logistic_lasso(
        np.column_stack([_evaluate_rule(rule, features) for rule in rules]),
        labels,
        penalty,
    )
    selected_rules = [
        (rule, weight)
        for rule, weight in zip(rules, weights.round(6).tolist())
        if weight
    ]
    return RuleEnsemble(
        round(intercept, 6),
        tuple(sorted(selected_rules, key=lambda pair: -abs(pair[1]))),
    )


def _generate_boosted_rules(
    features: Sample,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit each tree to the residuals of the previous trees, and yield the path to every node as a rule."""
    residuals = labels - labels.mean()

    def grow_tree(
        path: Rule, row_indices: np.ndarray, feature_names: Sequence[str]
    ) -> Iterator[Rule]:
        splits = [
            (
                *_find_best_split(features[name][row_indices], residuals[row_indices]),
                name,
            )
            for name in feature_names
            if len(path) < depth
        ]
        gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
        if gain <= 1e-9:
            if path:
                residuals[_evaluate_rule(path, features)] -= (
                    _LEARNING_RATE * residuals[row_indices].mean()
                )
            return
        for is_above in (True, False):
            condition = Condition(name, is_above, threshold)
            yield (*path, condition)
            yield from grow_tree(
                (*path, condition),
                row_indices[condition.holds(features)[row_indices]],
                feature_names,
            )

    for _ in range(n_trees):
        row_indices = rng.choice(
            len(labels), math.ceil(_SUBSAMPLE_FRACTION * len(labels)), replace=False
        )
        yield from grow_tree(
            (),
            row_indices,
            rng.choice(
                list(features), math.ceil(len(features) / 2), replace=False
            ).tolist(),
        )


def _find_best_split(values: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values)
    values = values[order]
    cumulative_sums = np.cumsum(targets[order] - targets.mean())
    left_sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
    left_sizes = left_sizes[
        (left_sizes >= _MIN_LEAF_ROWS) & (len(values) - left_sizes >= _MIN_LEAF_ROWS)
    ]
    if not len(left_sizes):
        return 0.0, 0.0
    gains = cumulative_sums[left_sizes - 1] ** 2 * (
        1 / left_sizes + 1 / (len(values) - left_sizes)
    )
    best_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(values[best_index - 1] + values[best_index]) / 2


def _fit_logistic_lasso(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit L1-penalised logistic regression by accelerated proximal gradient on the distinct rows of ``rule_matrix``."""
    packed = np.packbits(rule_matrix, axis=1)
    row_keys = packed.view(f"V{packed.shape[1]}").ravel()
    _, unique_indices, inverse_indices = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    mass = np.bincount(inverse_indices) / len(labels)
    positive_mass = np.bincount(inverse_indices, labels) / len(labels)
    means = rule_matrix.mean(axis=0)
    # Standardise the columns for faster convergence. The penalty still applies to weights on the original scale.
    stds = np.sqrt(means * (1 - means))
    design_matrix = np.column_stack(
        [np.ones(len(unique_indices)), (rule_matrix[unique_indices] - means) / stds]
    ).astype(np.float32)
    step_size = 4 / np.linalg.eigvalsh((design_matrix.T * mass) @ design_matrix)[-1]
    shrinkage = step_size * penalty * np.append(0, 1 / stds)

    weights = lookahead = np.zeros(design_matrix.shape[1])
    for iteration in range(_LASSO_STEPS):
        probabilities = (
            1 + np.tanh(design_matrix @ lookahead.astype(np.float32) / 2)
        ) / 2
        updated_weights = lookahead - step_size * (
            (mass * probabilities - positive_mass).astype(np.float32) @ design_matrix
        )
        prev_weights = weights
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - shrinkage, 0
        )
        if np.abs(weights - lookahead).max() < _LASSO_TOLERANCE * step_size:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    unscaled_weights = weights[1:] / stds
    return float(weights[0] - unscaled_weights @ means), unscaled_weights
