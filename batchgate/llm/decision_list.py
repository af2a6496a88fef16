"""Ordered threshold rules, learned by sequential covering and applied as a single CASE expression.

The learner follows IREP* (Cohen, 1995). It grows a conjunction on two thirds of the uncovered examples,
prunes it on the held-out third, and stops when a rule fails validation on that holdout set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from batchgate.functions.sql import quote


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"

    def sql(self) -> str:
        return (
            f"{quote(self.feature)} {'>' if self.above else '<='} {self.threshold!r}D"
        )

    def holds(self, features: dict[str, np.ndarray]) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class. The first match wins, and no match means negative."""

    rules: tuple[Rule, ...] = ()

    def first_rule_sql(self) -> str:
        """Return a SQL expression for the description of the first matching rule, or null if none matches."""
        branches = [
            f"WHEN {' AND '.join(condition.sql() for condition in rule)} THEN '{' and '.join(map(str, rule))}'"
            for rule in self.rules
        ]
        return f"CASE {' '.join(branches)} END" if branches else "cast(NULL AS string)"


def learn_decision_list(
    feature_names: Sequence[str],
    examples: np.ndarray,
    labels: np.ndarray,
    *,
    min_support: int = 3,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules that cover the positive examples.

    ``examples`` has one column per feature name, and its rows must be shuffled. Each rule must cover at least
    ``min_support`` examples and reach ``min_precision`` both overall and on the holdout set.
    """
    features = dict(zip(feature_names, examples.T))
    uncovered = np.ones(len(labels), bool)
    holdout = np.arange(len(labels)) % 3 == 2
    rules = []
    while rule := _grow_rule(features, labels, uncovered & ~holdout):
        rule = _prune_rule(rule, features, labels, uncovered & holdout)
        covered = uncovered & np.logical_and.reduce(
            [condition.holds(features) for condition in rule]
        )
        label_subsets = [
            labels[mask] for mask in (covered, covered & holdout) if mask.any()
        ]
        if covered.sum() < min_support or any(
            subset.mean() < min_precision for subset in label_subsets
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    features: dict[str, np.ndarray], labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Greedily add conditions by FOIL gain until the rule covers no negatives or no split has positive gain."""
    rule: Rule = ()
    while labels[mask].any() and not labels[mask].all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name][mask], labels[mask])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & condition.holds(features)
    return rule


def _find_best_splits(
    feature_name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (gain, margin relative to the value range, condition)."""
    order = values.argsort(kind="stable")
    values = values[order]
    cum_positives = labels[order].cumsum()
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_indices):
        return []
    splits = []
    for above, n_positives, n_covered in (
        (False, cum_positives[split_indices], split_indices + 1),
        (
            True,
            cum_positives[-1] - cum_positives[split_indices],
            len(values) - split_indices - 1,
        ),
    ):
        gains = n_positives * (
            np.log(np.maximum(n_positives, 1) / n_covered)
            - np.log(cum_positives[-1] / len(values))
        )
        low = values[split_indices[gains.argmax()]]
        high = values[split_indices[gains.argmax()] + 1]
        margin = (high - low) / (values[-1] - values[0])
        splits.append(
            (
                round(gains.max(), 9),
                margin,
                Condition(feature_name, above, _round_midpoint(low, high)),
            )
        )
    return splits


def _round_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of ``low`` and ``high`` with few significant digits."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 4),
        float(low),
    )


def _prune_rule(
    rule: Rule, features: dict[str, np.ndarray], labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximizes holdout accuracy."""
    scores = []
    for condition in rule:
        mask = mask & condition.holds(features)
        scores.append(2 * labels[mask].sum() - mask.sum())
    return rule[: int(np.argmax(scores)) + 1]
