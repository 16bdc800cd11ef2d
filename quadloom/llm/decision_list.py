"""Ordered threshold rules, learned by sequential covering with reduced-error pruning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]
_NUM_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        values = features[self.feature]
        return values > self.threshold if self.above else values < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<'} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Conjunctive rules that each predict the positive class, most informative first."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        predicates = [" AND ".join(map(str, rule)) for rule in self.rules]
        branches = "".join(
            f"  WHEN {predicate} THEN '{predicate}'\n" for predicate in predicates
        )
        return f"CASE\n{branches}END" if branches else "CAST(NULL AS string)"

    def first_match(self) -> Column:
        return F.expr(self.sql())


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that cover the positive rows, where ``labels`` is true.

    Each rule is grown on two thirds of the uncovered rows and pruned on the held-out fold. It is
    kept if it covers at least ``min_support`` positive rows and reaches ``min_precision`` on both
    splits. Learning stops when no choice of held-out fold yields such a rule.
    """
    rules = []
    uncovered = np.ones(len(labels), bool)
    failures = 0
    while failures < _NUM_FOLDS:
        rank_in_class = np.where(
            labels, np.cumsum(uncovered & labels), np.cumsum(~labels)
        )
        prune_mask = uncovered & (rank_in_class % _NUM_FOLDS == failures)
        grow_mask = uncovered & ~prune_mask
        rule = _prune_rule(
            _grow_rule(features, labels, grow_mask), features, labels, prune_mask
        )
        covered = _coverage_mask(rule, features, uncovered)
        meets_precision = all(
            (covered & split_mask).any()
            and labels[covered & split_mask].mean() >= min_precision
            for split_mask in (grow_mask, prune_mask)
        )
        if rule and meets_precision and labels[covered].sum() >= min_support:
            strictest_conditions = {
                (condition.feature, condition.above): condition for condition in rule
            }
            rules.append(tuple(strictest_conditions.values()))
            uncovered, failures = uncovered & ~covered, 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Rule, features: Features, row_mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [row_mask, *(condition.holds(features) for condition in rule)]
    )


def _grow_rule(features: Features, labels: np.ndarray, row_mask: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until only positives remain or there is no gain."""
    rule = ()
    while labels[row_mask].any() and not labels[row_mask].all():
        candidates = (
            _find_best_split(name, above, values[row_mask], labels[row_mask])
            for name, values in features.items()
            for above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 1e-9:
            break
        rule, row_mask = (*rule, condition), row_mask & condition.holds(features)
    return rule


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition over all splits between distinct values."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(
        (values[:-1] != values[1:]) & (true_positives[:-1] > 0)
    )
    if not len(split_indices):
        return 0.0, None
    gains = true_positives[split_indices] * np.log2(
        true_positives[split_indices] / (split_indices + 1) / labels.mean()
    )
    best_index = split_indices[gains.argmax()]
    return gains.max(), Condition(
        feature, above, _round_midpoint(*values[best_index : best_index + 2])
    )


def _round_midpoint(left: float, right: float) -> float:
    """Round the midpoint to the fewest significant digits, moving it by at most 1/8 of the gap."""
    midpoint = float(left + right) / 2
    tolerance = abs(left - right) / 8
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in candidates if abs(value - midpoint) <= tolerance), midpoint
    )


def _prune_rule(
    rule: Rule, features: Features, labels: np.ndarray, row_mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of ``rule`` with the best smoothed precision on held-out rows."""

    def smoothed_precision(length: int) -> float:
        covered_labels = labels[_coverage_mask(rule[:length], features, row_mask)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return rule[: max(range(1, len(rule) + 1), key=smoothed_precision, default=0)]
