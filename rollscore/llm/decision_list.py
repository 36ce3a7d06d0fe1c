"""Decision list of threshold rules, learned by sequential covering with reduced-error pruning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

MAX_RULES = 32
MAX_CONDITIONS = 4
# Minimum support and precision to accept a rule, measured on examples no earlier rule covers.
MIN_SUPPORT = 2
MIN_PRECISION = 0.8

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate (``>`` or ``<=``) on a single statistic."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the predicate on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first matching rule applies."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    @classmethod
    def fit(cls, examples: Examples, labels: np.ndarray) -> DecisionList:
        """Learn rules that cover the positive examples. The input must already be shuffled.

        Each rule is grown on two thirds of the uncovered examples and pruned on the other third.
        """
        rules, uncovered = [], np.arange(len(labels))
        while labels[uncovered].any() and len(rules) < MAX_RULES:
            by_class = uncovered[np.argsort(~labels[uncovered], kind="stable")]
            is_holdout = np.arange(len(by_class)) % 3 == 2
            unpruned_rule = _grow_rule(examples, labels, by_class[~is_holdout])
            if not unpruned_rule:
                break
            rule = _prune_rule(unpruned_rule, examples, labels, by_class[is_holdout])
            covered = _filter_covered_rows(rule, examples, uncovered)
            if len(covered) < MIN_SUPPORT or labels[covered].mean() < MIN_PRECISION:
                break
            rules.append(rule)
            uncovered = np.setdiff1d(uncovered, covered)
        return cls(tuple(rules))

    def first_match(self) -> Column:
        """Return a CASE expression giving the first matching rule as a string, or null if none."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicates = (
                condition.holds(col(condition.statistic)) for condition in rule
            )
            case_expr = case_expr.when(
                reduce(and_, predicates), " AND ".join(map(str, rule))
            )
        return case_expr


def _filter_covered_rows(
    rule: Sequence[Condition], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds(examples[condition.statistic][rows])]
    return rows


def _grow_rule(
    examples: Examples, labels: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    rule = []
    while len(rule) < MAX_CONDITIONS and not labels[rows].all():
        candidates = [
            _find_best_threshold(statistic, above, values[rows], labels[rows])
            for statistic, values in examples.items()
            for above in (True, False)
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule.append(condition)
        rows = _filter_covered_rows([condition], examples, rows)
    return rule


def _find_best_threshold(
    statistic: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return the FOIL gain, relative margin and condition of the best split on one statistic."""
    order = np.argsort(-values if above else values)
    values = values[order]
    positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (positives[:-1] > 0))
    if not len(splits):
        return (0.0, 0.0), None
    gains = positives[splits] * np.log2(
        positives[splits] / (splits + 1) / labels.mean()
    )
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2].tolist()
    margin = abs(last_covered - first_uncovered) / np.ptp(values)
    return (gains.max(), margin), Condition(
        statistic, above, (last_covered + first_uncovered) / 2
    )


def _prune_rule(
    rule: Sequence[Condition],
    examples: Examples,
    labels: np.ndarray,
    holdout_rows: np.ndarray,
) -> tuple[Condition, ...]:
    """Drop trailing conditions if doing so improves accuracy on the holdout set."""

    def score_prefix(prefix: Sequence[Condition]) -> int:
        covered = _filter_covered_rows(prefix, examples, holdout_rows)
        return 2 * int(labels[covered].sum()) - len(covered)

    return tuple(
        max((rule[:length] for length in range(len(rule), 0, -1)), key=score_prefix)
    )
