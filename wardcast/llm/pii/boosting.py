"""Gradient-boosted oblivious trees on binary features, which score as one SQL expression.

An oblivious tree asks the same question throughout a level, so its leaf is an index into an array.
Fitting needs only a tally: how many candidates have each combination of features, and how many of
those are personal.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_L2_PENALTY = 1.0


class FeatureCounts(NamedTuple):
    """Distinct feature ``bits``, each with its ``total`` and its ``positive`` candidates."""

    bits: np.ndarray
    total: np.ndarray
    positive: np.ndarray


class Tree(NamedTuple):
    """The feature that each level tests, and the value of each leaf. Level n is bit n of a leaf."""

    features: tuple[int, ...]
    values: tuple[float, ...]


@dataclass(frozen=True)
class BoostedTrees:
    """A sum of trees, and the straight line that turns it into calibrated log-odds."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, tally: FeatureCounts, rounds: int = 40, depth: int = 4, rate: float = 0.4
    ) -> BoostedTrees:
        """Lower the log loss by a damped Newton step with every tree."""
        n_features = max(int(tally.bits.max()).bit_length(), 1)
        columns = [tally.bits >> feature & 1 for feature in range(n_features)]
        margins, trees = np.zeros(len(tally.bits)), []
        for _ in range(rounds):
            residuals, curvatures = _derivatives(margins, tally)
            features, leaves = [], np.zeros_like(tally.bits)
            for level in range(depth):
                options = [leaves | column << level for column in columns]
                steps = [
                    _newton_steps(split, residuals, curvatures, depth)
                    for split in options
                ]
                gains = [step[split] @ residuals for step, split in zip(steps, options)]
                features.append(int(np.argmax(gains)))
                leaves, values = options[features[-1]], rate * steps[features[-1]]
            margins += values[leaves]
            trees.append(Tree(tuple(features), tuple(values.tolist())))
        return cls(tuple(trees))

    def calibrated(self, held_out: FeatureCounts) -> BoostedTrees:
        """Fit the line to candidates that the trees have not seen (Platt scaling)."""
        design = np.column_stack(
            [self._sums(held_out.bits), np.ones(len(held_out.bits))]
        )
        line = identity = np.array([1.0, 0.0])
        for _ in range(100):
            residuals, curvatures = _derivatives(design @ line, held_out)
            hessian = design.T * curvatures @ design + _L2_PENALTY * np.eye(2)
            step = np.linalg.solve(
                hessian, design.T @ residuals - _L2_PENALTY * (line - identity)
            )
            line = line + np.clip(step, -0.1, 0.1)
        return replace(self, slope=float(line[0]), intercept=float(line[1]))

    def probabilities(self, bits: np.ndarray) -> np.ndarray:
        """The chance that a candidate is personal, for each combination of features."""
        return _sigmoid(self.slope * self._sums(bits) + self.intercept)

    def probability(self, bits: str) -> Column:
        """``probabilities`` as an expression over the named column."""
        terms = []
        for features, values in self.trees:
            leaf = " + ".join(
                f"getbit({bits}, {own}) * {2**n}" for n, own in enumerate(features)
            )
            terms.append(
                f"array({', '.join(f'{value!r}D' for value in values)})[{leaf}]"
            )
        return 1 / (
            1 + F.exp(-(self.slope * F.expr(" + ".join(terms)) + self.intercept))
        )

    def _sums(self, bits: np.ndarray) -> np.ndarray:
        return sum(
            np.take(
                values, sum((bits >> own & 1) << n for n, own in enumerate(features))
            )
            for features, values in self.trees
        )


def threshold_for_precision(
    probabilities: np.ndarray, tally: FeatureCounts, precision: float
) -> float:
    """The lowest probability, from one half up, above which candidates reach the precision."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        # The margin keeps rounding from deciding the candidates that sit on the threshold.
        selected = probabilities > threshold + 1e-9
        if tally.positive[selected].sum() >= precision * tally.total[selected].sum():
            break
    return float(threshold + 1e-9)


def _newton_steps(
    leaves: np.ndarray, residuals: np.ndarray, curvatures: np.ndarray, depth: int
) -> np.ndarray:
    pull, weight = (
        np.bincount(leaves, part, 1 << depth) for part in (residuals, curvatures)
    )
    return pull / (weight + _L2_PENALTY)


def _derivatives(
    margins: np.ndarray, tally: FeatureCounts
) -> tuple[np.ndarray, np.ndarray]:
    chance = _sigmoid(margins)
    return tally.positive - tally.total * chance, tally.total * chance * (1 - chance)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
