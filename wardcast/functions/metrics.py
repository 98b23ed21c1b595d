"""Column expressions for thresholding risk scores and computing confusion matrix metrics."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# The positive-class metrics trade off against each other as the threshold changes.
POSITIVE_CLASS_METRICS = ("precision", "recall", "f1")
METRICS = ("accuracy", *POSITIVE_CLASS_METRICS)


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]. NaN fails because Spark sorts it above all numbers."""
    return score.between(0.0, 1.0)


def predict_class(score: Column) -> Column:
    """Return the more probable class; a score of exactly 0.5 maps to 0."""
    return (score > 0.5).cast("int")


def apply_threshold(score: Column, threshold: Column | float) -> Column:
    """Return 1 if the score meets the threshold, else 0. Unlike ``predict_class``, ties give 1."""
    return (score >= threshold).cast("int")


def threshold_grid(
    start: float = 0.10, stop: float = 0.80, step: float = 0.05
) -> list[float]:
    """Return evenly spaced thresholds from ``start`` (inclusive) to ``stop`` (exclusive).

    Each threshold is the double nearest its decimal value. Floating-point addition would give
    0.15000000000000002 and miss scores of exactly 0.15.
    """
    lower, upper, increment = (Fraction(str(value)) for value in (start, stop, step))
    return [
        float(lower + i * increment)
        for i in range(math.ceil((upper - lower) / increment))
    ]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 where it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def confusion_metrics() -> dict[str, Column]:
    """Compute accuracy and positive-class precision, recall and F1 from tn, fp, fn and tp."""
    tn, fp, fn, tp = (F.col(name) for name in ("tn", "fp", "fn", "tp"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
