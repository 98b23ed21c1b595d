"""Class balance statistics and class weights for imbalanced data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the negative (label 0) and positive (label 1) classes."""

    negative: int
    positive: int

    @classmethod
    def of(cls, df: DataFrame, label: str | Column = "label") -> ClassCounts:
        """Count the rows in each class in a single pass over the label column."""
        return cls(*df.select(label).toDF("label").agg(*class_sizes()).first())

    @property
    def total(self) -> int:
        """Total row count across both classes."""
        return self.negative + self.positive

    @property
    def ratio(self) -> float | None:
        """Negative-to-positive ratio, or None if there are no positives."""
        return self.negative / self.positive if self.positive else None

    def __str__(self) -> str:
        positive_rate = f"{self.positive / self.total:.1%}" if self.total else "none"
        return f"{self.total:,} rows, {positive_rate} positive"


def filter_by_class(df: DataFrame, label: int) -> DataFrame:
    """Return the rows with the given label."""
    return df.filter(F.col("label") == label)


def class_sizes() -> list[Column]:
    """Return aggregate expressions for ``n_negative`` and ``n_positive``."""
    label = F.col("label")
    return [
        F.count_if(label == 0).alias("n_negative"),
        F.count_if(label == 1).alias("n_positive"),
    ]


def class_balance(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, positive rate and negative-to-positive ratio per group."""
    return balance_from_counts(df.groupBy(*group_cols).agg(*class_sizes()), group_cols)


def balance_from_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``class_balance`` from pre-aggregated ``n_negative`` and ``n_positive`` counts."""
    n_rows = F.col("n_negative") + F.col("n_positive")
    return counts_df.select(
        *group_cols,
        n_rows.alias("n_rows"),
        "n_negative",
        "n_positive",
        F.try_divide("n_positive", n_rows).alias("positive_rate"),
        F.try_divide("n_negative", "n_positive").alias("class_ratio"),
    )


def class_distribution(df: DataFrame) -> DataFrame:
    """Return the count and proportion of labels 0 and 1, even if a class is empty."""
    label_counts = F.posexplode(F.array("n_negative", "n_positive")).alias("label", "n")
    counts_df = class_balance(df).select("n_rows", label_counts)
    return counts_df.select("label", "n", F.try_divide("n", "n_rows").alias("share"))


def balanced_class_weights(counts: ClassCounts) -> Column:
    """Return sample weights that sum to half the total row count within each class."""
    class_size = F.when(F.col("label") == 1, counts.positive).otherwise(counts.negative)
    return F.try_divide(F.lit(counts.total / 2), class_size)


def positive_class_weights(counts: ClassCounts) -> Column:
    """Return sample weights of 1 for negatives, with positives scaled to the same total weight."""
    return F.when(F.col("label") == 1, F.lit(counts.ratio).cast("double")).otherwise(
        1.0
    )
