"""Classification metrics at the default threshold. Each operator uses a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.metrics import confusion_metrics, is_probability, predict_class

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def is_valid_scored_row() -> Column:
    """Check that a row's label is 0 or 1 and its score is a valid probability."""
    return F.col("label").isin(0, 1) & is_probability(F.col("score"))


def classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Compute n, tn, fp, fn, tp, accuracy, precision, recall and F1 per group.

    Supports both batch and streaming DataFrames.
    """
    label = F.col("label")
    prediction = predict_class(F.col("score"))
    confusion_counts = [
        F.count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return (
        scored_df.groupBy(*group_cols)
        .agg(F.count("*").alias("n"), *confusion_counts)
        .withColumns(confusion_metrics())
    )


def unpivot_confusion_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot tn, fp, fn and tp into four (label, prediction, n) rows, including zero counts."""
    cell_structs = [
        F.struct(
            F.lit(actual).alias("label"),
            F.lit(predicted).alias("prediction"),
            F.col(name).alias("n"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return counts_df.select(*group_cols, F.inline(F.array(*cell_structs)))


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows by actual and predicted class within each group."""
    return unpivot_confusion_counts(
        classification_metrics(scored_df, group_cols), group_cols
    )
