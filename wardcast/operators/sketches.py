"""Sketch-based estimates with known error, computed in one scan without shuffling input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.distributions import QUARTILES
from wardcast.operators.roc import evaluate
from wardcast.session import coalesce_partitions

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Number of evenly spaced quantiles used to summarise each class's scores.
_SUMMARY_POINTS = 1_000

# Maximum difference between the empirical CDFs of a quantile summary and its class.
_SUMMARY_ERROR = 0.5 / _SUMMARY_POINTS + 2 / _QUANTILE_ACCURACY

# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of about 0.8%.
_REGISTER_BITS = 14


def approx_quartiles(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return a column's exact count, min and max, and its approximate quartiles, per group."""
    estimates = F.percentile_approx(
        column, list(QUARTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        coalesce_partitions(df)
        .groupBy(*by)
        .agg(
            F.count(column).alias("n"),
            F.min(column).alias(f"{column}_min"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(column).alias(f"{column}_max"),
        )
    )


def approx_roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ``auc`` per group, with ``auc_low`` and ``auc_high`` bounding the exact value.

    The estimate is the exact AUC of the two classes' quantile summaries. Replacing a class with its
    summary changes the AUC by at most the summary's error, regardless of distribution or ties.
    """
    sizes = F.struct("n_positive", "n_negative").alias("sizes")
    scores_by_label = F.posexplode(F.array("negatives", "positives")).alias(
        "label", "scores"
    )
    points = _class_quantile_summaries(scored_df, by).select(
        *by, sizes, scores_by_label
    )
    estimates = evaluate(
        points.withColumn("score", F.explode("scores")), [*by, "sizes"], edges=()
    )
    auc, margin = F.col("auc"), 2 * _SUMMARY_ERROR
    return estimates.select(
        *by,
        "sizes.*",
        auc,
        F.when(auc < margin, 0.0).otherwise(auc - margin).alias("auc_low"),
        F.when(auc > 1 - margin, 1.0).otherwise(auc + margin).alias("auc_high"),
    )


def approx_roc_curve(
    scored_df: DataFrame, by: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Estimate the maximum true-positive rate at ``steps + 1`` evenly spaced false-positive rates.

    The curve is within 0.001 of the exact one on both axes. Groups missing a class are excluded.
    """
    summaries = _class_quantile_summaries(scored_df, by).filter(
        "n_positive > 0 AND n_negative > 0"
    )
    points = summaries.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(steps)))
    )
    max_false_positives = F.floor(F.col("point_no") * _SUMMARY_POINTS / steps).cast(
        "int"
    )
    # The threshold is the highest score that must remain a true negative, or null if none must.
    points = points.withColumn(
        "bar", F.get("negatives", _SUMMARY_POINTS - 1 - max_false_positives)
    )
    true_positives = F.filter(
        "positives", lambda score: F.col("bar").isNull() | (score > F.col("bar"))
    )
    return points.select(
        *by,
        "point_no",
        (F.col("point_no") / steps).alias("fpr"),
        (F.size(true_positives) / _SUMMARY_POINTS).alias("tpr"),
    )


def approx_distinct_counts(
    df: DataFrame, by: str, columns_by_alias: Mapping[str, str], overall: str
) -> DataFrame:
    """Return exact ``n_rows`` and approximate distinct counts per group, plus a grand total.

    ``columns_by_alias`` maps each output name to the integer or string column it counts; null
    counts as one value. The grand total row is labelled ``overall`` and merges the group sketches
    instead of rescanning the rows.
    """
    group_sketches = df.groupBy(by).agg(
        F.count("*").alias("n_rows"),
        *(
            F.struct(
                F.hll_sketch_agg(column, _REGISTER_BITS).alias("sketch"),
                F.bool_or(F.col(column).isNull()).alias("has_null"),
            ).alias(name)
            for name, column in columns_by_alias.items()
        ),
    )

    def estimate_distinct(name: str) -> Column:
        has_null = (F.count_if(f"{name}.has_null") > 0).cast("int")
        return (
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch")) + has_null
        ).alias(name)

    totals = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *map(estimate_distinct, columns_by_alias),
    ]
    grand_total = group_sketches.agg(F.lit(overall).alias(by), *totals)
    return group_sketches.groupBy(by).agg(*totals).unionByName(grand_total)


def _class_quantile_summaries(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class sizes and ascending score quantiles (``negatives``, ``positives``) per group."""
    percentiles = ", ".join(
        f"{(index + 0.5) / _SUMMARY_POINTS}D" for index in range(_SUMMARY_POINTS)
    )
    summary = F.percentile_approx(
        "score", F.expr(f"array({percentiles})"), _QUANTILE_ACCURACY
    )
    by_class = coalesce_partitions(scored_df).groupBy(*by, "label")
    summaries = by_class.agg(F.count("*").alias("n"), summary.alias("summary"))
    is_positive = F.col("label") == 1
    return summaries.groupBy(*by).agg(
        F.sum(F.when(is_positive, F.col("n")).otherwise(0)).alias("n_positive"),
        F.sum(F.when(~is_positive, F.col("n")).otherwise(0)).alias("n_negative"),
        F.max(F.when(is_positive, F.col("summary"))).alias("positives"),
        F.max(F.when(~is_positive, F.col("summary"))).alias("negatives"),
    )
