"""Exact ROC curves and AUC for any number of models at once.

Rows are pre-aggregated by distinct score, which removes skew from tied scores before the shuffle.
The distinct scores are then ranked within score ranges, so no model is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardcast.functions.metrics import confusion_metrics, predict_class
from wardcast.operators.ordering import (
    RANGE_ID,
    range_edges,
    exclusive_cumulative_sum,
    window_total,
    cumulative_sum,
    with_range_id,
)
from wardcast.session import get_parallelism

_SUBGROUP = ("attribute", "subgroup")


def score_counts(
    scored_df: DataFrame, by: Sequence[str], edges: Sequence[float] | None = None
) -> DataFrame:
    """Count negatives (``neg``) and positives (``pos``) per distinct score and add the range ID.

    ``edges`` are the ``range_edges`` of the scores. Pass them when they can be computed more
    cheaply than with an extra pass over ``scored_df``, for example before a join.
    """
    counts = scored_df.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 0).alias("neg"),
        F.count_if(F.col("label") == 1).alias("pos"),
    )
    return with_range_id(
        counts, "score", range_edges(scored_df, "score") if edges is None else edges
    )


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    edges: Sequence[float] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute class sizes, exact ``auc``, and confusion counts and metrics at 0.5 per group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counted as half. It is null if a class is absent. These concordant pairs are counted from
    ranks without a cross join: first within each score range, then across ranges.

    Each string column in ``within`` independently splits the groups into subgroups. The result
    then has one row per group, ``attribute`` (the column name) and ``subgroup`` (its value).
    """
    counts = score_counts(scored_df, [*by, *within], edges)
    if within:
        counts = _explode_subgroups(counts, by, within)
        by = [*by, *_SUBGROUP]
    neg = F.col("neg")
    pos = F.col("pos")
    prediction = predict_class(F.col("score"))
    range_window = Window.partitionBy(RANGE_ID, *by).orderBy("score")
    group_window = Window.partitionBy(*by).orderBy(RANGE_ID)
    negatives_below = (
        _negatives_ranked_below(range_window)
        if within
        else exclusive_cumulative_sum(neg, range_window) + neg / 2
    )
    # Pair counts are doubles because they overflow 64-bit integers at a few billion rows.
    per_range = (
        counts.withColumn("wins", pos * negatives_below)
        .groupBy(RANGE_ID, *by)
        .agg(
            *(F.sum(name).alias(name) for name in ("neg", "pos", "wins")),
            F.sum(neg * prediction).alias("fp"),
            F.sum(pos * prediction).alias("tp"),
        )
    )
    return (
        per_range.withColumn(
            "wins",
            F.col("wins")
            + pos.cast("double") * exclusive_cumulative_sum(neg, group_window),
        )
        .groupBy(*by)
        .agg(
            F.sum(neg + pos).alias("n"),
            F.sum(pos).alias("n_positive"),
            F.sum(neg).alias("n_negative"),
            F.sum(neg - F.col("fp")).alias("tn"),
            F.sum("fp").alias("fp"),
            F.sum(pos - F.col("tp")).alias("fn"),
            F.sum("tp").alias("tp"),
            F.try_divide(F.sum("wins"), F.sum(pos).cast("double") * F.sum(neg)).alias(
                "auc"
            ),
        )
        .withColumns(confusion_metrics())
    )


def roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), edges: Sequence[float] | None = None
) -> DataFrame:
    """Return the class sizes and exact area under the ROC curve for each group."""
    return evaluate(scored_df, by, edges).select(*by, "n_positive", "n_negative", "auc")


def fold_summary(fold_aucs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean, population standard deviation, min and max of the non-null fold AUCs."""
    return fold_aucs.groupBy(*by).agg(
        F.count("auc").cast("int").alias("n_folds"),
        F.avg("auc").alias("auc_mean"),
        F.stddev_pop("auc").alias("auc_std"),
        F.min("auc").alias("auc_min"),
        F.max("auc").alias("auc_max"),
    )


def roc_curve(
    scored_df: DataFrame, by: Sequence[str] = (), edges: Sequence[float] | None = None
) -> DataFrame:
    """Compute each group's ROC curve as (point_no, threshold, fp, tp, fpr, tpr).

    The curve starts at the origin and has one point per distinct score. Intermediate points with
    equal incoming and outgoing steps are redundant and are dropped; the first and last are always
    retained. Groups with a null key are excluded.
    """
    range_window = Window.partitionBy(RANGE_ID, *by).orderBy(F.desc("score"))
    step = F.struct("neg", "pos")
    # is_corner is null for the last point of a range, because its next step is in another range.
    points = score_counts(scored_df, by, edges).withColumns(
        {
            "is_corner": step != F.lead(step).over(range_window),
            "fp": cumulative_sum("neg", range_window),
            "tp": cumulative_sum("pos", range_window),
        }
    )
    global_points = (
        points.withColumn(
            "corners_before",
            exclusive_cumulative_sum(F.col("is_corner").cast("int"), range_window),
        )
        .join(_cross_range_stats(points, by), [RANGE_ID, *by])
        .withColumns(
            {name: F.col(name) + F.col(f"{name}_before") for name in ("fp", "tp")}
        )
    )

    is_first = F.col("fp") + F.col("tp") == F.col("neg") + F.col("pos")
    point_no = F.when(is_first, 1).otherwise(
        F.col("kept_before") + F.col("corners_before") + 1
    )
    point = _curve_point(point_no, F.col("score"), F.col("fp"), F.col("tp"))
    origin = _curve_point(F.lit(0), F.lit(None), F.lit(0), F.lit(0))
    curve = global_points.filter(
        is_first | F.coalesce("is_corner", "ends_in_corner")
    ).select(
        *by,
        F.inline(F.when(is_first, F.array(origin, point)).otherwise(F.array(point))),
        "n_negative",
        "n_positive",
    )
    rates = {
        "fpr": F.try_divide("fp", "n_negative"),
        "tpr": F.try_divide("tp", "n_positive"),
    }
    return curve.withColumns(rates).drop("n_negative", "n_positive")


def auc_from_curve(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``auc`` from stored ``roc_curve`` points, to avoid ranking the scores again."""
    segment_id = F.explode(F.array(F.col("point_no"), F.col("point_no") + 1))
    segments = (
        curve.withColumn("segment", segment_id)
        .groupBy(*by, "segment")
        .agg(
            ((F.max("fp") - F.min("fp")) * F.avg("tp")).alias("area"),
            F.max("fp").alias("fp"),
            F.max("tp").alias("tp"),
        )
    )
    n_pairs = F.max("fp").cast("double") * F.max("tp")
    return segments.groupBy(*by).agg(F.try_divide(F.sum("area"), n_pairs).alias("auc"))


def _explode_subgroups(
    counts: DataFrame, by: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Explode each ``score_counts`` row into one row per (attribute, subgroup) it belongs to.

    The counts are repartitioned by range first, so the exploded rows are ranked without another
    shuffle. The partition count is scaled by the same factor as the row count.
    """
    n_partitions = len(attributes) * get_parallelism(counts.sparkSession)
    pairs = [column for name in attributes for column in (F.lit(name), F.col(name))]
    # Unlike unpivot, stack preserves the partitioning.
    subgroups = F.stack(F.lit(len(attributes)), *pairs).alias(*_SUBGROUP)
    return counts.repartition(n_partitions, RANGE_ID, *by).select("*", subgroups)


def _negatives_ranked_below(score_window: WindowSpec) -> Column:
    """Count negatives below a row's score, with ties as half, even if several rows share it."""
    cumulative_window = score_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tie_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum("neg").over(cumulative_window) - F.sum("neg").over(tie_window) / 2


def _cross_range_stats(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the offsets, class totals and last-point corner flag for each group and range."""
    group_window = Window.partitionBy(*by).orderBy(F.desc(RANGE_ID))
    ranges = points.groupBy(RANGE_ID, *by).agg(
        F.sum("neg").alias("neg"),
        F.sum("pos").alias("pos"),
        F.count_if("is_corner").alias("inner_corners"),
        F.max_by("is_corner", "score").alias("starts_in_corner"),
        F.struct(
            *(F.max_by(name, "score").alias(name) for name in ("neg", "pos"))
        ).alias("entry"),
        F.struct(
            *(F.min_by(name, "score").alias(name) for name in ("neg", "pos"))
        ).alias("exit"),
    )
    ranges = ranges.withColumn(
        "ends_in_corner", ~F.col("exit").eqNullSafe(F.lead("entry").over(group_window))
    )
    n_corners = F.col("inner_corners") + F.col("ends_in_corner").cast("int")
    # The first point is retained even if it is not a corner, which shifts later point numbers by 1.
    first_is_corner = F.first(F.coalesce("starts_in_corner", "ends_in_corner")).over(
        group_window
    )
    return ranges.select(
        *by,
        RANGE_ID,
        "ends_in_corner",
        (
            exclusive_cumulative_sum(n_corners, group_window)
            + (~first_is_corner).cast("int")
        ).alias("kept_before"),
        exclusive_cumulative_sum("neg", group_window).alias("fp_before"),
        exclusive_cumulative_sum("pos", group_window).alias("tp_before"),
        window_total("neg", group_window).alias("n_negative"),
        window_total("pos", group_window).alias("n_positive"),
    )


def _curve_point(point_no: Column, threshold: Column, fp: Column, tp: Column) -> Column:
    return F.struct(
        point_no.cast("long").alias("point_no"),
        threshold.cast("double").alias("threshold"),
        fp.cast("long").alias("fp"),
        tp.cast("long").alias("tp"),
    )
