"""DeLong's test for the difference between two models' AUCs (DeLong et al., Biometrics 1988).

The test needs each row's placement value: its rank among the rows of the other class. These come
from cumulative counts over distinct scores, which avoids cross joining positives and negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.balance import class_sizes
from wardcast.operators.ordering import range_edges, running_totals
from wardcast.operators.roc import score_counts
from wardcast.scratch import materialize, scratch_scope

# Critical z-value for a two-sided test at the 5% significance level.
Z_95 = 1.96

_MODEL_PAIR_COLUMNS = ["model_a", "model_b"]


def auc_differences(scored_df: DataFrame, key: str, z: float = Z_95) -> DataFrame:
    """Compare the AUCs of each pair of models on the rows that both scored with the same label.

    ``std_error`` is the standard error of the difference. It and ``is_significant`` are null unless
    each class has at least two rows. ``scored_df`` must have one row per ``key`` and ``model``.
    """
    left_df, right_df = (
        scored_df.select(key, "label", "model", "score").toDF(
            key, "label", f"model_{x}", f"score_{x}"
        )
        for x in "ab"
    )
    joined_df = left_df.join(right_df, [key, "label"]).filter("model_a < model_b")
    edges = range_edges(scored_df, "score")
    with scratch_scope(scored_df.sparkSession) as scope:
        paired_scores = materialize(joined_df.drop(key))
        placements = paired_scores
        for side in "ab":
            placements = placements.join(
                _concordant_counts(paired_scores, side, edges),
                [*_MODEL_PAIR_COLUMNS, "label", f"score_{side}"],
            )

        def mask_by_label(label: int, value: Column) -> Column:
            return F.when(F.col("label") == label, value)

        concordant_diff = F.col("wins_a") - F.col("wins_b")
        pair_stats = placements.groupBy(*_MODEL_PAIR_COLUMNS).agg(
            *class_sizes(),
            *(
                F.sum(mask_by_label(1, F.col(f"wins_{x}"))).alias(f"wins_{x}")
                for x in "ab"
            ),
            *(
                F.var_samp(mask_by_label(label, concordant_diff)).alias(
                    f"spread_{label}"
                )
                for label in (0, 1)
            ),
        )
        n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
        variance = F.col("spread_1") * F.col("n_positive") + F.col("spread_0") * F.col(
            "n_negative"
        )
        results = pair_stats.select(
            *_MODEL_PAIR_COLUMNS,
            "n_positive",
            "n_negative",
            *(F.try_divide(f"wins_{x}", n_pairs).alias(f"auc_{x}") for x in "ab"),
            F.try_divide(F.sqrt(variance), n_pairs).alias("std_error"),
            (F.abs(concordant_diff) > z * F.sqrt(variance)).alias("is_significant"),
        )
        return scope.keep(results)


def _concordant_counts(
    paired_scores: DataFrame, side: str, edges: Sequence[float]
) -> DataFrame:
    """For each label and score, count the concordant rows of the other class, with ties as half.

    The result is materialized so that adaptive query execution can split a join partition that is
    skewed by a heavily tied score.
    """
    counts = score_counts(
        paired_scores.withColumnRenamed(f"score_{side}", "score"),
        _MODEL_PAIR_COLUMNS,
        edges,
    )
    positives_above = F.col("total_pos") - F.col("running_pos") + F.col("pos") / 2
    negatives_below = F.col("running_neg") - F.col("neg") / 2
    concordant_by_label = F.array(
        F.when(F.col("neg") > 0, positives_above),
        F.when(F.col("pos") > 0, negatives_below),
    )
    placements = running_totals(
        counts, _MODEL_PAIR_COLUMNS, "score", ["neg", "pos"]
    ).select(
        *_MODEL_PAIR_COLUMNS,
        F.col("score").alias(f"score_{side}"),
        F.posexplode(concordant_by_label).alias("label", f"wins_{side}"),
    )
    return materialize(placements.dropna())
