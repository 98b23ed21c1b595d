"""Model evaluation and threshold selection jobs over a score log with any number of models.

Unless a job states otherwise, rows without a 0/1 label or with an invalid score are filtered out,
and folds are pooled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast.functions.metrics import (
    METRICS,
    apply_threshold,
    is_probability,
    predict_class,
)
from wardcast.hospital import PATIENT_ID, ENCOUNTER_ID
from wardcast.models.calibration import Calibration
from wardcast.operators import classification, roc, thresholds
from wardcast.operators.classification import CONFUSION_CELLS, is_valid_scored_row
from wardcast.operators.joins import lookup_join
from wardcast.operators.ordering import range_edges, sort_by
from wardcast.operators.significance import auc_differences
from wardcast.plans.features import load_new_stays
from wardcast.scratch import materialize
from wardcast.sources.tables import read_table
from wardcast.sources.versions import publish

MODEL_KEYS = ["model"]

# Patient attributes used for subgroup metrics, and the placeholder for null values.
SUBGROUP_ATTRIBUTES = ("race", "gender", "age_numeric")
UNKNOWN_SUBGROUP = "?"


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log, keeping only rows with a valid label and score."""
    return read_table(spark, data_dir, "risk_scores").filter(is_valid_scored_row())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1 at the default threshold."""
    metrics = classification.classification_metrics(
        read_valid_scores(spark, data_dir), MODEL_KEYS
    )
    return metrics.drop(*CONFUSION_CELLS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of actual versus predicted readmissions."""
    return classification.confusion_matrix(
        read_valid_scores(spark, data_dir), MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve over all distinct scores, dropping redundant points."""
    return roc.roc_curve(read_valid_scores(spark, data_dir), MODEL_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return roc.roc_auc(read_valid_scores(spark, data_dir), MODEL_KEYS)


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each model pair for a significant AUC difference on the encounters both scored."""
    return auc_differences(read_valid_scores(spark, data_dir), ENCOUNTER_ID)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate every valid score to the positive rates observed in the validation folds."""
    score_log = read_table(spark, data_dir, "risk_scores")
    calibration = Calibration.fit(
        score_log.filter(is_valid_scored_row() & F.col("fold").isNotNull())
    )
    valid_df = score_log.filter(is_probability(F.col("score")))
    return calibration.transform(
        valid_df.select(ENCOUNTER_ID, "model", "fold", "label", "score")
    )


def held_out_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy, AUC and F1 across models on the holdout set only."""
    holdout_df = read_valid_scores(spark, data_dir).filter(F.col("fold").isNull())
    return roc.evaluate(holdout_df, MODEL_KEYS).select(
        "model", "n", "accuracy", "auc", "f1"
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the variation in each model's AUC across its validation folds."""
    validation_df = read_valid_scores(spark, data_dir).filter(F.col("fold").isNotNull())
    return roc.fold_summary(roc.roc_auc(validation_df, ["model", "fold"]), MODEL_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at 14 thresholds."""
    return thresholds.threshold_sweep(read_valid_scores(spark, data_dir), MODEL_KEYS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest F1 for each model."""
    best_df = thresholds.best_threshold(threshold_sweep(spark, data_dir), MODEL_KEYS)
    return best_df.drop("step", *CONFUSION_CELLS)


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's highest threshold with at least 70% recall and the resulting workload."""
    return thresholds.recall_target_threshold(
        read_valid_scores(spark, data_dir), MODEL_KEYS
    )


def validated_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's threshold on its validation folds and evaluate it on the holdout set."""
    is_holdout = F.col("fold").isNull()
    return thresholds.validated_threshold(
        read_valid_scores(spark, data_dir), is_holdout, MODEL_KEYS
    )


def tuned_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every valid score at both the default threshold and the model's tuned threshold.

    The tuned result, ``flagged``, is null for a model with no labelled scores to tune on.
    """
    scores = read_table(spark, data_dir, "risk_scores").filter(
        is_probability(F.col("score"))
    )
    thresholds_df = best_threshold(spark, data_dir).select("model", "threshold")
    return lookup_join(
        scores, materialize(thresholds_df), key="model", spread_by=ENCOUNTER_ID
    ).select(
        "model",
        ENCOUNTER_ID,
        "score",
        predict_class(F.col("score")).alias("prediction"),
        "threshold",
        apply_threshold(F.col("score"), F.col("threshold")).alias("flagged"),
    )


def follow_up_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List encounters flagged by the highest-AUC model at its tuned threshold, highest risk first.

    Unlabelled encounters are included because follow-up can still affect their outcome.
    """
    score_log = read_table(spark, data_dir, "risk_scores")
    model, threshold = _select_best_model_and_threshold(
        score_log.filter(is_valid_scored_row())
    )
    flagged_df = score_log.withColumn(
        "threshold", F.lit(threshold).cast("double")
    ).filter(
        (F.col("model") == model) & F.col("score").between(F.col("threshold"), 1.0)
    )
    patients = (
        read_table(spark, data_dir, "new_encounters")
        .select(ENCOUNTER_ID, PATIENT_ID)
        .distinct()
    )
    output_cols = [ENCOUNTER_ID, PATIENT_ID, "model", "score", "threshold"]
    follow_up_df = flagged_df.join(patients, ENCOUNTER_ID, "left").select(output_cols)
    return sort_by(follow_up_df, [F.desc("score"), ENCOUNTER_ID], "priority")


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by race, gender and age subgroup to identify performance disparities."""
    scores = read_valid_scores(spark, data_dir)
    attributes = load_new_stays(spark, data_dir).select(
        ENCOUNTER_ID, *SUBGROUP_ATTRIBUTES
    )
    subgroup_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN_SUBGROUP)).alias(name)
        for name in SUBGROUP_ATTRIBUTES
    ]
    joined_df = scores.join(attributes, ENCOUNTER_ID, "left").select(
        "model", "label", "score", *subgroup_cols
    )
    group_cols = ["model", "attribute", "subgroup"]
    metrics = roc.evaluate(
        joined_df, MODEL_KEYS, range_edges(scores, "score"), within=SUBGROUP_ATTRIBUTES
    )
    return metrics.select(
        *group_cols, "n", "n_positive", "accuracy", "recall", "f1", "auc"
    )


def evaluation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare all models in the score log and rank them by AUC, including those with no valid rows.

    Also writes the underlying ROC points, confusion matrices and threshold sweep.
    """
    score_log = read_table(spark, data_dir, "risk_scores")
    scores = score_log.filter(is_valid_scored_row())
    # Null the labels of invalid rows so they count in the model total but not the confusion matrix.
    masked_df = score_log.withColumn(
        "label", F.when(is_valid_scored_row(), F.col("label"))
    )
    tables = {
        "roc_points": roc.roc_curve(scores, MODEL_KEYS),
        "threshold_sweep": thresholds.threshold_sweep(scores, MODEL_KEYS),
        "default_cut_off": _adjust_for_invalid_rows(
            classification.classification_metrics(masked_df, MODEL_KEYS)
        ),
    }
    with publish(spark, output, "evaluation") as report:
        written = report.write_all(tables)
        counts = written["default_cut_off"]
        derived_tables = {
            "comparison": _build_model_comparison(
                counts, written["roc_points"], written["threshold_sweep"]
            ),
            "confusion": classification.unpivot_confusion_counts(
                counts.filter(F.col("n") > 0), MODEL_KEYS
            ),
        }
        return report.write_all(derived_tables)["comparison"]


def _select_best_model_and_threshold(
    scores: DataFrame,
) -> tuple[str | None, float | None]:
    ranked_df = (
        roc.roc_auc(scores, MODEL_KEYS)
        .dropna(subset="auc")
        .orderBy(F.desc("auc"), "model")
    )
    best_row = ranked_df.first()
    if best_row is None:
        return None, None
    sweep = thresholds.threshold_sweep(scores.filter(F.col("model") == best_row.model))
    return best_row.model, thresholds.best_threshold(sweep).first().threshold


def _adjust_for_invalid_rows(metrics: DataFrame) -> DataFrame:
    n_valid = sum(map(F.col, CONFUSION_CELLS))
    metric_cols = {name: F.when(n_valid > 0, F.col(name)) for name in METRICS}
    return metrics.withColumns(
        {"n": n_valid, "n_ignored": F.col("n") - n_valid, **metric_cols}
    )


def _build_model_comparison(
    counts: DataFrame, roc_points: DataFrame, sweep: DataFrame
) -> DataFrame:
    thresholds_df = thresholds.best_threshold(sweep, MODEL_KEYS).select(
        "model",
        F.col("threshold").alias("best_threshold"),
        F.col("f1").alias("best_f1"),
    )
    auc_df = roc.auc_from_curve(roc_points, MODEL_KEYS)
    comparison = counts.join(auc_df, "model", "left").join(
        thresholds_df, "model", "left"
    )
    rank_window = Window.orderBy(F.desc_nulls_last("auc"), "model")
    return comparison.select(
        *(
            "model",
            "n",
            "n_ignored",
            "accuracy",
            "auc",
            "f1",
            "best_threshold",
            "best_f1",
        ),
        F.row_number().over(rank_window).alias("auc_rank"),
    )
