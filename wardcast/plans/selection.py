"""Model selection jobs: holdout evaluation, cross-validation and hyperparameter tuning."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.hospital import ENCOUNTER_ID, TOP_FEATURES
from wardcast.models import inspection, validation
from wardcast.models.fitting import Scorer, TrainingRows, score_with_models
from wardcast.models.learners import Boosted, Forest, Learners, Logistic
from wardcast.models.preparation import Preprocessor
from wardcast.operators import roc, sampling, thresholds
from wardcast.operators.balance import ClassCounts
from wardcast.operators.classification import confusion_matrix
from wardcast.operators.ordering import range_edges
from wardcast.operators.sampling import NUM_FOLDS
from wardcast.plans.features import ModelCohort, TrainingSet
from wardcast.plans.training import fit_on_split
from wardcast.scratch import materialize, releases_scratch
from wardcast.session import run_concurrently, create_small_df
from wardcast.sources.versions import Version, publish

log = logging.getLogger(__name__)

# Candidate max_depth values for random forest tuning.
FOREST_DEPTHS = (6, 8, 10)


def compare_models(
    report: Version, dataset: TrainingSet, learners: Learners
) -> dict[str, DataFrame]:
    """Fit the three models concurrently, then write and return their test set evaluation tables.

    Every metric is computed from the written ``test_scores``, so the tables are always consistent.
    """
    spark = report.spark
    training_rows = TrainingRows(dataset.train, dataset.features, ENCOUNTER_ID)
    fit_actions = {
        learner.name: partial(training_rows.fit, learner) for learner in learners
    }
    models = run_concurrently(spark, fit_actions)
    scores = report.write(
        "test_scores", score_with_models(models, dataset.test, ENCOUNTER_ID)
    )
    score_bounds = range_edges(scores, "score")
    comparison = roc.evaluate(scores, ["model"], score_bounds).select(
        "model",
        F.array_position(F.lit(list(models)), F.col("model"))
        .cast("int")
        .alias("model_order"),
        F.lit(dataset.train.count()).cast("long").alias("n_train"),
        F.col("n").alias("n_test"),
        F.col("n_positive").alias("n_test_positive"),
        *("tn", "fp", "fn", "tp", "accuracy", "auc", "f1"),
    )
    impurity = inspection.impurity_importance(spark, models[Forest.name])
    gain = inspection.gain_importance(spark, models[Boosted.name])
    tables = {
        "roc_points": roc.roc_curve(scores, ["model"], score_bounds),
        "comparison": comparison,
        "confusion": confusion_matrix(scores, ["model"]),
        "forest_importance": inspection.top_k_features(impurity, len(dataset.features)),
        "boosting_top_features": inspection.top_k_features(gain, TOP_FEATURES),
    }
    return {"test_scores": scores, **report.write_all(tables)}


def cross_validate_models(dataset: TrainingSet, learners: Learners) -> DataFrame:
    """Compute each model's AUC per fold. Boosted fits start first because they are the slowest."""
    learners_by_name = {learner.name: learner for learner in reversed(learners)}
    return validation.cross_validate(
        dataset.train, dataset.features, ENCOUNTER_ID, learners_by_name
    )


def choose_threshold(report: Version, scores: DataFrame) -> DataFrame:
    """Write and return one model's threshold sweep, with the best F1 marked and logged."""
    marked_df = thresholds.mark_best(thresholds.threshold_sweep(scores))
    sweep = report.write("threshold_sweep", marked_df.orderBy("step"))
    log.info(
        "Best cut-off %(threshold).2f: precision %(precision).4f, recall %(recall).4f, F1 %(f1).4f",
        sweep.filter("is_best").first().asDict(),
    )
    return sweep


@releases_scratch
def model_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Learners = Learners(),
) -> DataFrame:
    """Compare the linear, random forest and boosted models on the same test set.

    Also writes their scores, ROC points, confusion matrices and feature importances.
    """
    dataset = ModelCohort.load(spark, data_dir).training_set()
    with publish(spark, output, "model-report") as report:
        return compare_models(report, dataset, learners)["comparison"]


def cross_validate(
    spark: SparkSession, data_dir: str, learners: Learners = Learners()
) -> DataFrame:
    """Estimate each model's AUC with stratified five-fold cross-validation on the training set."""
    return cross_validate_models(
        ModelCohort.load(spark, data_dir).training_set(NUM_FOLDS), learners
    )


@releases_scratch
def tune_threshold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Boosted = Boosted(),
) -> DataFrame:
    """Compute the boosted model's precision, recall and F1 at 14 thresholds and mark the best F1.

    The threshold is both selected and evaluated on the test set, so its F1 is slightly optimistic;
    ``validated_threshold`` uses separate data for each step.
    """
    dataset = ModelCohort.load(spark, data_dir).training_set()
    scored_df = fit_on_split(learner, dataset).score(dataset.test)
    with publish(spark, output, "threshold") as report:
        scores = report.write(
            "test_scores", scored_df.select(ENCOUNTER_ID, "label", "score")
        )
        return choose_threshold(report, scores)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, learner: Logistic = Logistic()
) -> DataFrame:
    """Compute out-of-fold risk scores, refitting the preprocessor and linear model per fold."""
    cohort = ModelCohort.load(spark, data_dir)
    folds_df = sampling.stratified_kfold(cohort.complete, ENCOUNTER_ID)

    def fit_fold(fold: int) -> Scorer:
        train_df = folds_df.filter(F.col("fold") != fold)
        preprocessor = Preprocessor.fit(train_df, cohort.features, cohort.categorical)
        return Scorer.fit(learner, preprocessor, train_df, ENCOUNTER_ID)

    scores = validation.score_out_of_fold(
        folds_df, ENCOUNTER_ID, {learner.name: fit_fold}
    )
    return scores.select(ENCOUNTER_ID, "label", "fold", "score")


def tune_forest_depth(
    spark: SparkSession,
    data_dir: str,
    learner: Forest = Forest(),
    depths: Sequence[int] = FOREST_DEPTHS,
) -> DataFrame:
    """Tune random forest depth by cross-validation and evaluate only the best on the test set."""
    dataset = ModelCohort.load(spark, data_dir).training_set(NUM_FOLDS)
    depths_desc = sorted(depths, reverse=True)
    candidates = {
        str(depth): replace(learner, max_depth=depth) for depth in depths_desc
    }
    summary = (
        validation.cross_validate(
            dataset.train, dataset.features, ENCOUNTER_ID, candidates
        )
        .select(F.col("model").cast("int").alias("max_depth"), "auc_mean", "auc_std")
        .distinct()
    )
    best_depth = (
        summary.orderBy(F.desc_nulls_last("auc_mean"), "max_depth").first().max_depth
    )
    best_model = fit_on_split(candidates[str(best_depth)], dataset)
    scores = materialize(best_model.score(dataset.test).select("label", "score"))
    test_auc = F.lit(roc.roc_auc(scores).first().auc).cast("double")
    is_best = F.col("max_depth") == best_depth
    return summary.withColumns(
        {"is_best": is_best, "test_auc": F.when(is_best, test_auc)}
    )


@releases_scratch
def boosting_learning_curve(
    spark: SparkSession, data_dir: str, learner: Boosted = Boosted()
) -> DataFrame:
    """Compute training and validation loss per boosting round to detect overfitting.

    Fold 0 is the validation set and the model is fitted on the remaining folds. Only the number
    of rounds with the lowest validation loss is evaluated on the test set.
    """
    dataset = ModelCohort.load(spark, data_dir).training_set(NUM_FOLDS)
    train_df = materialize(dataset.train)
    fit_df = train_df.filter("fold != 0")
    validation_df = train_df.filter("fold = 0")
    counts = ClassCounts.of(train_df)
    model = TrainingRows(fit_df, dataset.features, ENCOUNTER_ID, counts).fit(learner)
    train_losses, validation_losses = (
        inspection.staged_losses(model, df, learner.weights(counts, counts))
        for df in (fit_df, validation_df)
    )
    best_round = 1 + min(
        range(len(train_losses)), key=lambda index: validation_losses[index] or 0
    )
    test_scores = inspection.first_rounds(spark, model, best_round).score(dataset.test)
    test_auc = (
        roc.roc_auc(materialize(test_scores.select("label", "score"))).first().auc
    )
    sizes = (n_fit := fit_df.count(), counts.total - n_fit)
    rows = [
        (
            rounds,
            *sizes,
            *losses,
            rounds == best_round,
            test_auc if rounds == best_round else None,
        )
        for rounds, losses in enumerate(zip(train_losses, validation_losses), start=1)
    ]
    return create_small_df(
        spark,
        rows,
        "n_rounds int, n_fit bigint, n_validation bigint, train_loss double, "
        "validation_loss double, is_best boolean, test_auc double",
    )
