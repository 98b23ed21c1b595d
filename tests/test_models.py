"""Tests for the linear model against a Newton's method reference and tree models on holdout data."""

import logging
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.support import (
    FAST_LEARNERS,
    assert_rows_equal,
    impute_and_encode,
    fit_reference_logistic,
    pairwise_auc,
    rows,
    settings,
    sigmoid,
    standardise_features,
)
from wardcast.errors import TrainingDataError
from wardcast.hospital import FEATURES
from wardcast.models.fitting import Scorer, TrainingRows, fit
from wardcast.models.learners import Boosted, Forest, Learners, Logistic
from wardcast.models.preparation import Preprocessor
from wardcast.operators.balance import ClassCounts
from wardcast.plans import features, selection
from wardcast.scratch import materialize
from wardcast.session import create_small_df
from wardcast.sources.versions import publish


def to_pandas_by_encounter(df):
    return df.toPandas().set_index("encounter_id").sort_index()


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic rows where ``signal`` predicts the label, ``noise`` is random and ``fixed`` is constant."""
    rng = np.random.default_rng(4)
    signal, noise = rng.integers(0, 10, (2, 1500))
    labels = (rng.random(1500) < sigmoid(signal - 8.0)).astype(int)
    data = np.column_stack(
        [np.arange(1500), labels, noise, signal, np.ones(1500, int)]
    ).tolist()
    return create_small_df(
        spark, data, "id bigint, label int, noise int, signal int, fixed int"
    )


def test_default_hyperparameters_are_passed_to_mllib(spark):
    counts = ClassCounts(80, 20)
    linear, forest, boosted = (learner.estimator(counts, 16) for learner in Learners())
    assert (linear.getMaxIter(), linear.getRegParam()) == (1000, 0.01)
    assert (forest.getNumTrees(), forest.getMaxDepth()) == (200, 10)
    assert (forest.getMinInstancesPerNode(), forest.getFeatureSubsetStrategy()) == (
        10,
        "4",
    )
    assert (boosted.getMaxIter(), boosted.getMaxDepth(), boosted.getStepSize()) == (
        300,
        6,
        0.05,
    )
    assert (boosted.getSubsamplingRate(), boosted.getFeatureSubsetStrategy()) == (
        0.8,
        "0.8",
    )
    assert forest.getSeed() == boosted.getSeed() == 42


@pytest.mark.parametrize(
    ("trees", "expected"), [(200, [50] * 4), (30, [15] * 2), (7, [7])]
)
def test_forest_splits_into_subforests_with_distinct_seeds(trees, expected):
    subforests = Forest(trees=trees).members()
    assert [subforest.trees for subforest in subforests] == expected
    assert len({subforest.seed for subforest in subforests}) == len(subforests)


def test_saved_forest_score_is_mean_of_tree_probabilities(spark, planted, tmp_path):
    preprocessor = Preprocessor.fit(planted, ["noise", "signal"], categorical=[])
    with publish(spark, str(tmp_path), "test") as version:
        Scorer.fit(FAST_LEARNERS.forest, preprocessor, planted, "id").save(version)
    scorer = Scorer.load(version)
    trees = [tree for subforest in scorer.model.members for tree in subforest.trees]
    row = scorer.score(planted).where("signal = 7").first()
    probs = [
        tree.predictProbability(Vectors.dense(row.noise, row.signal))[1]
        for tree in trees
    ]
    assert len(set(probs)) == FAST_LEARNERS.forest.trees and row.score == pytest.approx(
        np.mean(probs)
    )


def test_only_boosted_weights_use_full_training_set_in_validation(spark):
    positive_df = create_small_df(spark, [(1,)], "label int")
    weights = [
        learner.weights(ClassCounts(6, 2), ClassCounts(18, 2)) for learner in Learners()
    ]
    assert_rows_equal(positive_df.select(*weights), [(2.0, 2.0, 9.0)])


def test_out_of_fold_scores_use_only_other_folds(spark, awkward_data):
    raw_pdf = to_pandas_by_encounter(
        features.ModelCohort.load(spark, awkward_data).complete
    )
    scored_pdf = to_pandas_by_encounter(
        selection.out_of_fold_scores(spark, awkward_data)
    )
    assert (
        scored_pdf.label.equals(raw_pdf.label)
        and np.ptp(np.bincount(scored_pdf.fold, minlength=5)) <= 1
    )
    for fold in range(5):
        is_train = scored_pdf.fold != fold
        encoded_pdf = impute_and_encode(raw_pdf[is_train], raw_pdf)
        z_scores = standardise_features(encoded_pdf[is_train], encoded_pdf)
        intercept, coefficients = fit_reference_logistic(
            z_scores[is_train], raw_pdf.label[is_train]
        )
        expected = sigmoid(intercept + z_scores[~is_train] @ coefficients)
        np.testing.assert_allclose(scored_pdf.score[~is_train], expected, atol=1e-5)


@pytest.mark.parametrize("learner", [FAST_LEARNERS.forest, FAST_LEARNERS.boosted])
def test_tree_models_do_not_depend_on_row_order(planted, learner):
    input_cols = ["noise", "signal", "fixed"]
    reordered_df = planted.repartition(5).sortWithinPartitions(F.desc("id"))
    model, reordered_model = (
        fit(learner, df, input_cols, "id") for df in (planted, reordered_df)
    )
    assert_rows_equal(model.score(planted), rows(reordered_model.score(planted)))


@pytest.mark.parametrize("learner", [Logistic(), Forest(), Boosted()])
def test_training_requires_both_classes(planted, learner):
    negatives_df = planted.where("label = 0").withColumn("z_signal", F.col("signal"))
    with pytest.raises(TrainingDataError, match="0 with label 1"):
        fit(learner, negatives_df, ["signal"], "id")


def test_training_error_lists_features_with_nulls(planted):
    with_null_df = planted.withColumn("noise", F.when(F.col("id") > 0, F.col("noise")))
    with pytest.raises(TrainingDataError, match=r"\['noise'\]"):
        fit(Forest(), with_null_df, ["noise", "signal"], "id")


@pytest.mark.parametrize(("n_rows", "expected"), [(5_000, 1), (10_000_000, 300)])
def test_linear_fit_partition_count_scales_with_input_size(spark, n_rows, expected):
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        partitioned_df = Logistic().arrange(
            spark.range(0, n_rows, numPartitions=1000), "id", n_rows
        )
    assert partitioned_df.rdd.getNumPartitions() == expected


def test_learning_curve_matches_fits_with_fewer_rounds(spark, small_data):
    learner = Boosted(trees=4, max_depth=5, learning_rate=0.9)
    curve = sorted(
        selection.boosting_learning_curve(spark, small_data, learner).collect()
    )
    best = min(curve, key=lambda row: row.validation_loss)
    assert [row for row in curve if row.is_best or row.test_auc] == [best] != curve[-1:]

    prepared = features.ModelCohort.load(spark, small_data).training_set(folds=5)
    counts = ClassCounts.of(prepared.train)
    training_rows = TrainingRows(
        prepared.train.where("fold > 0"), FEATURES, "encounter_id", counts
    )
    for row in (curve[-1], best):
        scored_pdf = (
            training_rows.fit(replace(learner, trees=row.n_rounds))
            .score(prepared.rows)
            .toPandas()
        )
        losses = -np.log(
            np.where(scored_pdf.label, scored_pdf.score, 1 - scored_pdf.score)
        )
        weights = np.where(scored_pdf.label, counts.ratio, 1)
        masks = (scored_pdf.fold > 0, scored_pdf.fold == 0)
        assert row[1:3] == tuple(mask.sum() for mask in masks)
        assert row[3:5] == pytest.approx(
            [np.average(losses[m], weights=weights[m]) for m in masks]
        )
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert best.test_auc == pytest.approx(pairwise_auc(test_pdf.label, test_pdf.score))
