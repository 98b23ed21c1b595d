"""Tests that stratified splits and folds are exact, deterministic and independent of id order."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import physical_plan, rows
from wardcast.errors import TrainingDataError
from wardcast.operators import sampling
from wardcast.plans import features

CLASS_SIZES = st.fixed_dictionaries(
    {0: st.integers(0, 10**12), 1: st.integers(0, 10**12)}
)


def make_labelled_df(spark, n_negative, n_positive):
    df = spark.range(0, n_negative + n_positive, numPartitions=4)
    return df.withColumn("label", (F.col("id") < n_positive).cast("int"))


def sizes(df, *group_cols):
    return {
        tuple(row[:-1]): row[-1] for row in df.groupBy(*group_cols).count().collect()
    }


@given(CLASS_SIZES)
def test_train_class_sizes_preserve_class_proportions(class_sizes):
    total = sum(class_sizes.values())
    train_sizes = sampling.train_class_sizes(class_sizes)
    n_train = sum(train_sizes.values())
    assert total - n_train == (total + 4) // 5
    for label, size in class_sizes.items():
        assert abs(train_sizes[label] * total - n_train * size) * 2 <= total


def test_train_class_sizes_break_remainder_ties_towards_label_zero():
    assert sampling.train_class_sizes({1: 2, 0: 2}) == {0: 2, 1: 1}


@given(CLASS_SIZES, st.integers(2, 10))
def test_fold_sizes_are_balanced_overall_and_per_class(class_sizes, n_folds):
    sizes_by_label = sampling.fold_sizes(class_sizes, n_folds)
    assert {
        label: sum(fold_sizes) for label, fold_sizes in sizes_by_label.items()
    } == class_sizes
    for fold_sizes in [
        *sizes_by_label.values(),
        [sum(fold) for fold in zip(*sizes_by_label.values())],
    ]:
        assert len(fold_sizes) == n_folds and max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    ("n_negative", "n_positive", "expected_test"),
    [
        (90, 11, {0: 19, 1: 2}),
        (1, 0, {0: 1}),
        (0, 7, {1: 2}),
        (2, 2, {1: 1}),
        (0, 0, {}),
    ],
)
def test_small_splits_have_exact_class_counts(
    spark, n_negative, n_positive, expected_test
):
    split_rows = sampling.stratified_split(
        make_labelled_df(spark, n_negative, n_positive), "id"
    ).collect()
    assert len(split_rows) == n_negative + n_positive
    assert (
        Counter(row.label for row in split_rows if row.split == "test") == expected_test
    )


@pytest.mark.parametrize("n_rows", [50_003, 6_000_001])
def test_large_splits_and_folds_are_exact(spark, n_rows):
    class_sizes = {0: n_rows - n_rows // 7, 1: n_rows // 7}
    split_df = sampling.stratified_split(
        make_labelled_df(spark, *class_sizes.values()), "id", folds=5
    )
    train_sizes = sampling.train_class_sizes(class_sizes)
    expected = {
        (label, "test", None): class_sizes[label] - train_sizes[label]
        for label in train_sizes
    }
    for label, fold_sizes in sampling.fold_sizes(train_sizes, 5).items():
        expected |= {
            (label, "train", fold): size for fold, size in enumerate(fold_sizes)
        }
    assert sizes(split_df, "label", "split", "fold") == expected
    assert "Exchange" not in physical_plan(split_df)


def test_split_assignment_changes_only_with_seed(spark):
    df = make_labelled_df(spark, 800, 200)
    split_rows = rows(sampling.stratified_split(df, "id"))
    reordered_df = df.repartition(7).sortWithinPartitions(F.desc("id"))
    assert (
        rows(sampling.stratified_split(reordered_df, "id", folds=5).drop("fold"))
        == split_rows
    )
    assert rows(sampling.stratified_split(df, "id", seed=43)) != split_rows


def test_folds_are_independent_of_id_order(spark):
    folds_df = sampling.stratified_kfold(make_labelled_df(spark, 20_000, 0), "id")
    mean_ids = rows(folds_df.groupBy("fold").avg("id"))
    assert [fold for fold, _ in mean_ids] == list(range(5))
    assert all(abs(mean - 10_000) < 400 for _, mean in mean_ids)


def test_split_supports_string_keys(spark):
    df = make_labelled_df(spark, 40, 10).withColumn(
        "id", F.concat(F.lit("stay-"), "id")
    )
    assert sizes(sampling.stratified_split(df, "id"), "split") == {
        ("train",): 40,
        ("test",): 10,
    }


def test_split_rejects_null_labels(spark):
    with pytest.raises(TrainingDataError, match="without a label"):
        sampling.stratified_split(
            spark.range(5).withColumn("label", F.lit(None).cast("int")), "id"
        )


def test_kfold_and_split_jobs_produce_same_split(spark, awkward_data):
    folds_df = features.stratified_kfold(spark, awkward_data)
    assert rows(folds_df.drop("fold")) == rows(
        features.stratified_split(spark, awkward_data)
    )
    expected_groups = {("test", None), *(("train", fold) for fold in range(5))}
    assert set(sizes(folds_df, "split", "fold")) == expected_groups
