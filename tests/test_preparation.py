"""Tests for imputation, categorical encoding, scaling and the resulting training set."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    impute_and_encode,
    physical_plan,
    rows,
    standardise_features,
)
from wardcast.hospital import CATEGORICAL_FEATURES, FEATURES
from wardcast.models.preparation import Preprocessor
from wardcast.operators import encoding
from wardcast.operators.balance import class_balance
from wardcast.operators.encoding import CategoryEncoder
from wardcast.operators.scaling import Scaler, scaled_names, scaler_statistics
from wardcast.plans import features
from wardcast.session import create_small_df
from wardcast.sources.versions import get_published_version


def test_mode_impute_breaks_ties_lexicographically(spark):
    data = [(text, None) for text in ["b", "a", "b", "a", None, None, None]]
    imputed_df = encoding.mode_impute(
        create_small_df(spark, data, "x string, y string"), ["x", "y"]
    )
    assert_rows_equal(imputed_df, [(text, None) for text in "aaaaabb"])


def test_category_codes_follow_code_point_order(spark):
    categories = [
        "b",
        "a",
        "C",
        "10",
        "9",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH QUESTION MARK}",
        "",
    ]
    df = create_small_df(spark, zip(categories, categories), "text string, x string")
    encoded_df = CategoryEncoder.fit(df, ["x"]).transform(df)
    assert dict(rows(encoded_df, "text", "x")) == dict(
        zip(categories, [5, 4, 3, 1, 2, 7, 6, 0])
    )
    assert "Join" not in physical_plan(encoded_df)


def test_encoder_maps_nulls_to_mode_and_unseen_values_to_next_code(spark, caplog):
    train_df = create_small_df(
        spark, [("a", None), ("b", None), ("b", None)], "x string, y string"
    )
    new_df = create_small_df(spark, [(None, None), ("B", "any")], "x string, y string")
    assert_rows_equal(
        CategoryEncoder.fit(train_df, ["x", "y"]).transform(new_df),
        [(1, 0, 0), (2, 0, 2)],
    )
    assert "Column y has no values" in caplog.text


def test_vocabulary_over_inline_limit_produces_same_codes(spark):
    def make_df(n_rows):
        rare_category = F.when(F.col("id") % 7 > 0, F.concat(F.lit("#"), "id"))
        return spark.range(n_rows).select(
            "id",
            F.when(F.col("id") % 3 == 0, "common").otherwise(rare_category).alias("x"),
            (F.col("id") % 4).cast("string").alias("y"),
        )

    inline_encoder = CategoryEncoder.fit(make_df(200), ["x", "y"])
    join_encoder = CategoryEncoder.fit(make_df(200), ["x", "y"], inline_limit=3)
    assert len(join_encoder.frequent) == 3
    assert rows(join_encoder.vocabulary(spark)) == rows(
        inline_encoder.vocabulary(spark)
    )
    assert rows(join_encoder.transform(make_df(300))) == rows(
        inline_encoder.transform(make_df(300))
    )


@pytest.mark.parametrize(
    ("train", "new", "expected"),
    [([1, 2, 3], 4, 6**0.5), ([0.1] * 7, 2.1, 2.0), ([], 1, None)],
)
def test_scaler_uses_population_stddev_or_one_if_constant(spark, train, new, expected):
    scaler = Scaler.fit(
        create_small_df(spark, zip(train), "x double").repartition(3), ["x"]
    )
    scaled_df = scaler.transform(create_small_df(spark, [(new,), (None,)], "x double"))
    assert_rows_equal(scaled_df, [(new, expected), (None, None)])


def test_scaler_statistics_are_null_for_empty_input(spark):
    assert_rows_equal(
        scaler_statistics(spark.range(0), ["id"]), [("id", 1, 0, None, None)]
    )


def test_training_set(spark, awkward_data, tmp_path):
    result = features.training_set(spark, awkward_data, str(tmp_path))
    result_pdf = result.toPandas().set_index("encounter_id").sort_index()
    matrix = (
        features.feature_matrix(spark, awkward_data).orderBy("encounter_id").collect()
    )
    assert result_pdf[list(FEATURES)].to_numpy().tolist() == [
        row.features for row in matrix
    ]
    assert_standardised_by_training_rows(result_pdf, result_pdf[list(FEATURES)])

    version = get_published_version(spark, str(tmp_path))
    assert_rows_equal(version.read("splits"), rows(class_balance(result, ["split"])))
    assert_rows_equal(
        version.read("splits"), rows(features.split_summary(spark, awkward_data))
    )
    incomplete_df = features.incomplete_rows(spark, awkward_data).drop("patient_nbr")
    assert_rows_equal(version.read("incomplete_rows"), rows(incomplete_df))
    complete_df = features.ModelCohort.load(spark, awkward_data).complete
    transformed_df = Preprocessor.load(version).transform(complete_df)
    assert_rows_equal(
        transformed_df.select(result.drop("split").columns), rows(result.drop("split"))
    )


def test_train_only_preparation_ignores_test_rows(spark, awkward_data):
    cohort = features.ModelCohort.load(spark, awkward_data)
    result = features.train_only_preparation(spark, awkward_data)
    split_cols = ("encounter_id", "label", "split")
    assert rows(result, *split_cols) == rows(cohort.training_set().rows, *split_cols)

    result_pdf = result.toPandas().set_index("encounter_id")
    raw_pdf = cohort.complete.toPandas().set_index("encounter_id").loc[result_pdf.index]
    encoded_pdf = impute_and_encode(raw_pdf[result_pdf.split == "train"], raw_pdf)
    assert (
        result_pdf[list(CATEGORICAL_FEATURES)]
        == encoded_pdf[list(CATEGORICAL_FEATURES)]
    ).all(axis=None)
    assert_standardised_by_training_rows(result_pdf, encoded_pdf)

    is_test = F.col("encounter_id").isin(
        result_pdf.index[result_pdf.split == "test"].tolist()
    )
    modified_df = cohort.rows.withColumn(
        "race", F.when(is_test, "!new").otherwise(F.col("race"))
    )
    refitted = features.ModelCohort(modified_df).training_set(train_only=True)
    assert_rows_equal(
        refitted.train.select(result.columns), rows(result.where("split = 'train'"))
    )
    assert set(rows(refitted.test, "race")) == {
        (refitted.preparation.encoder.sizes["race"],)
    }


def assert_standardised_by_training_rows(result_pdf, encoded_pdf):
    expected = standardise_features(
        encoded_pdf[result_pdf.split == "train"], encoded_pdf
    )
    np.testing.assert_allclose(result_pdf[scaled_names(FEATURES)], expected, atol=1e-9)
