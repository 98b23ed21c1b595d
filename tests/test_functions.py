"""Unit tests for column expressions."""

import csv
import io
import random

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from wardcast.functions import metrics, text
from wardcast.session import create_small_df


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_small_df(spark, enumerate(values), f"position int, value {data_type}")
    results = dict(df.select("position", expression(F.col("value"))).collect())
    return [results[position] for position in range(len(results))]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_whitespace_matches_unicode_property():
    bmp_chars = "".join(map(chr, range(0x10000)))
    assert list(text.WHITESPACE) == regex.findall(r"\p{White_Space}", bmp_chars)


def test_range_midpoint_parses_only_the_lower_bound(spark):
    valid = {"[0-10)": 5, "[90-100)": 95, "[20-60)": 25, "70": 75, "[ 40 - 50 )": 45}
    edge_cases = {
        "(50-60]": 55,
        "[05-10)": 10,
        "+7": 12,
        "[1)0-20)": 15,
        "999999999": 1000000004,
    }
    invalid = [
        "abc",
        "[7.5-9)",
        "[-5-5)",
        "90+",
        " [60-70)",
        "1234567890",
        "",
        "?",
        None,
    ]
    assert_expression_results(
        spark, text.range_midpoint, valid | edge_cases | dict.fromkeys(invalid)
    )


def test_binary_label_strips_whitespace_and_is_never_null(spark):
    positive = dict.fromkeys(
        ["<30", "\t<30 ", "<30\xa0", "\N{IDEOGRAPHIC SPACE}<30\n"], 1
    )
    negative = dict.fromkeys(
        [">30", "NO", "< 30", "<30d", "<30\N{ZERO WIDTH SPACE}", "", None], 0
    )
    assert_expression_results(
        spark, lambda outcome: text.binary_label(outcome, "<30"), positive | negative
    )


def test_integer_parsing_accepts_only_plain_ascii_values_in_range(spark):
    valid = {" 7 ": 7, "+3": 3, "-2147483648": -(2**31), "0000000000000000000012": 12}
    invalid = dict.fromkeys(
        ["2147483648", "1.0", "1e3", "\t6", "7\n", "- 1", "?", "", None]
    )
    assert_expression_results(
        spark, lambda col: text.parse_as(col, IntegerType()), valid | invalid
    )


def test_double_parsing_rejects_special_values_and_suffixes(spark):
    valid = {"1.5": 1.5, ".5": 0.5, "5.": 5.0, " -1E2 ": -100.0}
    invalid = dict.fromkeys(["Infinity", "NaN", "1d", "1e", ".", "1.2.3", "0x10"])
    assert_expression_results(
        spark, lambda col: text.parse_as(col, DoubleType()), valid | invalid
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ([None], "empty"),
        (["1", " -2 ", None], "long"),
        (["1", "9223372036854775808"], "double"),
        (["1", "2.5e3"], "double"),
        (["1", "2.5", "?"], "string"),
    ],
)
def test_single_incompatible_value_widens_inferred_type(spark, cells, expected):
    df = create_small_df(spark, zip(cells), "cell string")
    assert df.agg(text.infer_narrowest_type(F.col("cell"))).first()[0] == expected


def test_boundary_is_exclusive_for_predict_class_and_inclusive_for_apply_threshold(
    spark,
):
    assert_expression_results(
        spark, metrics.predict_class, {0.5: 0, 0.500001: 1, None: None}, "double"
    )
    assert_expression_results(
        spark, lambda s: metrics.apply_threshold(s, 0.5), {0.5: 1, 0.499: 0}, "double"
    )


def test_is_probability_rejects_out_of_range_and_non_finite_scores(spark):
    scores = [0.0, 1.0, -0.1, 1.1, float("nan"), float("inf")]
    assert (
        evaluate_expression(spark, metrics.is_probability, scores, "double")
        == [True] * 2 + [False] * 4
    )


def test_threshold_grid_has_no_floating_point_drift():
    assert metrics.threshold_grid() == [percent / 100 for percent in range(10, 80, 5)]
    assert metrics.threshold_grid(0.0, 0.31, 0.1) == [0.0, 0.1, 0.2, 0.3]
