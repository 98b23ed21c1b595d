"""Tests for class balance, distributions and associations against hand-computed or NumPy results."""

import numpy as np
import pytest

from tests.support import assert_rows_equal, rows
from wardcast.operators import balance
from wardcast.session import create_small_df


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([0, 0], [(0, 2, 1.0), (1, 0, 0.0)]), ([], [(0, 0, None), (1, 0, None)])],
)
def test_class_distribution_always_includes_both_classes(spark, labels, expected):
    assert_rows_equal(
        balance.class_distribution(create_small_df(spark, zip(labels), "label int")),
        expected,
    )


def test_class_weights(spark):
    df = create_small_df(spark, zip([0] * 8 + [1] * 2), "label int")
    counts = balance.ClassCounts.of(df)
    weights = [
        balance.balanced_class_weights(counts),
        balance.positive_class_weights(counts),
    ]
    assert_rows_equal(
        df.select("label", *weights).distinct(), [(0, 0.625, 1.0), (1, 2.5, 4.0)]
    )


def test_class_ratio_is_null_without_positives(spark):
    df = create_small_df(spark, zip([0, 0]), "label int")
    assert_rows_equal(balance.class_balance(df), [(2, 2, 0, 0.0, None)])
