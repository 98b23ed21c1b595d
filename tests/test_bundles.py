"""Tests for histograms and row routing with bundled features. All test data is synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests.tree_support import (
    INPUT_COLUMNS,
    fit_mllib_reference,
    make_synthetic_rows,
    collect_scores,
)
from wardcast.models.fitting import fit
from wardcast.models.learners import Boosted

WIDTHS = [11, 5, 11, 8, 28, 37, 128, 7, 90, 29, 29, 17, 16, 5, 6, 3]


def random_bins(bin_counts):
    return (
        np.random.default_rng(1)
        .integers(0, bin_counts, (5000, len(bin_counts)), np.uint8)
        .T.copy()
    )


def test_residuals_do_not_overflow_with_extreme_class_imbalance(spark):
    df = make_synthetic_rows(spark).withColumn(
        "label", (F.col("id") % 400 == 0).cast("int")
    )
    learner = Boosted(trees=2, max_depth=1, row_share=1.0, feature_share=1.0)
    model = fit(learner, df, INPUT_COLUMNS, "id")
    reference_model = fit_mllib_reference(GBTClassifier, learner, df)
    np.testing.assert_allclose(
        collect_scores(model, df), collect_scores(reference_model, df), atol=1e-6
    )
