"""Tests that random forests and boosted trees reuse the same binned training data."""

import numpy as np
import pytest

from tests.tree_support import INPUT_COLUMNS, make_synthetic_rows, collect_scores
from wardcast.models.fitting import TrainingRows, fit
from wardcast.models.learners import Boosted, Forest, Learners
from wardcast.models.trees.blocks import BinnedRows
from wardcast.operators.balance import ClassCounts
from wardcast.plans.selection import model_report

FOREST = Forest(trees=1, max_depth=3)
BOOSTED = Boosted(trees=2, max_depth=2)


@pytest.fixture
def binnings(monkeypatch):
    calls, bin_rows = [], BinnedRows.of
    monkeypatch.setattr(
        BinnedRows, "of", lambda *args: calls.append(args) or bin_rows(*args)
    )
    return calls


def test_rows_are_binned_once_and_each_learner_uses_own_weights(spark, binnings):
    df = make_synthetic_rows(spark)
    training_rows = TrainingRows(
        df, INPUT_COLUMNS, "id", training_set=ClassCounts(9000, 100)
    )
    training_rows.fit(BOOSTED)
    forest = training_rows.fit(FOREST)
    assert len(binnings) == 1
    standalone_forest = fit(FOREST, df, INPUT_COLUMNS, "id")
    np.testing.assert_array_equal(
        collect_scores(forest, df), collect_scores(standalone_forest, df)
    )


def test_model_report_bins_training_set_once(spark, small_data, binnings):
    report = model_report(
        spark, small_data, learners=Learners(forest=FOREST, boosted=BOOSTED)
    )
    assert report.count() == 3 and len(binnings) == 1
