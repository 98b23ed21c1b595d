"""Tests for random forests on binned rows, with MLlib as a reference. All test data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.support import rows
from tests.tree_support import (
    INPUT_COLUMNS,
    make_synthetic_rows,
    count_spark_jobs,
    collect_scores,
)
from wardcast.models.fitting import TrainingRows, fit
from wardcast.models.learners import Forest
from wardcast.scratch import get_checkpoint_folder


class UnsampledForest(Forest):
    def estimator(self, counts, n_features):
        base_estimator = super().estimator(counts, n_features)
        return base_estimator.setBootstrap(False).setFeatureSubsetStrategy(
            str(n_features)
        )


@pytest.fixture(scope="module")
def table(spark):
    return make_synthetic_rows(spark)


def test_multi_task_fit_matches_single_task(table, monkeypatch):
    learner = Forest(trees=3, max_depth=7)
    single_task_model = fit(learner, table, INPUT_COLUMNS, "id")
    monkeypatch.setattr(Forest, "rows_per_task", 1000)
    multi_task_model = fit(learner, table.repartition(7), INPUT_COLUMNS, "id")
    np.testing.assert_array_equal(
        collect_scores(multi_task_model, table),
        collect_scores(single_task_model, table),
    )


def test_forests_of_different_depths_reuse_shared_levels(spark, table):
    training_rows = TrainingRows(table, INPUT_COLUMNS, "id")
    models = {}

    def fit_and_count_jobs(depth):
        learner = Forest(trees=3, max_depth=depth)
        return count_spark_jobs(
            spark, lambda: models.update({depth: training_rows.fit(learner)})
        )

    job_counts = {depth: fit_and_count_jobs(depth) for depth in (2, 7, 6, 3)}
    assert job_counts[6] == job_counts[3] < job_counts[7]
    for depth in (7, 6):
        standalone_model = fit(
            Forest(trees=3, max_depth=depth), table, INPUT_COLUMNS, "id"
        )
        assert (
            models[depth].members[0].totalNumNodes
            == standalone_model.members[0].totalNumNodes
        )
        np.testing.assert_array_equal(
            collect_scores(models[depth], table),
            collect_scores(standalone_model, table),
        )


def test_fit_checkpoints_under_ten_bytes_per_row(spark, table):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    files_before = set(checkpoint_dir.rglob("part-*"))
    training_rows = TrainingRows(table.coalesce(1), INPUT_COLUMNS, "id")
    training_rows.fit(Forest(trees=3, max_depth=2))
    checkpoint_bytes = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("part-*")) - files_before
    )
    assert 0 < checkpoint_bytes < 10 * table.count()


def test_batch_scoring_matches_mllib_probabilities(table, capsys):
    model = fit(Forest(trees=3, max_depth=7), table, INPUT_COLUMNS, "id")
    unseen_values_df = table.withColumn("x", table.x * 1.5 - 9)
    model.score(unseen_values_df).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    batch_scores = collect_scores(model, unseen_values_df)
    del model.members[0].ensemble
    np.testing.assert_allclose(
        batch_scores, collect_scores(model, unseen_values_df), atol=1e-12
    )
