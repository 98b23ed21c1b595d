"""Tests for gradient boosting on binned rows. All test data is synthetic."""

import gc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from tests.tree_support import (
    INPUT_COLUMNS,
    make_synthetic_rows,
    count_spark_jobs,
    collect_scores,
)
from wardcast.errors import TrainingDataError
from wardcast.models import learners
from wardcast.models.fitting import fit
from wardcast.models.learners import Boosted
from wardcast.models.trees import boosting
from wardcast.models.trees.blocks import BinnedRows, make_tree_salt, uniform_bits
from wardcast.scratch import get_checkpoint_folder


@pytest.fixture(scope="module")
def table(spark):
    return make_synthetic_rows(spark)


def test_multi_task_fit_matches_single_task_and_cleans_up_checkpoints(
    spark, table, monkeypatch
):
    learner = Boosted(trees=6, max_depth=2)
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    single_task_model = fit(learner, table, INPUT_COLUMNS, "id")
    monkeypatch.setattr(Boosted, "rows_per_task", 1000)
    monkeypatch.setattr(learners, "_TREES_PER_CHECKPOINT", 2)
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    multi_task_model = fit(learner, table.repartition(7), INPUT_COLUMNS, "id")
    assert set(checkpoint_dir.glob("rdd-*")) <= checkpoints_before
    np.testing.assert_array_equal(
        collect_scores(multi_task_model, table),
        collect_scores(single_task_model, table),
    )


def test_blocks_are_cached_deserialized_and_unpersisted_after_fit(table, monkeypatch):
    learner = Boosted(trees=5, max_depth=2)
    original_persist = RDD.persist
    storage_levels = {}
    single_task_model = fit(learner, table, INPUT_COLUMNS, "id")

    def persist_spy(rdd, level):
        storage_levels[rdd] = level
        return original_persist(rdd, level)

    monkeypatch.setattr(RDD, "persist", persist_spy)
    monkeypatch.setattr(Boosted, "rows_per_task", 2000)
    multi_task_model = fit(learner, table, INPUT_COLUMNS, "id")
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels.values()
    )
    assert not any(rdd.is_cached for rdd in storage_levels)
    np.testing.assert_array_equal(
        collect_scores(multi_task_model, table),
        collect_scores(single_task_model, table),
    )


def test_workers_exclude_imported_modules_from_gc_scans(spark, table, monkeypatch):
    n_calls, n_gc_tracked = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_histograms = boosting._histograms

    def histograms_spy(*args):
        n_calls.add(1)
        n_gc_tracked.add(int(any(obj is np for obj in gc.get_objects())))
        return original_histograms(*args)

    monkeypatch.setattr(boosting, "_histograms", histograms_spy)
    monkeypatch.setattr(Boosted, "rows_per_task", 2000)
    fit(Boosted(trees=2, max_depth=1), table, INPUT_COLUMNS, "id")
    assert n_calls.value >= 2 and n_gc_tracked.value == 0


def test_small_dataset_runs_fewer_spark_jobs_than_boosting_rounds(spark, table):
    assert (
        count_spark_jobs(
            spark, lambda: fit(Boosted(trees=60), table, INPUT_COLUMNS, "id")
        )
        < 60
    )


def test_each_round_subsamples_rows_independently():
    row_seeds = np.random.default_rng(0).integers(2**32, size=200_000, dtype=np.uint32)
    sample_masks = np.array(
        [
            uniform_bits(row_seeds, make_tree_salt(42, tree_index)) < 0.8 * 2**32
            for tree_index in range(30)
        ]
    )
    np.testing.assert_allclose(sample_masks.mean(axis=1), 0.8, atol=0.005)
    np.testing.assert_allclose(np.corrcoef(sample_masks), np.eye(30), atol=0.015)


def test_binning_isolates_rare_values_and_uses_quantiles_for_high_cardinality(spark):
    df = spark.range(100_000).selectExpr(
        "id",
        "int(id % 2) AS label",
        "1d AS weight",
        "array(double(id = 7), double(id)) AS x",
    )
    rare_value_edges, high_cardinality_edges = BinnedRows.of(
        df, "id", "x", 100_000, 1
    ).edges
    assert rare_value_edges.tolist() == [0.5]
    np.testing.assert_allclose(
        high_cardinality_edges, np.arange(1, 256) * 100_000 / 256, atol=600
    )


def test_fit_rejects_non_finite_values(table):
    with pytest.raises(TrainingDataError, match="not finite"):
        fit(Boosted(), table.withColumn("x", F.lit(float("nan"))), INPUT_COLUMNS, "id")
