"""Tests that results are unchanged after losing cached partitions or shuffle files, as on executor loss."""

import threading
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import FAST_LEARNERS, assert_rows_equal, rows
from wardcast.models.fitting import fit
from wardcast.plans import cohort, evaluation, features


@contextmanager
def caches_keep_vanishing(spark):
    """Evict all cached blocks several times a second, and yield the set of evicted RDD ids."""
    context = spark.sparkContext._jsc
    block_manager = context.sc().env().blockManager().master()
    evicted_ids = set()
    stop_event = threading.Event()

    def evict_blocks():
        while not stop_event.wait(0.2):
            for rdd_id in list(context.getPersistentRDDs()):
                block_manager.removeRdd(rdd_id, True)
                evicted_ids.add(rdd_id)

    eviction_thread = threading.Thread(target=evict_blocks)
    eviction_thread.start()
    try:
        yield evicted_ids
    finally:
        stop_event.set()
        eviction_thread.join()


@pytest.mark.parametrize(
    "learner", [FAST_LEARNERS.forest, replace(FAST_LEARNERS.boosted, trees=8)]
)
def test_fit_recovers_from_cache_eviction(spark, learner):
    df = spark.range(0, 13_000, numPartitions=6).select(
        "id", F.pmod(F.hash("id"), F.lit(20)).alias("x"), (F.col("id") % 7).alias("y")
    )
    df = df.withColumn("label", (F.col("x") + F.col("id") % 13 > 22).cast("int"))
    baseline_model = fit(learner, df, ["x", "y"], "id")
    with caches_keep_vanishing(spark) as evicted_ids:
        recovered_model = fit(learner, df, ["x", "y"], "id")
    assert evicted_ids
    inputs_df = df.select("x", "y").distinct()
    assert_rows_equal(
        recovered_model.score(inputs_df), rows(baseline_model.score(inputs_df))
    )


def test_distributed_boosting_recovers_from_evicted_margins(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "id", "id % 20 AS x", "int(id % 20 + id % 13 > 22) label"
    )
    learner = replace(FAST_LEARNERS.boosted, trees=17, max_depth=1)
    baseline_model = fit(learner, df, ["x"], "id")
    monkeypatch.setattr(type(learner), "rows_per_task", 1500)
    with caches_keep_vanishing(spark) as evicted_ids:
        recovered_model = fit(learner, df, ["x"], "id")
    assert len(evicted_ids) > 1
    assert_rows_equal(recovered_model.score(df), rows(baseline_model.score(df)))


@pytest.mark.parametrize(
    "job", [cohort.sorted_encounters, features.stratified_kfold, evaluation.roc_curve]
)
def test_result_is_recomputed_after_shuffle_file_loss(spark, small_data, job):
    result = job(spark, small_data)
    expected = rows(result)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark_env.mapOutputTracker().incrementEpoch()
    assert rows(result) == expected
