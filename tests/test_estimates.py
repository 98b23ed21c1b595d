"""Tests that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wardcast.operators import sketches
from wardcast.plans import estimates, evaluation
from wardcast.sources.tables import read_table


@pytest.fixture(scope="module")
def large_log(tmp_path_factory):
    """Write more scores than a sketch can hold: smooth, narrow-range, heavily tied and imbalanced."""
    rng = np.random.default_rng(11)
    n_rows = 150_000
    labels = (rng.random(n_rows) < 0.15).astype("int32")
    smooth_scores = (rng.random(n_rows) + 0.5 * labels) / 1.5
    data_by_model = {
        "smooth": (labels, smooth_scores),
        "crowded": (labels, 0.3 + smooth_scores * 1e-9),
        "tied": (
            labels,
            np.where(rng.random(n_rows) < 0.4, 0.5, smooth_scores.round(1)),
        ),
        "rare": (labels * (np.arange(n_rows) < 30), smooth_scores),
    }
    model_pdfs = [
        pd.DataFrame({"model": name, "label": y, "score": s})
        for name, (y, s) in data_by_model.items()
    ]
    log_dir = tmp_path_factory.mktemp("large-log")
    shuffled_pdf = pd.concat(model_pdfs).sample(frac=1, random_state=1)
    shuffled_pdf.to_parquet(
        log_dir / "risk_scores.parquet", index=False, row_group_size=50_000
    )
    return str(log_dir)


@pytest.fixture(params=["large_log", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_scores_by_class(spark, data_dir):
    valid_df = evaluation.read_valid_scores(spark, data_dir).select(
        "model", "label", "score"
    )
    groups = valid_df.toArrow().to_pandas().groupby(["model", "label"])
    return {group: np.sort(scores.to_numpy()) for group, scores in groups.score}


def test_approx_quartiles_are_observed_scores_within_rank_error(spark, data_dir):
    scores_by_class = collect_scores_by_class(spark, data_dir)
    approx_rows = estimates.approx_quartiles_by_class(spark, data_dir).collect()
    assert {(row.model, row.label) for row in approx_rows} == set(scores_by_class)
    for row in approx_rows:
        scores = scores_by_class[row.model, row.label]
        assert (row.n, row.score_min, row.score_max) == (
            len(scores),
            scores[0],
            scores[-1],
        )
        for quantile, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert estimate in scores
            assert (scores < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (scores <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_approx_auc_bounds_contain_exact_auc(spark, data_dir):
    exact_by_model = {
        row.model: row for row in evaluation.roc_auc(spark, data_dir).collect()
    }
    approx_rows = estimates.approx_roc_auc(spark, data_dir).collect()
    assert {row[:3] for row in approx_rows} == {
        row[:3] for row in exact_by_model.values()
    }
    for row in approx_rows:
        if exact_by_model[row.model].auc is None:
            assert row[3:] == (None, None, None)
        else:
            assert (
                0 <= row.auc_low <= exact_by_model[row.model].auc <= row.auc_high <= 1
            )
            assert row.auc_low <= row.auc <= row.auc_high < row.auc_low + 0.003


def test_approx_roc_curve_is_within_tolerance(spark, data_dir):
    scores_by_class = collect_scores_by_class(spark, data_dir)
    curves = (
        estimates.approx_roc_curve(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert set(curves.model) == {
        name for name, label in scores_by_class if (name, 1 - label) in scores_by_class
    }
    for model, curve in curves.groupby("model"):
        thresholds = np.union1d(scores_by_class[model, 0], scores_by_class[model, 1])
        fpr, tpr = (
            1
            - np.searchsorted(scores_by_class[model, label], thresholds)
            / len(scores_by_class[model, label])
            for label in (0, 1)
        )
        assert curve.fpr.tolist() == [step / 100 for step in range(101)]
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        for x, estimate in zip(curve.fpr, curve.tpr):
            low, high = (
                tpr[fpr <= x + shift].max(initial=0) for shift in (-0.001, 0.001)
            )
            assert low - 0.001 <= estimate <= high + 0.001


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    stays = read_table(spark, data_dir, "encounters").select(
        "encounter_id",
        "patient_nbr",
        F.year("discharged_at").cast("string").alias("period"),
    )
    stays = stays.toPandas().fillna({"period": "unknown"})
    stays_by_period = {"all": stays, **dict(iter(stays.groupby("period")))}
    approx_rows = estimates.approx_cohort_size(spark, data_dir).collect()
    assert sorted(row.period for row in approx_rows) == sorted(stays_by_period)
    for row in approx_rows:
        exact_counts = stays_by_period[row.period].nunique(dropna=False)
        assert row.n_rows == len(stays_by_period[row.period])
        assert row.n_encounters == pytest.approx(exact_counts.encounter_id, rel=0.03)
        assert row.n_patients == pytest.approx(exact_counts.patient_nbr, rel=0.03)


def test_approx_distinct_counts_handle_nulls_and_empty_input(spark):
    nulls_df = spark.range(3).select(
        F.lit("a").alias("group"), F.lit(None).cast("long").alias("x")
    )
    cases = [
        (nulls_df, [("a", 3, 1), ("all", 3, 1)]),
        (nulls_df.limit(0), [("all", 0, 0)]),
    ]
    for df, expected in cases:
        assert_rows_equal(
            sketches.approx_distinct_counts(df, "group", {"n_x": "x"}, "all"), expected
        )
