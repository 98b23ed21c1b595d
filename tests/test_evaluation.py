"""Tests for metrics, ROC curves and thresholds, using hand-computed cases and pairwise AUC."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    pairwise_auc,
    physical_plan,
    collect_plan_metrics,
    rows,
)
from wardcast.operators import classification, roc
from wardcast.plans import evaluation
from wardcast.session import create_small_df
from wardcast.sources.tables import read_table
from wardcast.sources.versions import get_published_version


def make_scored_df(spark, labels, scores):
    return create_small_df(spark, zip(labels, scores), "label int, score double")


@pytest.mark.parametrize(
    ("labels", "scores", "auc"),
    [
        ([0, 0, 1, 1], [0.2, 0.6, 0.6, 0.9], 0.875),
        ([0, 1, 1], [0.3, 0.3, 0.3], 0.5),
        ([0, 1], [0.0, -0.0], 0.5),
        ([1, 1], [0.1, 0.9], None),
    ],
)
def test_auc_gives_half_credit_for_tied_scores(spark, labels, scores, auc):
    assert roc.roc_auc(make_scored_df(spark, labels, scores)).first().auc == auc


@pytest.mark.parametrize("decimals", [1, 2, 12])
def test_auc_and_roc_curve_are_independent_of_range_partitioning(spark, decimals):
    rng = np.random.default_rng(decimals)
    labels = rng.integers(0, 2, 400)
    scores = ((rng.random(400) + 0.3 * labels) / 1.3).round(decimals)
    df = make_scored_df(spark, labels.tolist(), scores.tolist())
    expected_auc = pytest.approx(pairwise_auc(labels, scores))
    single_range_df = roc.roc_curve(df, edges=[])
    assert roc.auc_from_curve(single_range_df).first().auc == expected_auc
    for edges in [None, sorted(set(scores.tolist()))]:
        assert roc.roc_auc(df, edges=edges).first().auc == expected_auc
        assert rows(roc.roc_curve(df, edges=edges)) == rows(single_range_df)
    assert (
        1 - roc.roc_auc(df.withColumn("score", 1 - F.col("score"))).first().auc
        == expected_auc
    )


@pytest.mark.parametrize("edges", [[], [0.85], [0.45, 0.55, 0.65, 0.75, 0.85]])
def test_roc_curve_drops_intermediate_collinear_points(spark, edges):
    df = make_scored_df(spark, [1, 1, 1, 0, 0, 0], [0.9, 0.8, 0.7, 0.6, 0.5, 0.4])
    curve = rows(roc.roc_curve(df, edges=edges), "point_no", "threshold", "fp", "tp")
    assert curve == [(0, None, 0, 0), (1, 0.9, 0, 1), (2, 0.7, 0, 3), (3, 0.4, 3, 3)]


def test_jobs_sort_scores_only_within_ranges(spark, small_data):
    for job in [
        evaluation.roc_auc,
        evaluation.roc_curve,
        evaluation.recall_target_threshold,
    ]:
        plan_lines = physical_plan(job(spark, small_data)).splitlines()
        score_sorts = [
            line for line in plan_lines if "Sort [" in line and "score" in line
        ]
        assert score_sorts and all("_range" in line for line in score_sorts)


def test_undefined_metrics_are_zero_and_confusion_matrix_includes_zero_counts(spark):
    df = make_scored_df(spark, [0, 1], [0.5, 0.1])
    metrics_df = classification.classification_metrics(df)
    assert rows(metrics_df, "accuracy", "precision", "recall", "f1") == [
        (0.5, 0.0, 0.0, 0.0)
    ]
    confusion_df = classification.confusion_matrix(df)
    assert_rows_equal(confusion_df, [(0, 0, 1), (0, 1, 0), (1, 0, 1), (1, 1, 0)])


def test_fold_summary_skips_null_aucs(spark):
    auc_df = create_small_df(spark, zip([0.6, 0.8, None]), "auc double")
    assert_rows_equal(roc.fold_summary(auc_df), [(2, 0.7, 0.1, 0.6, 0.8)])


def test_follow_up_list_is_empty_when_no_model_can_be_evaluated(
    spark, awkward_data, tmp_path
):
    single_class_df = read_table(spark, awkward_data, "risk_scores").filter("label = 0")
    single_class_df.write.parquet(f"{tmp_path}/risk_scores.parquet")
    new_stays_df = read_table(spark, awkward_data, "new_encounters")
    new_stays_df.write.parquet(f"{tmp_path}/new_encounters.parquet")
    assert evaluation.follow_up_list(spark, str(tmp_path)).count() == 0


def test_published_report_matches_individual_job_outputs(spark, awkward_data, tmp_path):
    comparison_df = evaluation.evaluation_report(spark, awkward_data, str(tmp_path))
    report = get_published_version(spark, str(tmp_path))
    assert_rows_equal(report.read("comparison"), rows(comparison_df))
    for table_name, job in [
        ("roc_points", evaluation.roc_curve),
        ("confusion", evaluation.confusion_matrix),
        ("threshold_sweep", evaluation.threshold_sweep),
    ]:
        assert_rows_equal(report.read(table_name), rows(job(spark, awkward_data)))


def run_subgroup_metrics(spark, data_dir, stays, scores):
    tables = {
        "new_encounters": (
            stays,
            "encounter_id bigint, race string, gender string, age string",
        ),
        "risk_scores": (
            scores,
            "encounter_id bigint, model string, label int, score double",
        ),
    }
    for name, (records, schema) in tables.items():
        create_small_df(spark, records, schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return evaluation.subgroup_metrics(spark, str(data_dir))


@pytest.mark.parametrize(("distinct_scores", "most_rows"), [(2000, 2000), (1, 20)])
def test_subgroup_metrics_shuffle_at_most_one_row_per_score_and_preaggregate_ties(
    spark, tmp_path, distinct_scores, most_rows
):
    # Keep the stays table small so its shuffle does not mask the shuffle of the scores.
    stays = [(n, "AB"[n % 2], "FM"[n % 3 > 0], "[70-80)") for n in range(6)]
    scores = [
        (n % 6, "m", int(n % 5 == 0), n % distinct_scores / 2000) for n in range(2000)
    ]
    metrics_df = run_subgroup_metrics(spark, tmp_path, stays, scores)
    assert (
        max(collect_plan_metrics(metrics_df, "Exchange", "shuffleRecordsWritten"))
        <= most_rows
    )


def test_subgroup_metrics_count_ties_across_demographics_and_keep_unknown_subgroups(
    spark, tmp_path
):
    stays = [(1, "A", "F", "[70-80)")] * 2 + [
        (2, "A", "M", "old"),
        (3, "None", "M", None),
    ]
    stays += [(4, None, "?", "[70-80)"), (None, "B", "F", "[0-10)")]
    scores = [(1, "m", 1, 0.6), (2, "m", 0, 0.6), (3, "m", 1, 0.0), (4, "m", 0, -0.0)]
    scores += [(9, "m", 0, 0.9)] * 2 + [(None, None, 1, 0.7)]
    scores += [(5, "m", None, 0.5), (6, "m", 1, None), (7, "m", 1, float("nan"))]
    metrics_df = run_subgroup_metrics(spark, tmp_path, stays, scores)
    assert_rows_equal(
        metrics_df.select("model", "attribute", "subgroup", "n", "n_positive", "auc"),
        [
            ("m", "race", "A", 2, 1, 0.5),
            ("m", "race", "?", 4, 1, 1 / 6),
            ("m", "gender", "F", 1, 1, None),
            ("m", "gender", "M", 2, 1, 0.0),
            ("m", "gender", "?", 3, 0, None),
            ("m", "age_numeric", "75", 2, 1, 1.0),
            ("m", "age_numeric", "?", 4, 1, 0.0),
            *((None, name, "?", 1, 1, None) for name in evaluation.SUBGROUP_ATTRIBUTES),
        ],
    )


def test_subgroup_metrics_are_empty_for_empty_score_log(spark, tmp_path):
    assert (
        rows(run_subgroup_metrics(spark, tmp_path, [(1, "A", "F", "[70-80)")], []))
        == []
    )
