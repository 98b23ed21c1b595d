"""Tests for score calibration, checked against the min-max formula for isotonic regression."""

import numpy as np

from wardcast.plans import evaluation
from wardcast.sources.tables import read_table


def reference_isotonic(positives, totals):
    def pooled_mean(first, last):
        return positives[first : last + 1].sum() / totals[first : last + 1].sum()

    indices = range(len(totals))
    means = np.array(
        [[pooled_mean(i, j) if i <= j else np.nan for j in indices] for i in indices]
    )
    return [means[: k + 1, k:].min(axis=1).max() for k in indices]


def test_calibrated_probabilities_match_isotonic_regression_per_model(
    spark, awkward_data
):
    calibrated_pdf = evaluation.calibrate_scores(spark, awkward_data).toPandas()
    scores_pdf = read_table(spark, awkward_data, "risk_scores").toPandas()
    assert len(calibrated_pdf) == scores_pdf.score.between(0, 1).sum()
    for model, model_pdf in calibrated_pdf.groupby("model"):
        train_pdf = model_pdf[model_pdf.label.isin([0, 1]) & model_pdf.fold.notna()]
        if train_pdf.empty:
            assert model == "only held out" and model_pdf.probability.isna().all()
            continue
        counts_by_score = train_pdf.groupby("score").label.agg(["sum", "count"])
        expected = np.interp(
            model_pdf.score,
            counts_by_score.index,
            reference_isotonic(*counts_by_score.to_numpy().T),
        )
        np.testing.assert_allclose(model_pdf.probability, expected, atol=1e-9)
