"""Quality tests for the full-size models. Each model is fitted once and shared across jobs."""

import pytest

from tests.support import pairwise_auc, rows
from wardcast.hospital import FEATURES
from wardcast.plans import features, selection


def held_out_auc(scored_pdf):
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert len(test_pdf) >= 2000
    return pairwise_auc(test_pdf.label, test_pdf.score)


def test_tuned_threshold_beats_all_positive_baseline_f1(spark, medium_data):
    (best,) = selection.tune_threshold(spark, medium_data).filter("is_best").collect()
    n_positive = best.tp + best.fn
    n_negative = best.fp + best.tn
    assert best.f1 > 2 * n_positive / (2 * n_positive + n_negative)
