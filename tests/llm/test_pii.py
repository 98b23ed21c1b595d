"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force, corpora
from tests.llm.corpora import Doc
from tests.support import assert_rows_equal, rows
from wardcast.errors import TrainingDataError
from wardcast.llm import jobs
from wardcast.llm.pii.boosting import (
    BoostedTrees,
    FeatureCounts,
    threshold_for_precision,
)
from wardcast.llm.pii.detection import PiiDetector, redact
from wardcast.llm.pii.examples import generate_synthetic_examples
from wardcast.scratch import materialize

SPAN_COLUMNS = ("doc_id", "kind", "start", "end")


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(spark))


def test_job_reports_all_strict_spans(spark, medium_data):
    texts = corpora.collect_texts_by_id(corpora.stored(medium_data))
    result = jobs.personal_data(spark, medium_data).collect()
    assert len(result) == len(texts) and any(row.n_card for row in result)
    for row in result:
        strict_spans = brute_force.strict_personal_spans(texts[row.doc_id])
        labels, kinds = [":".join(map(str, span)) for span in strict_spans], [
            span[0] for span in strict_spans
        ]
        assert list(row[1:5]) == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [label for label in row.spans.split(",") if label in labels] == labels
        assert not row.spans or any(map(str.isdigit, texts[row.doc_id]))


def test_strict_spans_match_reference_on_fuzzed_text(spark, detector):
    fragments = "a@b.c _ x . - + @ 1 0 255 256 0001 1.2.3.4 +49 (30) 4111111111111111 é 😀 ٣".split()
    rng = random.Random(7)
    texts = ["".join(rng.choices([*fragments, " ", "\n"], k=30)) for _ in range(400)]
    detected_df = (
        detector.find(corpora.docs_from_texts(spark, texts))
        .filter("certain")
        .select(*SPAN_COLUMNS)
    )
    strict_spans = map(brute_force.strict_personal_spans, texts)
    expected = [(n, *span) for n, spans in enumerate(strict_spans) for span in spans]
    assert {kind for _, kind, *_ in expected} == {"email", "ip", "card", "phone"}
    assert_rows_equal(detected_df, expected)


def test_high_precision_and_recall_on_unseen_examples(spark, detector):
    examples = materialize(generate_synthetic_examples(spark, 3000, seed=1))
    true_spans = set(rows(examples.select("doc_id", F.inline("spans"))))
    detected = set(rows(detector.find(examples), *SPAN_COLUMNS, "certain"))
    model_spans = {span[:4] for span in detected if not span[4]}
    assert len(model_spans & true_spans) > 0.95 * len(model_spans) > 500
    assert len({span[:4] for span in detected} & true_spans) > 0.95 * len(true_spans)


def test_context_disambiguates_identical_formats(spark, detector):
    cases = {
        "Please call me on 2025550147 tonight.": "Please call me on <PHONE> tonight.",
        "Your order 2025550147 has shipped.": None,
        "My SSN is 078051120.": "My SSN is <SSN>.",
        "There were 078051120 of them.": None,
        'api_key = "9f86d081884c7d659a2feaa0c55ad015"': 'api_key = "<SECRET>"',
        "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015.": None,
        "Ask jo.doe (at) example (dot) org for it.": "Ask <EMAIL> for it.",
        "We met at noon. Look at example.com now.": None,
        "😀 +1 (202) 555-0147 4111111111111111 é": "😀 <PHONE> <CARD> é",
        "1.2.3.4@example.com, 10.0.0.1": "<EMAIL>, <IP>",
        "On 2024-05-17 at 10:30:00 it cost 1 200 300.": None,
    }
    docs = corpora.docs_from_texts(spark, cases)
    redacted = [text for _, text in rows(redact(docs, detector.find(docs)))]
    assert redacted == [expected or text for text, expected in cases.items()]


def test_handles_long_repetitive_text_and_duplicate_rows(spark, detector):
    prefixes = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000,
        "a." * 100_000,
        "a@b.c " * 5000,
    ]
    docs = [Doc(n, f"{prefix}; 10.0.0.1") for n, prefix in enumerate(prefixes)] * 2
    detected = rows(
        detector.find(corpora.table(spark, docs)).filter("certain"), *SPAN_COLUMNS
    )
    assert [span for span in detected if span[1] != "email"] == [
        (n, "ip", len(prefix) + 2, len(prefix) + 10)
        for n, prefix in enumerate(prefixes)
    ]
    assert len(detected) == len(prefixes) + 5000


def test_edge_case_rows_are_not_redacted(detector, awkward_docs):
    expected = [
        (doc.doc_id, doc.text or "")
        for doc in corpora.EDGE_CASE_DOCS
        if doc.doc_id is not None
    ]
    assert_rows_equal(redact(awkward_docs, detector.find(awkward_docs)), expected)


def test_handles_empty_input_and_rejects_empty_training_set(spark, detector, no_docs):
    assert redact(no_docs, detector.find(no_docs)).count() == 0
    with pytest.raises(TrainingDataError):
        PiiDetector.fit(generate_synthetic_examples(spark, 0))


def test_trees_learn_feature_interaction_and_sql_scores_match_numpy(spark):
    feature_bits = np.arange(16)
    probs = np.where(
        (feature_bits & 1) ^ (feature_bits >> 2 & 1),
        0.9,
        0.2 - 0.1 * (feature_bits & 1),
    )
    counts = FeatureCounts(feature_bits, np.full(16, 1000), np.round(1000 * probs))
    model = BoostedTrees.fit(counts, depth=2).calibrated(counts)
    assert model.probabilities(feature_bits) == pytest.approx(probs, abs=0.01)
    scored_df = spark.range(16).select("id", model.probability("id"))
    assert_rows_equal(scored_df, enumerate(model.probabilities(feature_bits).tolist()))


def test_threshold_increases_to_meet_target_precision():
    counts = FeatureCounts(np.arange(4), np.full(4, 100), np.array([30, 60, 92, 100]))
    probs = counts.positive / counts.total
    assert threshold_for_precision(probs, counts, 0.8) == pytest.approx(0.5)
    assert threshold_for_precision(probs, counts, 0.95) == pytest.approx(0.6)
