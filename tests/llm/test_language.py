"""Tests for language identification."""

import math
from collections import Counter

import pytest

from tests.llm import corpora
from tests.llm.corpora import Doc, generate_text
from tests.support import physical_plan, rows
from wardcast.errors import TrainingDataError
from wardcast.llm import jobs
from wardcast.llm.language import LanguageIdentifier, NgramHasher

LABELLED_DOCS = [
    Doc(n, generate_text(n, 40, lang), lang)
    for n, lang in enumerate(["en", "en", "de", "ru"] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier.fit(corpora.table(spark, LABELLED_DOCS))


def test_identifies_language_of_held_out_documents(spark, medium_data):
    labels = {doc.doc_id: doc.lang for doc in corpora.stored(medium_data)}
    result = jobs.identify_languages(spark, medium_data).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert len(result) == len(labels) and 0.2 < len(is_correct) / len(labels) < 0.3
    assert sum(is_correct) / len(is_correct) > 0.97


def test_posteriors_match_reference_naive_bayes(spark):
    training = {"x": ["ab ab", "BA,  a"], "y": ["bb é"]}
    texts = ["a", "b é", "B-a", "q"]

    def extract_ngrams(text):
        normalized = " ".join(
            "".join(c if c.isalpha() else " " for c in text.lower()).split()
        )
        return [
            f" {normalized} "[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) + 2)
        ]

    counts = {
        lang: Counter(sum(map(extract_ngrams, samples), []))
        for lang, samples in training.items()
    }
    vocab = {ngram for lang_counts in counts.values() for ngram in lang_counts}

    def compute_joint_score(text, lang):
        normalizer = counts[lang].total() + 0.1 * len(vocab)
        probs = [
            (counts[lang][ngram] + 0.1) / normalizer
            for ngram in extract_ngrams(text)
            if ngram in vocab
        ]
        return len(training[lang]) * math.prod(probs)

    docs = [
        Doc(0, text, lang) for lang, samples in training.items() for text in samples
    ]
    fitted = LanguageIdentifier.fit(
        corpora.table(spark, docs), hasher=NgramHasher(bits=20)
    )
    for doc_id, lang, score in rows(
        fitted.predict(corpora.docs_from_texts(spark, texts))
    ):
        joint_scores = {
            label: compute_joint_score(texts[doc_id], label) for label in training
        }
        assert lang == max(joint_scores, key=joint_scores.get)
        assert score == pytest.approx(
            joint_scores[lang] / sum(joint_scores.values()), rel=1e-4
        )


def test_handles_edge_case_rows(model, awkward_docs):
    result = rows(model.predict(awkward_docs))
    languages = {doc_id: lang for doc_id, lang, _ in result}
    assert len(result) == len(corpora.EDGE_CASE_DOCS) - 1
    assert {doc_id for doc_id, lang in languages.items() if lang == "und"} == {
        1,
        2,
        3,
        10,
    }
    assert [languages[doc_id] for doc_id in (6, 7, 9, 13)] == ["en", "de", "ru", "en"]
    assert all(0 <= score <= 1 for *_, score in result)


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(1, 50_000, "en") + " " + generate_text(2, 90_000, "ru")
    assert rows(model.predict(corpora.docs_from_texts(spark, [text])), "lang_pred") == [
        ("ru",)
    ]


def test_filters_out_unknown_scripts(spark, model):
    docs = corpora.docs_from_texts(spark, [generate_text(99, 30, "de"), "文字", "123"])
    assert rows(model.keep_identified(docs), "doc_id") == [(0,)]


def test_filter_classifies_once_without_shuffle(model, awkward_docs, nothing_is_small):
    plan = physical_plan(model.keep_identified(awkward_docs))
    assert (
        "Exchange" not in plan
        and plan.count("FileScan") == plan.count("classify(") == 1
    )


def test_breaks_ties_alphabetically(spark):
    docs = corpora.table(spark, [Doc(1, "same", "zu"), Doc(2, "same", "af")])
    assert rows(LanguageIdentifier.fit(docs).predict(docs)) == [
        (1, "af", 0.5),
        (2, "af", 0.5),
    ]


def test_handles_empty_input_and_empty_training_set(spark, model, no_docs):
    assert model.predict(no_docs).count() == 0
    empty_model = LanguageIdentifier.fit(no_docs)
    docs = corpora.docs_from_texts(spark, ["words", "1"])
    assert rows(empty_model.predict(docs)) == [(0, "und", 0.0), (1, "und", 0.0)]
    assert rows(empty_model.keep_identified(docs), "doc_id") == [(0,)]


def test_fit_raises_on_too_many_languages(spark):
    with pytest.raises(TrainingDataError, match="more than 2"):
        LanguageIdentifier.fit(corpora.table(spark, LABELLED_DOCS), max_languages=2)
