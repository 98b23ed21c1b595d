"""Tests for the HMM recursions (checked by path enumeration) and the HMM language model."""

import math
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import Doc, generate_text
from tests.support import assert_rows_equal, rows
from wardcast.llm import hidden_markov, jobs
from wardcast.llm.hidden_markov import HiddenMarkovModel
from wardcast.llm.language_model import LanguageModel

SEQUENCES = [[0, 1, 2, 1], [3], [2, 2, 0, 3, 1], [1, 0], [3, 3, 3, 3]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = np.cumsum([0, *map(len, SEQUENCES)])
TRAINING_DOCS = [
    Doc(n, generate_text(n, 80, lang)) for n, lang in enumerate(["en", "de", "ru"] * 10)
]


@pytest.fixture(scope="module")
def chain():
    rng = np.random.default_rng(1)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )


@pytest.fixture(params=[1, 2, 3, 100])
def any_piece_size(request, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_LONGEST_UNCUT", request.param)
    monkeypatch.setattr(hidden_markov, "_PIECE_SYMBOLS", request.param)


def paths(hmm, sequence):
    for path in map(list, product(range(len(hmm.start)), repeat=len(sequence))):
        transitions = hmm.transitions[path[:-1], path[1:]]
        emissions = hmm.emissions[path, sequence]
        yield path, hmm.start[path[0]] * transitions.prod() * emissions.prod()


def test_likelihoods_match_path_enumeration(chain, any_piece_size):
    expected = [
        math.log10(sum(prob for _, prob in paths(chain, seq))) for seq in SEQUENCES
    ]
    assert chain.log10_likelihoods(SYMBOLS, BOUNDS) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration(chain, any_piece_size):
    starts = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((3, 4))
    for sequence in SEQUENCES:
        total = sum(prob for _, prob in paths(chain, sequence))
        for path, prob in paths(chain, sequence):
            starts[path[0]] += prob / total
            np.add.at(transitions, (path[:-1], path[1:]), prob / total)
            np.add.at(emissions, (path, sequence), prob / total)
    expected = np.column_stack([starts, transitions, emissions])
    assert chain.expected_counts(SYMBOLS, BOUNDS) == pytest.approx(expected)


def test_long_sequence_does_not_underflow():
    uniform_hmm = HiddenMarkovModel(
        np.full(2, 0.5), np.full((2, 2), 0.5), np.full((2, 10), 0.1)
    )
    symbols = np.zeros(10**6, np.uint16)
    assert uniform_hmm.log10_likelihoods(
        symbols, np.array([0, 10**6])
    ) == pytest.approx([-(10**6)])


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_data
):
    texts = corpora.collect_texts_by_id(corpora.stored(medium_data))
    training = [
        text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 10
    ]
    result = jobs.text_likelihoods(spark, medium_data).collect()
    held_out = [row for row in result if row.held_out]
    assert len(result) == len(texts) == len(training) + len(held_out)
    for row in held_out[:3] + result[:3]:
        assert row[2:6] == pytest.approx(
            brute_force.unigram_scores(training, texts[row.doc_id])
        )
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )


@pytest.mark.parametrize("broadcast_words", [0, 20, 100_000])
def test_handles_edge_case_rows_for_any_broadcast_vocabulary_size(
    awkward_docs, broadcast_words
):
    docs = [doc for doc in corpora.EDGE_CASE_DOCS if doc.doc_id is not None]
    training = [doc.text for doc in docs if doc.doc_id != 9]
    model = LanguageModel.fit(
        awkward_docs.filter("doc_id != 9"),
        iterations=1,
        broadcast_words=broadcast_words,
    )
    scores = model.score(awkward_docs)
    assert len(model.lexicon.words) <= broadcast_words
    assert_rows_equal(
        scores.drop("score"),
        [(doc.doc_id, *brute_force.unigram_scores(training, doc.text)) for doc in docs],
    )
    assert all(-math.inf < score < 0 for (score,) in rows(scores, "score"))


def test_score_combines_hmm_likelihood_with_word_given_symbol_probabilities(spark):
    model = LanguageModel.fit(
        corpora.table(spark, TRAINING_DOCS), states=2, broadcast_words=30
    )
    counts = {bytes(word): n for word, n in rows(model.vocabulary, "word", "n")}
    words = [max(counts, key=counts.get), min(counts, key=counts.get), b"unseen"]
    symbols, _ = model.lexicon.encode(pa.array(words), np.array([0, 3]))
    masses = model.lexicon.symbol_masses(0.1)
    word_probs = [
        (counts.get(word, 0) + 0.1) / masses[symbol]
        for word, symbol in zip(words, symbols)
    ]
    expected = sum(prob for _, prob in paths(model.chain, symbols)) * math.prod(
        word_probs
    )
    scores = model.score(corpora.docs_from_texts(spark, [b" ".join(words).decode()]))
    assert scores.first().score == pytest.approx(math.log10(expected))

    vocab_symbols, _ = model.lexicon.encode(
        pa.array(list(counts)), np.array([0, len(counts)])
    )
    same_symbol_counts = [
        n + 0.1
        for n, symbol in zip(counts.values(), vocab_symbols)
        if symbol == symbols[1]
    ]
    assert word_probs[0] == pytest.approx(1) and sum(
        same_symbol_counts
    ) + 0.1 == pytest.approx(masses[symbols[1]])


def test_training_improves_likelihood_regardless_of_partitioning(spark):
    def fit_and_score(iterations, n_partitions):
        docs = corpora.table(spark, TRAINING_DOCS, n_partitions)
        scores = LanguageModel.fit(docs, states=3, iterations=iterations).score(docs)
        return sum(score for (score,) in rows(scores, "score"))

    assert (
        fit_and_score(0, 1) < fit_and_score(2, 1) == pytest.approx(fit_and_score(2, 3))
    )


def test_handles_empty_input(spark, no_docs):
    model = LanguageModel.fit(no_docs, iterations=1)
    assert model.score(no_docs).count() == 0
    assert_rows_equal(
        model.score(corpora.docs_from_texts(spark, ["a b"])).drop("score"),
        [(0, 3, 0, 0, 0.0)],
    )
