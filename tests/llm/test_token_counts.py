"""Tests for token counts, checked against a reference WordPiece tokenizer."""

import os
import re

import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm import corpora
from tests.support import assert_rows_equal
from wardcast.llm import jobs
from wardcast.llm.token_counts import (
    count_tokens,
    load_automaton,
    build_wordpiece_automaton,
)

UNKNOWN_TOKEN = "[UNK]"


def make_tokenizer(pieces):
    vocab = {piece: token_id for token_id, piece in enumerate({UNKNOWN_TOKEN, *pieces})}
    return WordPiece(vocab, unk_token=UNKNOWN_TOKEN, max_input_chars_per_word=10_000)


def reference_token_counts(tokenizer, doc):
    words = re.findall(r"[^ \t-\r]+", doc.text or "")
    tokens = [token.value for word in words for token in tokenizer.tokenize(word)]
    return doc.doc_id, len(words), len(tokens), tokens.count(UNKNOWN_TOKEN)


@given(
    st.lists(st.from_regex("(##)?[abé]{1,4}", fullmatch=True), max_size=25),
    st.lists(st.text("abéè", min_size=1, max_size=14), max_size=20),
)
def test_automaton_token_count_matches_greedy_wordpiece(pieces, words):
    automaton = build_wordpiece_automaton(pieces)
    tokenizer = make_tokenizer(pieces)
    for word in [
        *words,
        *("".join(pieces[:n]).replace("#", "") or "a" for n in range(6)),
    ]:
        tokens = [token.value for token in tokenizer.tokenize(word)]
        assert automaton.length(word.encode()) == (
            0 if tokens == [UNKNOWN_TOKEN] else len(tokens)
        )


def test_job_matches_reference_on_public_vocabulary(spark, small_data):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = processor.id_to_piece(list(range(259, processor.get_piece_size())))
    wordpieces = [piece[1:] if piece[0] == "▁" else f"##{piece}" for piece in pieces]
    tokenizer = make_tokenizer(
        wordpieces + [piece for piece in pieces if len(piece) == 1]
    )
    expected = [
        reference_token_counts(tokenizer, doc) for doc in corpora.stored(small_data)
    ]
    assert_rows_equal(jobs.token_counts(spark, small_data), expected)


def test_count_tokens_handles_edge_cases_with_vocabulary_file(
    awkward_docs, no_docs, tmp_path
):
    pieces = [
        prefix + subword
        for prefix in ("", "##")
        for subword in (*corpora.SYLLABLES["en"], "x", "xxx")
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces) + "\n", "utf-8")
    automaton = load_automaton(str(tmp_path / "vocab.txt"))
    tokenizer = make_tokenizer(pieces)
    expected = [
        reference_token_counts(tokenizer, doc)
        for doc in corpora.EDGE_CASE_DOCS
        if doc.doc_id not in (None, 14)
    ]
    assert_rows_equal(
        count_tokens(awkward_docs, automaton), [*expected, (14, 1, 100_000, 0)]
    )
    assert count_tokens(no_docs, automaton).count() == 0
