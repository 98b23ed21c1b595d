"""Tests for word tokenization, hashing and shingling, using regex-based references."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from wardcast.llm.arrays import chunk_by_size, segment_sums
from wardcast.llm.words import NON_ALPHANUMERIC, TokenizedTexts

text_batches = st.lists(
    st.text("aAb é😀\x00\t\n\x1c\x85.-0", max_size=60), min_size=1, max_size=6
)


@given(text_batches)
def test_tokenization_matches_regex_reference(texts):
    for tokenized, reference_split in [
        (TokenizedTexts.of(pa.array(texts)), brute_force.words),
        (
            TokenizedTexts.of(pa.array(texts), NON_ALPHANUMERIC),
            brute_force.alphanumeric_words,
        ),
    ]:
        assert tokenized.counts.tolist() == [
            len(reference_split(text)) for text in texts
        ]
        actual_words = [word.decode() for word in tokenized.spellings().to_pylist()]
        assert actual_words == [
            word for text in texts for word in reference_split(text)
        ]


@given(st.lists(st.text("a\x00b", min_size=1, max_size=20), min_size=1))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    hashes = TokenizedTexts.of(pa.array(words)).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@given(text_batches, st.integers(1, 5))
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts, shingle_size):
    shingles, offsets = TokenizedTexts.of(pa.array(texts)).shingle_sets(shingle_size)
    hashed_sets = [set(hashes.tolist()) for hashes in np.split(shingles, offsets[1:-1])]
    ngram_sets = [
        brute_force.distinct_ngrams(brute_force.words(text), shingle_size)
        for text in texts
    ]
    assert np.diff(offsets).tolist() == [len(ngrams) for ngrams in ngram_sets]
    assert [len(hashes & hashed_sets[0]) for hashes in hashed_sets] == [
        len(ngrams & ngram_sets[0]) for ngrams in ngram_sets
    ]


@given(st.lists(st.lists(st.integers(-9, 9))))
def test_segment_sums_handles_empty_segments(segments):
    values = np.array([value for segment in segments for value in segment], np.int64)
    assert segment_sums(values, np.cumsum([0, *map(len, segments)])).tolist() == list(
        map(sum, segments)
    )


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_chunk_by_size_covers_all_items_and_splits_at_limit(sizes, limit):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in chunk_by_size(np.array(sizes, np.int64), limit)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[:-1]) < limit for chunk in chunks)
