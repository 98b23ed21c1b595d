"""Exact corpus word counts, and a size-bounded lexicon to broadcast to executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import mix64, split_text_batches
from wardcast.llm.documents import map_texts
from wardcast.llm.words import TokenizedTexts

# Hash tables are rebuilt for every text slice, so use large slices to amortise the cost.
SLICE_BYTES = 1 << 22

_SUFFIX_BUCKETS = 4096
_SUFFIX_BYTES = 3
_WORD_SYMBOLS = 4096
_EOS_SYMBOL = _SUFFIX_BUCKETS + _WORD_SYMBOLS
_MAX_WORD_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words by descending count, and a mapping from any word to a symbol.

    The top words and the end-of-sequence (EOS) token each have a dedicated symbol. All other words,
    known or unknown, are hashed by suffix into shared symbols. ``symbol_tokens`` and
    ``symbol_types`` hold the total and distinct training token counts per symbol.
    """

    words: pa.Array
    counts: np.ndarray
    symbol_tokens: np.ndarray
    symbol_types: np.ndarray

    @property
    def n_texts(self) -> int:
        """The number of training texts."""
        return int(self.symbol_tokens[_EOS_SYMBOL])

    def symbol_masses(self, smoothing: float) -> np.ndarray:
        """Return smoothed symbol counts, reserving mass for one unknown word per suffix bucket."""
        n_types = np.maximum(
            self.symbol_types + (np.arange(_EOS_SYMBOL + 1) < _SUFFIX_BUCKETS), 1
        )
        return self.symbol_tokens + smoothing * n_types

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in ``self.words``, or -1 if it is absent."""
        return _lookup_indices(words, self.words)

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words as symbols with EOS appended to each text, and the updated offsets."""
        ranks = _lookup_indices(words, self.words[:_WORD_SYMBOLS])
        symbols = np.where(
            ranks < 0, _hash_suffixes(words), _SUFFIX_BUCKETS + ranks
        ).astype(np.uint16)
        return np.insert(symbols, offsets[1:], _EOS_SYMBOL), offsets + np.arange(
            len(offsets)
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` as bytes, with its suffix bucket ``ending`` and count ``n``."""

    def count_batch_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            words, counts = pc.value_counts(
                TokenizedTexts.of(batch["text"]).spellings()
            ).flatten()
            yield pa.record_batch(
                {"word": words, "ending": _hash_suffixes(words), "n": counts}
            )

    partial = map_texts(
        texts.select("text"), count_batch_words, "word binary, ending int, n long"
    )
    return partial.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def build_lexicon(vocabulary: DataFrame, n_texts: int, max_words: int) -> Lexicon:
    """Collect up to ``max_words`` short, frequent words from materialized ``count_words`` rows."""
    short_words = vocabulary.filter(F.length("word") <= _MAX_WORD_LENGTH)
    histogram = (
        short_words.groupBy(F.floor(4 * F.log2("n")))
        .agg(F.min("n"), F.count("*"))
        .collect()
    )
    min_count, cumulative_words = 2**63 - 1, 0
    for _, bin_min_count, n_words in sorted(histogram, reverse=True):
        cumulative_words += n_words
        if cumulative_words > max_words:
            break
        min_count = bin_min_count
    frequent = short_words.filter(F.col("n") >= min_count).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])
    counts = frequent["n"].to_numpy()

    tokens, types = np.zeros((2, _EOS_SYMBOL + 1), np.int64)
    for bucket, *totals in (
        vocabulary.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    ):
        tokens[bucket], types[bucket] = totals
    for rank, bucket in enumerate(frequent["ending"][:_WORD_SYMBOLS].to_pylist()):
        tokens[bucket] -= counts[rank]
        types[bucket] -= 1
        tokens[_SUFFIX_BUCKETS + rank], types[_SUFFIX_BUCKETS + rank] = counts[rank], 1
    tokens[_EOS_SYMBOL], types[_EOS_SYMBOL] = n_texts, n_texts > 0
    return Lexicon(
        frequent["word"].cast(pa.binary()).combine_chunks(), counts, tokens, types
    )


def _lookup_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    data = np.frombuffer(data, np.uint8)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes <<= np.uint64(8)
        suffixes |= data[np.maximum(offsets[1:] - i, offsets[:-1])]
    return (mix64(suffixes) % np.uint64(_SUFFIX_BUCKETS)).astype(np.int32)
