"""A word-level hidden Markov language model, trained with Baum-Welch on the full corpus.

Hidden states emit ``Lexicon`` symbols, and words that share a symbol split its probability in
proportion to their counts. The HMM matrices therefore have a fixed size, while the full vocabulary
stays in a DataFrame. Frequent words are broadcast; only rare words, which cannot be hot keys, need
a shuffle join to look up their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    segment_sums,
    split_text_batches,
)
from wardcast.llm.documents import map_texts, select_texts
from wardcast.llm.hidden_markov import HiddenMarkovModel
from wardcast.llm.lexicon import SLICE_BYTES, Lexicon, build_lexicon, count_words
from wardcast.llm.matrices import CELL_SCHEMA, aggregate_matrix
from wardcast.llm.words import TokenizedTexts
from wardcast.scratch import materialize, scratch_scope

# Emission pseudocounts per state, distributed according to the corpus symbol frequencies.
_PRIOR_TOKENS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model: the full word counts, the broadcast lexicon and the HMM."""

    vocabulary: DataFrame
    lexicon: Lexicon
    chain: HiddenMarkovModel
    smoothing: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 8,
        iterations: int = 4,
        smoothing: float = 0.1,
        broadcast_words: int = 1 << 18,
        seed: int = 42,
    ) -> LanguageModel:
        """Train on all tokens of every row, including duplicate rows.

        Text is split on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token
        appended. ``smoothing`` is added to every word count. With no rows, all words are unknown.
        """
        texts = select_texts(docs)
        vocabulary = materialize(count_words(texts))
        lexicon = build_lexicon(vocabulary, texts.count(), broadcast_words)
        smoothed_counts = lexicon.symbol_masses(smoothing)
        prior = _PRIOR_TOKENS * smoothed_counts / smoothed_counts.sum()
        hmm = HiddenMarkovModel.near(smoothed_counts, states, seed)
        with scratch_scope(docs.sparkSession):
            sequences = materialize(_encode_texts(texts, lexicon))
            for _ in range(iterations):
                hmm = HiddenMarkovModel.from_counts(
                    _expected_counts(sequences, hmm), prior
                )
        return cls(vocabulary, lexicon, hmm, smoothing)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and two scores per row.

        ``score`` is the exact log10 probability of the full text under the model. ``base_score``
        uses the smoothed unigram counts alone. A null or empty text is a single EOS token.
        """
        with scratch_scope(docs.sparkSession) as scope:
            partial = self._score_locally(select_texts(docs))
            partial = materialize(
                partial.withColumn("row", F.monotonically_increasing_id())
            )
            rare_words = partial.select("row", F.explode("rare_words").alias("word"))
            rare_word_stats = (
                rare_words.join(self.vocabulary, "word")
                .groupBy("row")
                .agg(
                    F.count("*").alias("n_found"),
                    F.sum(F.log10(F.col("n") / self.smoothing + 1)).alias("found_gain"),
                )
            )
            joined = partial.join(rare_word_stats, "row", "left").fillna(
                0, ["n_found", "found_gain"]
            )
            n_train = self.lexicon.symbol_tokens.sum()
            n_types = self.lexicon.symbol_types.sum()
            oov_logp = -math.log10(n_train / self.smoothing + n_types + 1)
            gain = F.col("gain") + F.col("found_gain")
            scores = joined.select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.col("n_found")).alias("n_known"),
                F.lit(int(n_train)).cast("long").alias("train_tokens"),
                (F.col("n_tokens") * oov_logp + gain).alias("base_score"),
                (F.col("score_if_unknown") + gain).alias("score"),
            )
            return scope.keep(scores)

    def _score_locally(self, texts: DataFrame) -> DataFrame:
        """Score each text as fully out-of-vocabulary (OOV) and list words missing from the lexicon.

        Under both scores, a token seen n times is ``n / smoothing + 1`` times as likely as an OOV
        token. ``gain`` sums the log10 of this ratio over the broadcast words and the EOS token.
        """
        lexicon_bc = texts.sparkSession.sparkContext.broadcast(vars(self.lexicon))
        hmm, smoothing = self.chain, self.smoothing

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(**lexicon_bc.value)
            gains = np.log10(np.append(lexicon.counts, 0) / smoothing + 1)
            eos_gain = math.log10(lexicon.n_texts / smoothing + 1)
            oov_logp = np.log10(smoothing / lexicon.symbol_masses(smoothing))
            for batch in split_text_batches(batches, SLICE_BYTES):
                tokenized = TokenizedTexts.of(batch["text"])
                words = tokenized.spellings()
                ranks = lexicon.ranks(words)
                n_rare = segment_sums(ranks < 0, tokenized.bounds)
                symbols, offsets = lexicon.encode(words, tokenized.bounds)
                hmm_logp = hmm.log10_likelihoods(symbols, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": tokenized.counts + 1,
                        "n_known": tokenized.counts - n_rare + (lexicon.n_texts > 0),
                        "score_if_unknown": hmm_logp
                        + segment_sums(oov_logp[symbols], offsets),
                        "gain": segment_sums(gains[ranks], tokenized.bounds) + eos_gain,
                        "rare_words": to_list_array(
                            words.filter(ranks < 0), sizes_to_offsets(n_rare)
                        ),
                    }
                )

        return map_texts(
            texts,
            score_batches,
            "doc_id long, n_tokens long, n_known long, score_if_unknown double, gain double, "
            "rare_words array<binary>",
        )


def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as uint16 ``symbols`` to avoid tokenizing it again in every iteration."""
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(vars(lexicon))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            tokenized = TokenizedTexts.of(batch["text"])
            symbols, offsets = Lexicon(**lexicon_bc.value).encode(
                tokenized.spellings(), tokenized.bounds
            )
            packed = [
                sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])
            ]
            yield pa.record_batch({"symbols": packed})

    return map_texts(texts.select("text"), encode_batches, "symbols binary")


def _expected_counts(sequences: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Run one E-step: compute expected counts per partition, then aggregate them."""
    n_states, n_symbols = hmm.emissions.shape
    shape = (n_states, 1 + n_states + n_symbols)

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(math.prod(shape))
        for batch in batches:
            packed = batch["symbols"].to_pylist()
            offsets = sizes_to_offsets(
                np.array([len(sequence) // 2 for sequence in packed])
            )
            symbols = np.frombuffer(b"".join(packed), np.uint16)
            total += hmm.expected_counts(symbols, offsets).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "n": total[cells]})

    return aggregate_matrix(sequences.mapInArrow(accumulate_counts, CELL_SCHEMA), shape)
