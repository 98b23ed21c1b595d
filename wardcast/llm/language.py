"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training shuffles only partial counts, at most one per language, bucket and task. The fitted matrix
has a fixed width and a bounded number of rows. Scoring and filtering require no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.errors import TrainingDataError
from wardcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    segment_sums,
    split_text_batches,
)
from wardcast.llm.documents import (
    drop_null_ids,
    limit_arrow_batch_size,
    map_texts,
    text_or_empty,
    select_texts,
)
from wardcast.llm.matrices import CELL_SCHEMA, aggregate_matrix

UNDETERMINED = "und"

_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets.

    Text is lowercased, and runs of ASCII digits, punctuation and whitespace collapse to one space.
    """

    longest: int = 3
    bits: int = 17

    @property
    def buckets(self) -> int:
        """The number of hash buckets."""
        return 1 << self.bits

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram counts for each n in CSR form: bucket indices and row offsets.

        Each entry represents one occurrence, so a bucket can appear in a row more than once.
        """
        cleaned = [
            f" {text.translate(_NON_LETTERS_TO_SPACES).decode(errors='replace').lower()} "
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer("".join(cleaned).encode("utf-32-le"), np.uint32)
        offsets = sizes_to_offsets(np.array([len(text) for text in cleaned]))
        is_extra_space = code_points == ord(" ")
        is_extra_space[1:] &= is_extra_space[:-1]
        is_extra_space[offsets[:-1]] = False
        code_points = code_points[~is_extra_space].astype(np.uint64)
        offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)

        hashes = np.zeros(len(code_points), np.uint64)
        for _ in range(self.longest):
            # Extend the (n-1)-gram hash at the next position, without crossing text boundaries.
            hashes = np.roll(hashes, -1)
            hashes[offsets[1:] - 1] = 0
            hashes += code_points
            hashes *= GOLDEN_GAMMA
            yield (hashes >> np.uint64(64 - self.bits)).view(np.int64), offsets


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes classifier with per-language log priors and n-gram bucket log probabilities."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label: str = "lang",
        hasher: NgramHasher = NgramHasher(),
        smoothing: float = 0.1,
        max_languages: int = 256,
    ) -> LanguageIdentifier:
        """Train on the full text of every labelled row, including duplicate rows.

        Raises ``TrainingDataError`` if there are more than ``max_languages`` distinct labels, which
        bounds the size of the broadcast matrix.
        """
        labelled = select_texts(
            docs, F.col(label).cast("string").alias("label")
        ).dropna(subset="label")
        distinct_labels = labelled.select("label").distinct().take(max_languages + 1)
        if len(distinct_labels) > max_languages:
            raise TrainingDataError(
                f"{label} has more than {max_languages} distinct values."
            )
        languages = tuple(sorted(name for (name,) in distinct_labels))
        # The extra column holds the document count.
        width = hasher.buckets + 1

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(lambda: np.zeros(width))
            for batch in split_text_batches(batches):
                for language in pc.unique(batch["label"]):
                    texts = batch["text"].filter(pc.equal(batch["label"], language))
                    total = totals[languages.index(language.as_py())]
                    total[-1] += len(texts)
                    for buckets, _ in hasher.sparse_rows(texts):
                        np.add.at(total, buckets, 1.0)
            for lang_index, total in totals.items():
                nonzero = np.flatnonzero(total)
                yield pa.record_batch(
                    {"cell": lang_index * width + nonzero, "n": total[nonzero]}
                )

        counts = aggregate_matrix(
            map_texts(labelled, count_ngrams, CELL_SCHEMA), (len(languages), width)
        )
        return cls._from_counts(
            hasher, languages, counts[:, -1], counts[:, :-1], smoothing
        )

    @classmethod
    def _from_counts(
        cls,
        hasher: NgramHasher,
        languages: tuple[str, ...],
        doc_counts: np.ndarray,
        ngram_counts: np.ndarray,
        smoothing: float,
    ) -> LanguageIdentifier:
        # Ignore buckets unseen in every language; smoothing would favour languages with less data.
        seen = ngram_counts.any(axis=0)
        smoothed = ngram_counts[:, seen] + smoothing
        log_probabilities = np.zeros(ngram_counts.shape, np.float32)
        log_probabilities[:, seen] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return cls(
            hasher, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely language ``lang_pred`` and posterior ``score``.

        Only the text is used. Ties go to the language that sorts first. Texts that are null or have
        no letters get 'und' with score 0, as do all texts if the training set was empty.
        """
        predictions = select_texts(docs).select(
            "doc_id", self._prediction(docs.sparkSession).alias("best")
        )
        return predictions.select("doc_id", "best.*")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.65) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least ``min_score``.

        If the training set was empty, no score applies and only texts without letters are rejected.
        """
        if not self.languages:
            return drop_null_ids(docs).filter(_has_letter())
        pred = self._prediction(docs.sparkSession)
        is_confident = (pred["lang_pred"] != UNDETERMINED) & (
            pred["score"] >= min_score
        )
        return drop_null_ids(docs).filter(is_confident)

    def _prediction(self, spark: SparkSession) -> Column:
        """Build a struct column of ``lang_pred`` and ``score``, computed without a shuffle."""
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        hasher = self.hasher
        log_priors = self.log_priors
        labels = [*self.languages, UNDETERMINED]
        weights_bc = spark.sparkContext.broadcast(self.log_probabilities)
        limit_arrow_batch_size(spark)

        def predict_batch(batch: pa.RecordBatch) -> pa.StructArray:
            log_joint = np.repeat(log_priors[:, None], len(batch), axis=1)
            for buckets, offsets in hasher.sparse_rows(batch["text"]):
                log_joint += [
                    segment_sums(row.take(buckets), offsets) for row in weights_bc.value
                ]
            posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            indices = np.where(has_letter, log_joint.argmax(axis=0), len(labels) - 1)
            fields = {
                "lang_pred": pa.array(labels).take(indices),
                "score": posterior * has_letter,
            }
            return pa.record_batch(fields).to_struct_array()

        @F.arrow_udf("lang_pred string, score double")
        def classify(text: pa.Array, has_letter: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": text, "has_letter": has_letter})
            return pa.concat_arrays(
                [predict_batch(chunk) for chunk in split_text_batches([batch])]
            )

        return classify(text_or_empty(), _has_letter())


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")
