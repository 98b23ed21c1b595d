"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of short shingles, ordered by corpus frequency. A document
that contains the window contains all of them, so the prefix only needs the rarest shingle.
Documents are joined to windows on these prefix tokens. Length and position bounds locate each
candidate match, which is then verified by an exact word comparison.

Only a size-bounded Bloom filter of the benchmark's shingles is broadcast, never the benchmark
itself. Only the few words around each prefix token are shuffled, never the full texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    split_text_batches,
)
from wardcast.llm.bloom import broadcast_filter, probe_filter
from wardcast.llm.documents import map_texts, select_texts, anti_join_by_id
from wardcast.llm.spans import merge_overlaps
from wardcast.llm.words import NON_ALPHANUMERIC, TokenizedTexts, shingle_hashes
from wardcast.scratch import materialize, scratch_scope

_CHUNK_ROWS = 1 << 14


@dataclass(frozen=True)
class Decontaminator:
    """Flags the document words covered by a match with a benchmark window.

    Text is split on non-alphanumeric ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. A document is contaminated if
    at least one of its words, and at least ``min_share`` of them, is matched. ``shingle`` is the
    number of words per shingle and affects only performance.
    """

    window: int = 13
    min_share: float = 0.05
    shingle: int = 3

    def scan(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return a contamination report with one row per document.

        ``benchmark`` has ``item_id`` and ``text``. The report has ``doc_id``, ``n_words``,
        ``n_hit``, ``item_ids`` (sorted strings), ``spans`` (zero-based ranges of matched words)
        and ``contaminated``.

        In both inputs, null texts have no words and duplicate rows count once. An item with a null
        id still produces matches but is omitted from ``item_ids``.
        """
        texts = select_texts(docs)
        with scratch_scope(docs.sparkSession) as scope:
            windows = materialize(self._windows(benchmark))
            width = F.least(F.size("words"), F.lit(self.shingle))
            widths = [row[0] for row in windows.select(width).distinct().collect()]
            prefixes = materialize(_prefix_tokens(windows, texts, widths))
            candidates = materialize(self._sightings(texts, prefixes, widths))
            hits = materialize(
                _occurrences(candidates.filter("shingle IS NOT NULL"), prefixes)
            )
            lengths = candidates.groupBy("doc_id").agg(
                F.max("n_words").alias("n_words")
            )
            return scope.keep(self._report(lengths, hits, windows))

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the remaining rows unchanged."""
        return anti_join_by_id(docs, self.scan(docs, benchmark).filter("contaminated"))

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        """Split items into sliding windows with ``item_id``, ``words`` and ordered ``shingles``."""
        window_size = self.window
        shingle_size = self.shingle

        def extract_windows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                words = TokenizedTexts.of(batch["text"], NON_ALPHANUMERIC)
                word_bytes = words.spellings()
                hashes = words.hashes()
                lengths = np.minimum(words.counts, window_size)
                for length in np.unique(lengths[lengths > 0]).tolist():
                    n_windows = (words.counts - length + 1) * (lengths == length)
                    starts = concat_ranges(words.bounds[:-1], n_windows)
                    width = min(length, shingle_size)
                    shingles = pa.array(shingle_hashes(hashes, width).view(np.int64))
                    yield pa.record_batch(
                        {
                            "item_id": batch["item_id"].take(
                                np.arange(len(batch)).repeat(n_windows)
                            ),
                            "words": _gather_slices(
                                word_bytes, starts, starts + length
                            ),
                            "shingles": _gather_slices(
                                shingles, starts, starts + length - width + 1
                            ),
                        }
                    )

        items = benchmark.select(
            F.col("item_id").cast("string"), F.col("text").cast("string")
        )
        return items.dropna(subset="text").mapInArrow(
            extract_windows, "item_id string, words array<binary>, shingles array<long>"
        )

    def _sightings(
        self, texts: DataFrame, prefixes: DataFrame, widths: Sequence[int]
    ) -> DataFrame:
        """Return each candidate prefix ``shingle``, its ``position`` and context (``around``).

        Also emits one row per document with a null shingle to record its word count.
        """
        bloom_filter = broadcast_filter(prefixes.select("shingle"))
        context_size = self.window - 1

        def find_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                words = TokenizedTexts.of(batch["text"], NON_ALPHANUMERIC)
                word_bytes = words.spellings()
                nulls = pa.nulls(len(batch), pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_words": words.counts,
                        "shingle": nulls,
                        "position": nulls,
                        "n_before": nulls,
                        "around": pa.nulls(len(batch), pa.list_(pa.binary())),
                    }
                )
                for shingles, word_idx, doc_idx in _filtered_shingles(
                    words, widths, bloom_filter.value
                ):
                    starts = np.maximum(word_idx - context_size, words.bounds[doc_idx])
                    ends = np.minimum(
                        word_idx + context_size + 1, words.bounds[doc_idx + 1]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(doc_idx),
                            "n_words": words.counts[doc_idx],
                            "shingle": shingles,
                            "position": word_idx - words.bounds[doc_idx],
                            "n_before": word_idx - starts,
                            "around": _gather_slices(word_bytes, starts, ends),
                        }
                    )

        return map_texts(
            texts,
            find_candidates,
            "doc_id long, n_words long, shingle long, position long, n_before long, "
            "around array<binary>",
        )

    def _report(
        self, lengths: DataFrame, hits: DataFrame, windows: DataFrame
    ) -> DataFrame:
        coverage = merge_overlaps(hits.drop("words")).groupBy("doc_id")
        coverage = coverage.agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
        items = hits.join(windows, "words").groupBy("doc_id")
        items = items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        threshold = Fraction(self.min_share).limit_denominator(1_000_000)
        n_hit = F.coalesce("n_hit", F.lit(0))
        meets_threshold = (
            n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
        )
        joined = lengths.join(coverage, "doc_id", "left").join(items, "doc_id", "left")
        return joined.select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
            ((n_hit > 0) & meets_threshold).alias("contaminated"),
        )


def _prefix_tokens(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each distinct window's ``words``, rarest ``shingle`` and that shingle's ``offset``.

    A window is dropped if any of its shingles is missing from the corpus.
    """
    window_shingles = windows.select(
        "words", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = broadcast_filter(window_shingles.select("shingle"))

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = TokenizedTexts.of(batch["text"], NON_ALPHANUMERIC)
            for shingles, _, _ in _filtered_shingles(words, widths, bloom_filter.value):
                distinct, counts = np.unique(shingles, return_counts=True)
                yield pa.record_batch({"shingle": distinct, "n": counts})

    partial_counts = map_texts(
        texts.select("text"), count_shingles, "shingle long, n long"
    )
    frequencies = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    with_counts = window_shingles.join(frequencies, "shingle", "left").fillna(0, ["n"])
    rarest = with_counts.groupBy("words").agg(
        F.min(F.struct("n", "shingle", "offset")).alias("token")
    )
    return rarest.filter("token.n > 0").select("words", "token.shingle", "token.offset")


def _occurrences(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``words`` for every verified window match."""
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    doc_words = F.slice(
        "around", (F.col("n_before") - F.col("offset") + 1).cast("int"), length
    )
    verified = candidates.join(prefixes, "shingle").filter(
        F.when(in_bounds, doc_words == F.col("words"))
    )
    return verified.select(
        "doc_id", start.alias("start"), (start + length).alias("end"), "words"
    )


def _filtered_shingles(
    words: TokenizedTexts, widths: Sequence[int], bloom_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the shingles that pass the Bloom filter, with their first-word and document indices."""
    hashes = words.hashes()
    for width in widths:
        shingles = shingle_hashes(hashes, width)
        candidate_idx = probe_filter(bloom_filter, shingles)
        for word_idx in np.split(
            candidate_idx, range(_CHUNK_ROWS, len(candidate_idx), _CHUNK_ROWS)
        ):
            doc_idx = np.searchsorted(words.bounds, word_idx, side="right") - 1
            in_bounds = word_idx + width <= words.bounds[doc_idx + 1]
            yield shingles[word_idx[in_bounds]].view(np.int64), word_idx[
                in_bounds
            ], doc_idx[in_bounds]


def _gather_slices(
    values: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        values.take(concat_ranges(starts, ends - starts)),
        sizes_to_offsets(ends - starts),
    )
