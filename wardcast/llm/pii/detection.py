"""PII detector training, span detection and redaction.

Full texts stay in their input partitions. Only candidates, with a short context, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardcast.errors import TrainingDataError
from wardcast.llm.documents import in_fold, select_texts
from wardcast.llm.pii.boosting import (
    BoostedTrees,
    FeatureCounts,
    threshold_for_precision,
)
from wardcast.llm.pii.candidates import KINDS, matches_strict_rule, extract_candidates
from wardcast.llm.pii.features import feature_bits
from wardcast.llm.spans import merge_overlaps, max_preceding_end
from wardcast.operators.joins import broadcast_if_small
from wardcast.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class PiiDetector:
    """A boosted tree classifier with a probability threshold for each PII kind."""

    model: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        precision: float = 0.95,
        max_combinations: int = 100_000,
    ) -> PiiDetector:
        """Train on ``doc_id``, ``text`` and ground-truth ``spans`` (kind, start, end).

        A quarter of the documents is held out to calibrate the probabilities and to find each
        kind's threshold for the target ``precision``. Candidates are counted by feature
        combination, and only the ``max_combinations`` most frequent are collected for training.
        """
        with scratch_scope(labelled.sparkSession):
            texts = materialize(select_texts(labelled, "spans"))
            true_spans = texts.select(
                "doc_id", F.inline("spans"), F.lit(True).alias("is_true")
            )
            join_keys = ["doc_id", "kind", "start", "end"]
            labelled_candidates = extract_candidates(texts.drop("spans")).join(
                true_spans.distinct(), join_keys, "left"
            )
            count_rows = (
                labelled_candidates.withColumns(
                    {"held_out": in_fold(0, folds=4), "bits": feature_bits()}
                )
                .groupBy("held_out", "kind", "bits")
                .agg(F.count("*").alias("total"), F.count("is_true").alias("positive"))
                .orderBy(F.desc("total"), "bits", "held_out")
                .take(max_combinations)
            )
        held_out = [row for row in count_rows if row["held_out"]]
        if len(held_out) in (0, len(count_rows)):
            raise TrainingDataError(
                "The labelled texts hold too few candidates to fit a detector."
            )
        model = BoostedTrees.fit(
            _to_feature_counts(row for row in count_rows if not row["held_out"])
        )
        model = model.calibrated(_to_feature_counts(held_out))
        thresholds = {}
        for kind in KINDS:
            kind_counts = _to_feature_counts(
                row for row in held_out if row["kind"] == kind
            )
            thresholds[kind] = threshold_for_precision(
                model.probabilities(kind_counts.bits), kind_counts, precision
            )
        return cls(model, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return PII spans: ``doc_id``, ``kind``, ``start``, ``end``, ``certain``, ``probability``.

        Offsets are zero-based code points, and ``end`` is exclusive. Spans that match a strict rule
        are ``certain`` and always kept. Spans predicted by the model are kept unless another kept
        span contains them. Null or empty texts have no spans, and spans from duplicate rows are
        deduplicated.
        """
        featurized = extract_candidates(select_texts(docs)).select(
            "doc_id",
            "kind",
            "start",
            "end",
            matches_strict_rule().alias("certain"),
            feature_bits().alias("bits"),
        )
        # Materialize so the filter below does not recompute the features for every tree.
        scored = materialize(featurized).withColumn(
            "probability", self.model.probability("bits")
        )
        kinds, thresholds = (
            F.lit(list(values)) for values in zip(*self.thresholds.items())
        )
        exceeds_threshold = (
            F.col("probability") > F.map_from_arrays(kinds, thresholds)[F.col("kind")]
        )
        preceding_end = max_preceding_end(
            F.desc("certain"), F.desc("probability"), "kind"
        )
        selected = scored.filter(F.col("certain") | exceeds_threshold).withColumn(
            "reach", preceding_end
        )
        return selected.filter("certain OR end > reach").drop("bits", "reach")


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with every span replaced by a tag like <EMAIL>.

    Overlapping spans are merged and tagged with the earliest span's kind. A null text becomes empty.
    """
    merged = merge_overlaps(
        spans, F.min_by("kind", F.struct("start", "kind")).alias("kind")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias(
        "spans"
    )
    per_document = materialize(merged.groupBy("doc_id").agg(sorted_spans))
    joined = select_texts(docs).join(broadcast_if_small(per_document), "doc_id", "left")
    # Slicing a character array is linear overall, whereas each substring call would rescan the text.
    with_chars = joined.withColumn(
        "letters", F.when(F.col("spans").isNotNull(), F.split("text", ""))
    )

    def slice_text(start: Column, end: Column) -> Column:
        position = (start + 1).cast("int")
        length = (end - start).cast("int")
        return F.array_join(F.slice("letters", position, length), "")

    def render_prefix_and_tag(span: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get("spans", index - 1)["end"], F.lit(0))
        tag = F.format_string("<%s>", F.upper(span["kind"]))
        return F.concat(slice_text(previous_end, span["start"]), tag)

    suffix = slice_text(F.try_element_at("spans", F.lit(-1))["end"], F.size("letters"))
    redacted = F.concat(
        F.array_join(F.transform("spans", render_prefix_and_tag), ""), suffix
    )
    return with_chars.select("doc_id", F.coalesce(redacted, "text").alias("text"))


def _to_feature_counts(rows: Iterable[Row]) -> FeatureCounts:
    table = np.array(
        [[row[name] for name in FeatureCounts._fields] for row in rows], np.int64
    )
    return FeatureCounts(*table.reshape(-1, len(FeatureCounts._fields)).T)
