"""Vertical partitioning of shingle sets (based on Rong et al., ICDE 2017).

Shingles are globally ordered, rarest first, and range-partitioned into fragments of equal volume.
This splits every set into segments without replicating any shingle. The overlap of two sets is
counted independently in each fragment, and the partial counts are summed per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.operators.ordering import cumulative_sum
from wardcast.scratch import materialize

# A token is a shingle's global sort key: log2 of its frequency in the high bits, then its hash.
_HASH_BITS = 57


@dataclass(frozen=True)
class FragmentedSets:
    """Sets stored as one row per segment, with ``id``, ``fragment`` and sorted ``tokens``.

    Shingles unique to one set cannot contribute to an overlap, so segments omit them. ``onward``
    counts the set's tokens in this and all later segments, and ``size`` counts all its shingles.
    """

    segments: DataFrame

    @classmethod
    def of(cls, sets: DataFrame, n_fragments: int) -> FragmentedSets:
        """Sort and partition materialized sets, given as ``id``, ``size`` and ``shingles``."""
        exploded = sets.select("id", F.explode("shingles").alias("shingle"))
        # Materialize the counts so that AQE can split skewed join partitions for frequent shingles.
        frequencies = materialize(
            exploded.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        log_freq = F.length(F.bin("count")).cast("long") - 1
        token = F.shiftleft(log_freq, _HASH_BITS) + F.shiftrightunsigned(
            "shingle", 64 - _HASH_BITS
        )
        pivot_flags = [
            (F.col("token") >= pivot).cast("int")
            for pivot in _compute_pivots(frequencies, log_freq, n_fragments)
        ]
        segments = (
            exploded.join(frequencies, "shingle")
            .select("id", token.alias("token"))
            .repartition("id")
            .groupBy("id", sum(pivot_flags, F.lit(0)).alias("fragment"))
            .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        )
        desc_window = Window.partitionBy("id").orderBy(F.desc("fragment"))
        with_counts = segments.withColumn(
            "onward", cumulative_sum(F.size("tokens"), desc_window)
        )
        return cls(materialize(with_counts.join(sets.select("id", "size"), "id")))

    def prefixes(self, threshold: Fraction) -> DataFrame:
        """Return each set's prefix tokens, which could be the first it shares with a similar set.

        The result has ``token``, ``id``, ``size`` and ``onward``, the number of tokens from this
        one on. Similar sets share at least ``threshold`` of each set's shingles, so at least that
        many tokens must remain.
        """
        min_overlap = F.expr(
            f"(size * {threshold.numerator} + {threshold.denominator - 1})"
            f" div {threshold.denominator}"
        )
        prefix_segments = self.segments.filter(F.col("onward") >= min_overlap)
        prefix = F.slice("tokens", 1, (F.col("onward") - min_overlap + 1).cast("int"))
        postings = prefix_segments.select(
            "id", "size", "onward", F.posexplode(prefix).alias("at", "token")
        )
        return postings.select(
            "token", "id", "size", (F.col("onward") - F.col("at")).alias("onward")
        )

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Compute ``overlap`` and ``union`` sizes for distinct (``id``, ``other_id``) pairs."""
        left = self.segments.select("id", "fragment", "size", "tokens")
        right = left.toDF("other_id", "fragment", "other_size", "other_tokens")
        # Join the more skewed side last, so its skew shows in partition bytes and AQE splits it.
        segment_pairs = pairs.join(left, "id").join(right, ["other_id", "fragment"])
        partial_overlaps = segment_pairs.select(
            "id",
            "other_id",
            (F.col("size") + F.col("other_size")).alias("both"),
            F.size(F.array_intersect("tokens", "other_tokens")).alias("overlap"),
        )
        return partial_overlaps.groupBy("id", "other_id").agg(
            F.sum("overlap").alias("overlap"),
            (F.max("both") - F.sum("overlap")).alias("union"),
        )


def _compute_pivots(
    frequencies: DataFrame, log_freq: Column, n_fragments: int
) -> list[int]:
    """Return the boundary tokens between fragments. Hashes are uniform in each frequency level."""
    volumes = np.zeros(64)
    for level, volume in frequencies.groupBy(log_freq).agg(F.sum("count")).collect():
        volumes[level] = volume
    target_volumes = volumes.sum() * np.arange(1, n_fragments) / n_fragments
    quantiles = np.interp(target_volumes, np.cumsum(volumes) - volumes, np.arange(64))
    return [int(quantile * 2**_HASH_BITS) for quantile in quantiles]
