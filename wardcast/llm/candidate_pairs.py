"""Generate candidate pairs of sets that share a prefix token and pass exact similarity bounds.

A posting records that set ``id``, with ``size`` shingles, has ``token`` in its prefix; ``onward``
counts its tokens from that position on. The sets that share a token are never paired all at once
or in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.shingle_sets import SIGNATURE_WORDS
from wardcast.operators.joins import with_group_aggregates
from wardcast.scratch import materialize

_POSTING_COLUMNS = ("id", "size", "onward")


@dataclass(frozen=True)
class CandidateSearch:
    """Generates (``id``, ``other_id``) candidates. A task joins about ``tile`` sets per side."""

    threshold: Fraction
    tile: int

    def reaches(self, overlap: Column, union: Column) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def with_centres(self, postings: DataFrame) -> DataFrame:
        """Pair each token's sets with its centre, the set with the lowest share of rarer shingles."""
        centrality = F.struct(
            (-F.col("onward") / F.col("size")).alias("rank"), *_POSTING_COLUMNS
        )
        centred = with_group_aggregates(
            postings, ["token"], "id", centre=F.min(centrality)
        )
        pairs = centred.withColumns(
            {f"other_{name}": F.col("centre")[name] for name in _POSTING_COLUMNS}
        )
        return pairs.filter((F.col("id") != F.col("other_id")) & self._within_reach)

    def unsettled(self, postings: DataFrame) -> DataFrame:
        """Return the postings that may still link two components.

        ``postings`` must be materialized and have a ``component`` column. For each token, adds the
        number of remaining postings (``n_sets``), their most frequent component (``main``) and the
        number of postings outside that component (``n_outside``).
        """
        token_bounds = postings.groupBy("token").agg(
            (F.min("component") != F.max("component")).alias("is_mixed"),
            F.min("size").alias("other_size"),
            F.max("onward").alias("other_onward"),
        )
        candidates = postings.join(
            materialize(token_bounds.filter("is_mixed")), "token"
        )
        candidates = materialize(
            candidates.filter(self._within_reach).select(postings.columns)
        )
        component_counts = candidates.groupBy("token", "component").count()
        token_stats = component_counts.groupBy("token").agg(
            F.sum("count").alias("n_sets"),
            F.max(F.struct("count", "component"))["component"].alias("main"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
        )
        return candidates.join(
            materialize(token_stats.filter(F.col("n_outside") > 0)), "token"
        )

    def in_tiles(
        self, postings: DataFrame, sets: DataFrame, sample_size: int | None
    ) -> DataFrame:
        """Generate candidate pairs with a tiled self-join on ``token``.

        Sets outside a token's main component are paired with all of that token's sets, or with
        about ``sample_size`` of them if given. Only pairs that pass the length, position and
        signature filters are returned, with the smaller id first.
        """
        with_signatures = targets = postings.join(sets.select("id", "signature"), "id")
        n_targets = F.col("n_sets")
        if sample_size is not None:
            uniform_hash = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2**53
            targets = with_signatures.filter(uniform_hash * n_targets < sample_size)
            n_targets = F.least(n_targets, F.lit(sample_size))
        row_axis = ("row", F.col("n_outside"))
        column_axis = ("column", n_targets)
        left = self._placed(
            with_signatures.filter("component != main"),
            dealt=row_axis,
            copied=column_axis,
        )
        right = self._placed(targets, dealt=column_axis, copied=row_axis).select(
            "token",
            "row",
            "column",
            *(
                F.col(name).alias(f"other_{name}")
                for name in (*_POSTING_COLUMNS, "component", "signature")
            ),
        )
        # Without sampling, two sets outside the main component would be paired twice.
        is_canonical = F.expr("other_component = main OR other_component < component")
        is_cross_component = (
            is_canonical
            if sample_size is None
            else F.col("other_component") != F.col("component")
        )
        pairs = left.join(right, ["token", "row", "column"])
        return pairs.filter(
            is_cross_component & self._within_reach & self._signed_alike
        ).select(
            F.least("id", "other_id").alias("id"),
            F.greatest("id", "other_id").alias("other_id"),
        )

    def _placed(
        self, df: DataFrame, dealt: tuple[str, Column], copied: tuple[str, Column]
    ) -> DataFrame:
        """Hash-partition rows along the ``dealt`` tile axis and replicate them along ``copied``."""
        (hash_axis, hash_count), (replica_axis, replica_count) = dealt, copied
        hash_tile = F.pmod(F.xxhash64("id"), F.ceil(hash_count / self.tile))
        replica_tiles = F.sequence(F.lit(0), F.ceil(replica_count / self.tile) - 1)
        return df.withColumn(hash_axis, hash_tile).withColumn(
            replica_axis, F.explode(replica_tiles)
        )

    @property
    def _within_reach(self) -> Column:
        """Positional filter: whether two sets can be similar if this is their first shared token."""
        max_overlap = F.least("onward", "other_onward")
        return self.reaches(
            max_overlap, F.col("size") + F.col("other_size") - max_overlap
        )

    @property
    def _signed_alike(self) -> Column:
        """Signature filter: whether two sets can be similar given their signatures.

        Each differing bit implies at least one differing shingle.
        """
        hamming_distance = sum(
            F.bit_count(
                F.col("signature")[word].bitwiseXOR(F.col("other_signature")[word])
            )
            for word in range(SIGNATURE_WORDS)
        )
        total_size = F.col("size") + F.col("other_size")
        return self.reaches(
            total_size - hamming_distance, total_size + hamming_distance
        )
