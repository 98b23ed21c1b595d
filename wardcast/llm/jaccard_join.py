"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

1. Group documents with identical sets into classes, each represented by its smallest ``doc_id``.
2. Prune sets that have too many exclusive shingles to reach the threshold with any other set.
3. Partition the remaining sets into fragments of the global shingle order (``fragments``).
4. Generate candidate pairs that share a prefix token and pass bound filters (``candidate_pairs``).
5. Verify each candidate pair by summing its per-fragment overlaps.

Grouping only needs to verify candidates that are not yet connected. Each token's sets are first
compared with one centre set, which connects a large near-duplicate cluster with one comparison per
member. Unresolved sets are then compared with progressively more candidates, and finally with all
of them, so no edge that would merge two components is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.candidate_pairs import CandidateSearch
from wardcast.llm.components import connected_components
from wardcast.llm.documents import semi_join_by_id, select_texts, anti_join_by_id
from wardcast.llm.fragments import FragmentedSets
from wardcast.llm.shingle_sets import (
    summarize_shingle_sets,
    count_exclusive_shingles,
    shingle_sets,
)
from wardcast.operators.joins import with_group_aggregates
from wardcast.scratch import materialize, scratch_scope

# Growth factor for the number of candidates each set is compared with in successive rounds.
_WIDENING_FACTOR = 32

# Search for exclusive shingles in this multiple of the fraction needed to prune a set.
_PROOF_MARGIN = 3


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is
    one shingle. A text that is null or has no words has no shingles and matches nothing. The
    threshold is inclusive. Duplicate rows are reported once.

    ``fragments`` and ``tile`` (the maximum sets per token compared in one task) affect only
    performance, not the result.
    """

    width: int = 5
    threshold: float = 0.8
    fragments: int = 8
    tile: int = 256

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.fragments, self.tile) < 1
        ):
            raise ValueError(
                "threshold must be in (0, 1] and the other settings at least 1."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id)."""
        with scratch_scope(docs.sparkSession) as scope:
            return scope.keep(self._groups(docs).drop("n_rows"))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between classes, and the class members.

        Edges have ``class_id`` < ``other_class_id`` and their ``similarity``. Members have
        ``doc_id``, ``n_shingles`` and ``class_id``. A cluster of n distinct near-duplicates has up
        to n * (n - 1) / 2 edges, so prefer ``groups`` unless the edges themselves are needed.
        """
        with scratch_scope(docs.sparkSession) as scope:
            members, sets, fragmented = self._prepare(docs)
            postings = materialize(
                fragmented.prefixes(self._ratio).withColumn("component", F.col("id"))
            )
            candidates = self._search.in_tiles(
                self._search.unsettled(postings), sets, None
            )
            edges = self._links(fragmented, candidates).select(
                F.col("id").alias("class_id"),
                F.col("other_id").alias("other_class_id"),
                (F.col("overlap") / F.col("union")).alias("similarity"),
            )
            return scope.keep(edges), scope.keep(members.drop("n_rows"))

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one unchanged row per group: the smallest ``doc_id``."""
        with scratch_scope(docs.sparkSession) as scope:
            is_first = F.col("doc_id") == F.col("component_id")
            duplicates = scope.keep(
                self._groups(docs).filter(~is_first | (F.col("n_rows") > 1))
            )
        unique_docs = anti_join_by_id(docs, duplicates)
        repeated_ids = duplicates.filter(is_first)
        if repeated_ids.isEmpty():
            return unique_docs
        return unique_docs.union(
            semi_join_by_id(docs, repeated_ids).dropDuplicates(["doc_id"])
        )

    @property
    def _ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid floating-point rounding errors in the bounds."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _search(self) -> CandidateSearch:
        return CandidateSearch(self._ratio, self.tile)

    def _groups(self, docs: DataFrame) -> DataFrame:
        members, sets, fragmented = self._prepare(docs)
        components = self._components(sets, fragmented).withColumnRenamed(
            "node", "class_id"
        )
        component_id = F.coalesce("component", "class_id").alias("component_id")
        labelled = members.join(components, "class_id", "left")
        return labelled.select("doc_id", "n_shingles", component_id, "n_rows")

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, FragmentedSets]:
        """Return the class members, the shingle sets left after pruning, and their fragments."""
        texts = select_texts(docs)
        summaries = summarize_shingle_sets(texts, self.width).groupBy("doc_id")
        summaries = summaries.agg(
            F.max(F.struct("size", "digest")).alias("set"), F.count("*").alias("n_rows")
        )
        summaries = materialize(summaries.select("doc_id", "set.*", "n_rows"))
        with_min_id = with_group_aggregates(
            summaries, ["digest"], "doc_id", first=F.min("doc_id")
        )
        class_id = F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc_id"))
        members = materialize(
            with_min_id.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                class_id.alias("class_id"),
                "n_rows",
            )
        )

        total_size = members.agg(F.sum("n_shingles")).first()[0] or 0
        exclusive = count_exclusive_shingles(
            texts, self.width, _PROOF_MARGIN * (1 - self._ratio), total_size
        )
        max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
        eligible = (
            members.filter("doc_id = class_id AND n_shingles > 0")
            .join(exclusive, "doc_id", "left")
            .filter(self._search.reaches(max_overlap, F.col("n_shingles")))
        )
        sets = shingle_sets(
            semi_join_by_id(texts, eligible).dropDuplicates(["doc_id"]), self.width
        )
        sets = materialize(sets)
        return members, sets, FragmentedSets.of(sets, self.fragments)

    def _components(self, sets: DataFrame, fragmented: FragmentedSets) -> DataFrame:
        postings = fragmented.prefixes(self._ratio)
        edges = self._links(fragmented, self._search.with_centres(postings))
        components = connected_components(edges.select("id", "other_id"))
        n_postings, fanout = postings.count(), 1
        while fanout is not None:
            labelled = postings.join(
                components.withColumnRenamed("node", "id"), "id", "left"
            )
            labelled = labelled.withColumn("component", F.coalesce("component", "id"))
            unresolved = self._search.unsettled(materialize(labelled))
            (n_comparisons,) = unresolved.agg(
                F.sum(F.col("n_outside").cast("double"))
            ).first()
            if not n_comparisons:
                break
            fanout *= _WIDENING_FACTOR
            # Compare all remaining pairs once that fits within this round's comparison budget.
            if n_comparisons <= fanout * n_postings:
                fanout = None
            edges = self._links(
                fragmented, self._search.in_tiles(unresolved, sets, fanout)
            )
            components = connected_components(
                components.union(edges.select("id", "other_id"))
            )
            postings = unresolved.select(postings.columns)
        return components

    def _links(self, fragmented: FragmentedSets, candidates: DataFrame) -> DataFrame:
        overlaps = fragmented.overlaps(candidates.select("id", "other_id").distinct())
        return overlaps.filter(self._search.reaches(F.col("overlap"), F.col("union")))
