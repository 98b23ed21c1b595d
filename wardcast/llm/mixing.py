"""Mixes sources into shuffled shards by target weight, with exact word counts.

Each source's documents are concatenated in a seeded order and grouped into blocks by their starting
word offset. A source's target is converted to a quota of blocks, which a splitting tree assigns to
shards. Planning reads the texts once, to count words, and shuffles only ids and sizes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import split_text_batches
from wardcast.llm.documents import (
    drop_null_ids,
    map_texts,
    deduplicate_by_id,
    select_texts,
)
from wardcast.llm.splitting_tree import assign_blocks_to_shards
from wardcast.llm.words import TokenizedTexts
from wardcast.operators.joins import broadcast_if_small, lookup_join
from wardcast.operators.ordering import RANGE_ID, running_totals, sort_by
from wardcast.scratch import materialize, scratch_scope
from wardcast.session import get_parallelism

_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``documents`` has every document's ``doc_id``, ``size``, ``source_size`` and source ``target``.
    ``draws`` has one row per use of a document: ``doc_id``, ``shard``, its sort ``position`` within
    the shard, ``epoch`` and the number of words ``taken``. Each draw takes the whole document,
    except the one that reaches its source's target, which takes only the leading words.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the total words ``taken`` across each document's draws."""
        words_taken = self.draws.groupBy("doc_id").agg(F.sum("taken").alias("taken"))
        return self.documents.join(words_taken, "doc_id", "left").fillna(0, ["taken"])

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows in training order, in partitions of roughly equal word count.

        Columns of ``draws`` replace input columns of the same name. Input rows are deduplicated.
        """
        draw_columns = [name for name in self.draws.columns if name != "doc_id"]
        sampled = deduplicate_by_id(docs.drop(*draw_columns)).join(
            broadcast_if_small(self.draws), "doc_id"
        )
        n_partitions = get_parallelism(docs.sparkSession)
        partitioned = sampled.repartitionById(n_partitions, self._part(n_partitions))
        return partitioned.sortWithinPartitions("shard", "position")

    def _part(self, n_partitions: int) -> Column:
        """Return a draw's partition id, splitting the training order into equal ranges.

        Shards have equal length and positions are word offsets, so the range bounds follow from
        the plan. A global sort would run the join with the texts again to sample the bounds.
        """
        extents = (
            F.coalesce(F.max(name), F.lit(0)) + 1 for name in ("shard", "position")
        )
        n_shards, shard_length = self.draws.agg(*extents).first()
        words_per_partition = -(-n_shards * shard_length // n_partitions)
        global_position = F.col("shard") * shard_length + F.col("position")
        return F.call_function("div", global_position, F.lit(words_per_partition)).cast(
            "int"
        )


@dataclass(frozen=True)
class Mixer:
    """Samples ``share`` times the corpus word count, allocated across sources by weight.

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed by weight.
    Words are delimited by ASCII whitespace. A shard has up to ``shard_blocks`` blocks of about
    ``block_words`` words each. The same rows and ``seed`` give the same mix under any partitioning.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42

    def plan(self, docs: DataFrame, weights: DataFrame) -> MixPlan:
        """Plan the mix, given each ``source`` and its ``weight``.

        Null is treated as a regular source. Sources without a positive weight and documents with
        no words are never sampled. Input rows are deduplicated.
        """
        with scratch_scope(docs.sparkSession) as scope:
            sizes = materialize(_compute_document_sizes(docs))
            sources = materialize(self._quotas(sizes, weights))
            documents = lookup_join(sizes, sources, "source_key", spread_by="doc_id")
            blocks = assign_blocks_to_shards(sources, self.shard_blocks, self.seed)
            sampled = self._laid_out(documents).join(blocks, ["source_no", "block"])
            remaining_words = (
                F.col("n_words")
                - F.col("epoch") * F.col("source_size")
                - F.col("offset")
            )
            position = (
                F.col("slot") * self.block_words + F.col("offset") % self.block_words
            )
            draws = sampled.filter(remaining_words > 0).select(
                "doc_id",
                "shard",
                position.alias("position"),
                "epoch",
                F.least("size", remaining_words).alias("taken"),
            )
            doc_stats = documents.select("doc_id", "size", "source_size", "target")
            return MixPlan(scope.keep(doc_stats), scope.keep(draws))

    def _quotas(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's word ``target``, rounded ``n_words`` and block ``quota``."""
        grouped_weights = weights.filter(F.col("weight") > 0).groupBy(_source_key())
        sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        sources = sources.join(
            grouped_weights.agg(F.max("weight").alias("weight")), "source_key", "left"
        )
        sources = sort_by(sources, ["source_key"], "source_no")

        weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
        max_words = F.col("source_size") * self.max_epochs
        word_budget = self.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        target = F.least(
            max_words,
            weight * _solve_words_per_weight(sources, weight, max_words, word_budget),
        )
        n_words = F.round(target).cast("long")
        size = F.greatest("source_size", F.lit(1))
        n_blocks = F.ceil(F.col("source_size") / self.block_words)
        full_epochs = F.call_function("div", n_words, size)
        return sources.select(
            "source_key",
            "source_no",
            "source_size",
            target.alias("target"),
            n_words.alias("n_words"),
            n_blocks.alias("n_blocks"),
            (full_epochs * n_blocks + F.ceil(n_words % size / self.block_words)).alias(
                "quota"
            ),
        )

    def _laid_out(self, documents: DataFrame) -> DataFrame:
        """Add the ``offset`` and ``block`` at which each document begins in its source."""
        n_ranges = _RANGES_PER_TASK * get_parallelism(documents.sparkSession)
        sort_key = F.xxhash64(F.lit(self.seed), "doc_id")
        with_range_id = documents.filter(F.col("size") > 0).withColumns(
            {
                "order": sort_key,
                RANGE_ID: F.shiftright(sort_key, 64 - n_ranges.bit_length()),
            }
        )
        offset = F.col("running_size") - F.col("size")
        return running_totals(
            with_range_id, ["source_no"], "order", ["size"]
        ).withColumns(
            {
                "offset": offset,
                "block": F.call_function("div", offset, F.lit(self.block_words)),
            }
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order, null last."""
    sources = drop_null_ids(docs).select(F.col("source").cast("string")).distinct()
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    ranked = sort_by(sources, ["source"], "rank")
    return ranked.select("source", F.lit(list(cycle))[cycle_index].alias("weight"))


def _solve_words_per_weight(
    sources: DataFrame, weight: Column, max_words: Column, word_budget: float
) -> float:
    """Find words per unit weight by water-filling: uncapped sources cover capped ones' shortfall."""
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    prefixed = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed, F.lit("")).alias("source_key")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sizes = pa.array(TokenizedTexts.of(batch["text"]).counts)
            yield batch.drop_columns("text").append_column("size", sizes)

    texts = select_texts(docs, _source_key())
    word_counts = map_texts(
        texts, count_words, "doc_id long, source_key string, size long"
    )
    deduplicated = word_counts.groupBy("doc_id").agg(
        F.max(F.struct("source_key", "size")).alias("row")
    )
    return deduplicated.select("doc_id", "row.*")
