"""Exact deduplication: find candidates with counting quotient filters, then compare their bytes.

Each partition pre-aggregates its fingerprints into filters, so even a text with a billion copies
shuffles one slot per partition. Only texts whose fingerprint occurs more than once in the merged
filters are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import pack_by_bucket
from wardcast.llm.documents import semi_join_by_id, select_texts, anti_join_by_id
from wardcast.llm.quotient_filter import RECORD_SCHEMA, CountingQuotientFilter
from wardcast.operators.joins import with_group_aggregates
from wardcast.scratch import materialize, scratch_scope
from wardcast.session import get_parallelism

# Number of fingerprints a task buffers before building filters, and the target maximum per shard.
_FILTER_ENTRIES = 1 << 21


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group documents with byte-identical text and mark each group's largest ``doc_id`` as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.
    Null and empty texts form one group. Duplicate rows count towards ``group_size`` but appear
    once. Lowering ``fingerprint_bits`` causes more text comparisons but never changes the result.
    """
    texts = select_texts(docs).withColumn("fingerprint", _fingerprint(fingerprint_bits))
    digest = F.sha2("text", 256).alias("text_sha256")
    with scratch_scope(docs.sparkSession) as scope:
        doc_hashes = materialize(texts.select("doc_id", "fingerprint", digest))
        duplicate_hashes = materialize(find_duplicate_fingerprints(doc_hashes))
        candidates = materialize(
            semi_join_by_id(
                texts, doc_hashes.join(duplicate_hashes, "fingerprint", "left_semi")
            )
        )
        verified = with_group_aggregates(
            candidates,
            ["fingerprint", "text"],
            spread_by="doc_id",
            keep_id=F.max("doc_id"),
            group_size=F.count("*"),
        ).select("doc_id", "keep_id", "group_size", digest)
        singletons = doc_hashes.join(
            duplicate_hashes, "fingerprint", "left_anti"
        ).withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
        groups = verified.distinct().unionByName(singletons.drop("fingerprint"))
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return scope.keep(
            groups.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` unchanged."""
    duplicates = find_exact_duplicates(docs).filter(F.col("group_size") > 1)
    canonical_docs = semi_join_by_id(docs, duplicates.filter("kept")).dropDuplicates(
        ["doc_id"]
    )
    return anti_join_by_id(docs, duplicates).union(canonical_docs)


def find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once.

    Fingerprints are sharded, and the shard count scales with the row count so that each merged
    filter fits in one task.
    """
    n_shards = max(get_parallelism(df.sparkSession), df.count() // _FILTER_ENTRIES + 1)

    def build_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _buffer_batches(batches):
            sharded = pack_by_bucket(chunk % np.uint64(n_shards), fingerprints=chunk)
            records = [
                {
                    "shard": shard,
                    **CountingQuotientFilter.of(hashes.values.to_numpy()).to_record(),
                }
                for shard, hashes in zip(
                    sharded["bucket"].to_pylist(), sharded["fingerprints"]
                )
            ]
            yield pa.RecordBatch.from_pylist(records)

    def merge_filters(shard: pa.Table) -> pa.Table:
        filters = map(CountingQuotientFilter.from_record, shard.to_pylist())
        fingerprints, counts = CountingQuotientFilter.merge(filters).items()
        return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})

    filters = df.select("fingerprint").mapInArrow(
        build_filters, f"shard long, {RECORD_SCHEMA}"
    )
    return filters.groupBy("shard").applyInArrow(merge_filters, "fingerprint long")


def _fingerprint(bits: int) -> Column:
    return F.shiftleft(F.xxhash64("text"), 64 - bits)


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        count += len(batch)
        if count >= _FILTER_ENTRIES:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
