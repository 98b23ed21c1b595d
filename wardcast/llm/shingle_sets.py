"""Word shingle sets, and an exact prefilter that prunes most documents from a similarity join.

Shingles are identified by a 64-bit hash. Any two distinct shingles collide with probability
2 ** -64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from wardcast.llm.arrays import (
    flat,
    to_list_array,
    pack_by_bucket,
    run_starts,
    mix64,
    sum_by_key,
    split_text_batches,
)
from wardcast.llm.documents import map_texts
from wardcast.llm.words import TokenizedTexts
from wardcast.session import get_parallelism

SIGNATURE_WORDS = 8

_BATCH_TEXT_BYTES = 1 << 23
_SHINGLES_PER_BUCKET = 1 << 20
_MIN_BUCKETS = 256


def summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size``, and a ``digest`` shared by equal sets."""

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = TokenizedTexts.of(batch["text"]).shingle_sets(width)
            digests = [
                hashlib.blake2b(doc_shingles, digest_size=16).digest()
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": np.diff(offsets), "digest": digests}
            )

    return map_texts(docs, summarize_batches, "doc_id long, size long, digest binary")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's shingle set as ``id``, ``size``, ``shingles`` and ``signature``.

    Each shingle flips one bit of the signature, so the Hamming distance between two signatures is
    a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * SIGNATURE_WORDS

    def build_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = TokenizedTexts.of(batch["text"]).shingle_sets(width)
            bit_offsets = np.repeat(np.arange(len(batch)) * n_bits, np.diff(offsets))
            bit_indices = bit_offsets + (shingles % np.uint64(n_bits)).view(np.int64)
            parity = np.packbits(
                np.bincount(bit_indices, minlength=len(batch) * n_bits) & 1
            )
            signature_offsets = np.arange(len(batch) + 1) * SIGNATURE_WORDS
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "size": np.diff(offsets),
                    "shingles": to_list_array(shingles.view(np.int64), offsets),
                    "signature": to_list_array(
                        parity.view(np.int64), signature_offsets
                    ),
                }
            )

    schema = "id long, size long, shingles array<long>, signature array<long>"
    return map_texts(docs, build_sets, schema)


def count_exclusive_shingles(
    docs: DataFrame, width: int, fraction: Fraction, total_size: int
) -> DataFrame:
    """Count the shingles known to occur in only one row, as ``private`` per ``doc_id``.

    Only the given ``fraction`` of the hash space is checked, across all rows, and hashes are
    truncated before comparison. Both can only lower a count, so it is a safe lower bound. Rows
    with a zero count are omitted. ``total_size``, the sum of the set sizes, is used to scale the
    bucket count so that bucket size stays bounded.
    """
    max_hash = np.uint64(min(fraction, 1) * (2**64 - 1) // 1)
    required_buckets = int(total_size * min(fraction, 1)) // _SHINGLES_PER_BUCKET
    n_partitions = get_parallelism(docs.sparkSession)
    n_buckets = np.uint64(max(_MIN_BUCKETS, n_partitions, required_buckets))

    def bucket_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_TEXT_BYTES):
            sampled = [
                _shingles_with_doc_ids(chunk, width, max_hash)
                for chunk in split_text_batches([batch])
            ]
            shingles, doc_ids = map(np.concatenate, zip(*sampled))
            # Two documents prove a shingle is shared, so drop the rest to limit bucket skew.
            keep_mask = _first_two_per_run_mask(shingles)
            shingles = shingles[keep_mask]
            doc_ids = doc_ids[keep_mask]
            bucket_ids = (shingles >> np.uint64(32)) % n_buckets
            yield pack_by_bucket(
                bucket_ids, hashes=shingles.astype(np.int32), owners=doc_ids
            )

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        hashes = flat(bucket["hashes"])
        order = np.argsort(hashes)
        starts = run_starts(hashes[order])
        singleton_indices = order[starts[np.diff(starts, append=len(order)) == 1]]
        doc_ids, counts = np.unique(
            flat(bucket["owners"])[singleton_indices], return_counts=True
        )
        bucket_ids = mix64(doc_ids.view(np.uint64)) % n_buckets
        return pa.table(
            pack_by_bucket(bucket_ids, owners=doc_ids, counts=counts.astype(np.int32))
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        doc_ids, counts = sum_by_key(flat(bucket["owners"]), flat(bucket["counts"]))
        return pa.table({"doc_id": doc_ids, "private": counts})

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # Buckets are few and equal in size, so round-robin balances partitions better than hashing.
        return df.repartitionById(n_partitions, "bucket").groupBy("bucket")

    hashes = map_texts(
        docs, bucket_shingles, "bucket int, hashes array<int>, owners array<long>"
    )
    counts = group_by_bucket(hashes).applyInArrow(
        count_exclusive, "bucket int, owners array<long>, counts array<int>"
    )
    return group_by_bucket(counts).applyInArrow(sum_counts, "doc_id long, private long")


def _shingles_with_doc_ids(
    batch: pa.RecordBatch, width: int, max_hash: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = TokenizedTexts.of(batch["text"]).shingle_sets(width)
    in_range = shingles <= max_hash
    return (
        shingles[in_range],
        np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[in_range],
    )


def _first_two_per_run_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that keeps at most two occurrences of each value."""
    order = np.argsort(values)
    sorted_values = values[order]
    mask = np.ones(len(values), bool)
    mask[order[2:][sorted_values[2:] == sorted_values[:-2]]] = False
    return mask
