"""Assign exact block quotas to shards, emulating a global shuffle without materializing it.

Each tree node covers a range of shards and holds a range of draws for each source. Its left child
gets a multivariate hypergeometric sample of those draws and its right child gets the rest. Each
node is seeded by its shard range, so assignment is deterministic across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import concat_ranges, mix64

# Tree levels expanded per stage, which limits each task to 64 output nodes.
_LEVELS_PER_STAGE = 6


def assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Return ``shard``, ``slot``, ``source_no``, ``epoch`` and ``block`` for each sampled block.

    ``quotas`` holds the ``n_blocks`` and draw ``quota`` for each ``source_no``. Every full epoch
    reshuffles all of a source's blocks; a final partial epoch uses only its first blocks. Shards
    hold at most ``shard_blocks`` blocks and differ in size by at most one.
    """
    total = quotas.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(-(-total // shard_blocks), 1)

    def expand_node(node: pa.Table) -> pa.Table:
        return pa.concat_tables(
            split_node(node.sort_by("source_no"), _LEVELS_PER_STAGE)
        )

    def split_node(node: pa.Table, levels: int) -> Iterator[pa.Table]:
        first = node["shard"][0].as_py()
        end = node["end_shard"][0].as_py()
        if levels == 0 or end - first == 1:
            yield node
            return
        mid = (first + end) // 2
        starts = node["first_draw"].to_numpy()
        counts = node["n_draws"].to_numpy()
        capacity = mid * total // n_shards - first * total // n_shards
        n_left = sample_hypergeometric(
            np.random.default_rng([seed, first, end]), counts, capacity
        )
        yield from split_node(
            _build_child_node(node, first, mid, starts, n_left), levels - 1
        )
        yield from split_node(
            _build_child_node(node, mid, end, starts + n_left, counts - n_left),
            levels - 1,
        )

    def sample_blocks(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("source_no")
        shard = leaf["shard"][0].as_py()
        counts = leaf["n_draws"].to_numpy()
        source_no, n_blocks, quota = (
            leaf[name].to_numpy().repeat(counts)
            for name in ("source_no", "n_blocks", "quota")
        )
        epoch, offset = np.divmod(
            concat_ranges(leaf["first_draw"].to_numpy(), counts), n_blocks
        )
        keys = mix64(mix64(source_no.astype("u8")) + np.uint64(seed)) + epoch.astype(
            "u8"
        )
        return pa.table(
            {
                "shard": np.full(len(offset), shard),
                "slot": np.random.default_rng([seed, shard]).permutation(len(offset)),
                "source_no": source_no,
                "epoch": epoch,
                "block": feistel_permute(
                    offset, np.minimum(n_blocks, quota - epoch * n_blocks), keys
                ),
            }
        )

    nodes = quotas.filter(F.col("quota") > 0).select(
        F.lit(0).cast("long").alias("shard"),
        F.lit(n_shards).cast("long").alias("end_shard"),
        F.lit(0).cast("long").alias("first_draw"),
        F.col("quota").alias("n_draws"),
        "source_no",
        "n_blocks",
        "quota",
    )
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_STAGE):
        nodes = nodes.groupBy("shard").applyInArrow(expand_node, nodes.schema)
    return nodes.groupBy("shard").applyInArrow(
        sample_blocks, "shard long, slot long, source_no long, epoch long, block long"
    )


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Return per-category counts for a uniform sample of ``size`` items without replacement.

    NumPy's sampler is limited to a billion items. This one adds or removes items independently
    until the sample has the target size. By symmetry, every sample of that size is equally likely.
    """
    sampled = np.zeros_like(counts)
    while delta := size - int(sampled.sum()):
        pool = counts - sampled if delta > 0 else sampled
        sampled += np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sampled


def feistel_permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(4):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(right + key) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending].view(np.int64) >= sizes[pending]]
    return permuted.view(np.int64)


def _build_child_node(
    parent: pa.Table,
    first_shard: int,
    end_shard: int,
    starts: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    overrides = {
        "shard": np.full(len(parent), first_shard),
        "end_shard": np.full(len(parent), end_shard),
        "first_draw": starts,
        "n_draws": counts,
    }
    columns = {name: overrides.get(name, parent[name]) for name in parent.column_names}
    return pa.table(columns).filter(counts > 0)
