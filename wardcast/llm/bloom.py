"""A blocked Bloom filter of bounded size, built by an aggregation and probed with NumPy."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Capped at 32 MB. More keys than blocks means more false positives, but never false negatives.
_MAX_BLOCK_BITS = 22
_PROBE_SHIFTS = (0, 6, 12, 18)


def broadcast_filter(keys: DataFrame) -> Broadcast:
    """Build a Bloom filter and broadcast its 64-bit blocks.

    ``keys`` must be a materialized DataFrame with a single column of well-mixed hashes.
    """
    keys = keys.toDF("key")
    block_bits = min(keys.count().bit_length() + 1, _MAX_BLOCK_BITS)
    mask = F.expr(
        " | ".join(f"(1L << int(key >> {shift} & 63))" for shift in _PROBE_SHIFTS)
    )
    block_index = F.shiftrightunsigned("key", 64 - block_bits).alias("block")
    populated = keys.groupBy(block_index).agg(F.bit_or(mask).alias("bits")).toArrow()
    blocks = np.zeros(1 << block_bits, np.uint64)
    blocks[populated["block"].to_numpy()] = populated["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(blocks)


def probe_filter(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    block_bits = len(blocks).bit_length() - 1
    probed_blocks = blocks.take((hashes >> np.uint64(64 - block_bits)).view(np.int64))
    maybe_present = np.ones(len(hashes), np.uint64)
    for shift in _PROBE_SHIFTS:
        maybe_present &= probed_blocks >> (hashes >> np.uint64(shift) & np.uint64(63))
    return np.flatnonzero(maybe_present)
