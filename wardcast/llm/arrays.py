"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd integer nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges with the given starts and sizes into one array."""
    offsets = sizes_to_offsets(sizes) * step
    return np.arange(0, offsets[-1], step) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key.

    The stable sort merges presorted runs of keys instead of sorting them again.
    """
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], segment_sums(
        values[order], np.append(starts, len(keys))
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is below ``limit``."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of lists per ``bucket``; lists shuffle far faster than rows."""
    bucket_ids = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **packed}
    )
