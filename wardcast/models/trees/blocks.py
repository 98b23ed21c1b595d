"""Blocks of binned training data, materialised once and reused across fits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardcast.errors import TrainingDataError
from wardcast.scratch import materialize, scratch_scope

# Enough split candidates for every distinct value of a clinical count; a bin index fits in a byte.
MAX_BINS = 256

# Blocks are already pickled; serialising them again in the cache would copy them on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Large enough to amortise NumPy call overhead, small enough to fit in the CPU cache.
_BLOCK_ROWS = 80_000

# (bin indices by feature and row, label shared by all rows, hash of each row's key)
Block = tuple[np.ndarray, int, np.ndarray]


@dataclass(frozen=True)
class BinnedRows:
    """Materialised blocks, with per-feature bin ``edges`` and class weights.

    ``grown`` caches trees from earlier fits to warm-start other fits on the same data.
    """

    table: DataFrame
    partitions: int
    edges: Sequence[np.ndarray]
    class_weights: np.ndarray
    grown: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls, df: DataFrame, key: str, features_col: str, n_rows: int, n_partitions: int
    ) -> BinnedRows:
        """Bin a DataFrame with a ``label``, a class ``weight`` and a ``features_col`` array."""
        key_hash = F.xxhash64(key).alias("draw")
        df = df.select(F.col(features_col).alias("values"), "label", "weight", key_hash)
        class_weights = _class_weights(df)
        edges = _compute_bin_edges(df, n_rows)
        blocks_df = df.drop("weight").mapInArrow(
            partial(_pack_blocks, edges), "bins binary, labels binary, draws binary"
        )
        return cls(materialize(blocks_df), n_partitions, edges, class_weights)

    def weighted_as(self, df: DataFrame, n_partitions: int) -> BinnedRows:
        """Return a copy with the class weights from ``df``, which must contain the same rows."""
        return replace(self, partitions=n_partitions, class_weights=_class_weights(df))

    @property
    def widths(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.edges])

    @contextmanager
    def cached(self, transform: Callable[[Block], tuple] = tuple) -> Iterator[RDD]:
        """Yield the blocks as an evenly partitioned RDD, cached for the duration of one fit."""
        blocks = (
            self.table.repartition(self.partitions)
            .rdd.mapPartitions(_unpack_blocks)
            .map(transform)
        )
        try:
            yield blocks.persist(CACHE_LEVEL)
        finally:
            blocks.unpersist()


def assign_bins(edges: Sequence[np.ndarray], features: pa.ListArray) -> np.ndarray:
    """Convert per-row feature lists to bin indices of shape ``(n_features, n_rows)``."""
    columns = features.flatten().to_numpy().reshape(-1, len(edges)).T
    bin_dtype = np.min_scalar_type(max(map(len, edges)))
    return np.array([*map(np.searchsorted, edges, columns)], bin_dtype)


def make_rng(seed: int, *spawn_key: int) -> np.random.Generator:
    """Create an independent random generator for ``spawn_key``. The seed may be negative."""
    return np.random.default_rng(
        np.random.SeedSequence(seed % 2**64, spawn_key=spawn_key)
    )


def make_tree_salt(seed: int, tree_idx: int) -> np.ndarray:
    """Create the salt that makes ``uniform_bits`` independent across trees."""
    return make_rng(seed, tree_idx).integers(2**32, size=3, dtype=np.uint32) | 1


def uniform_bits(key_hashes: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Derive 32 pseudorandom bits per row from its key hash, independent of partitioning."""
    mixed = key_hashes * salt[0] + salt[1]
    mixed ^= mixed >> 16
    return mixed * salt[2]


def _class_weights(df: DataFrame) -> np.ndarray:
    weights = sorted(df.select("label", "weight").distinct().take(3), key=str)
    if [row.label for row in weights] != [0, 1]:
        raise TrainingDataError(
            "Trees need the labels 0 and 1, with one weight for each."
        )
    return np.array([row.weight for row in weights], float)


def _compute_bin_edges(df: DataFrame, n_rows: int) -> list[np.ndarray]:
    """Compute bin edges as the midpoints between each feature's distinct values.

    As in MLlib, features with more distinct values than bins use quantiles from a sample of about
    ``MAX_BINS ** 2`` rows.
    """
    is_sampled = F.pmod("draw", F.lit(n_rows)) < MAX_BINS**2
    exploded_df = df.select(
        is_sampled.alias("marks"), F.posexplode("values").alias("no", "value")
    )
    with scratch_scope(df.sparkSession):
        counts_df = materialize(
            exploded_df.groupBy("no", "value").agg(F.count_if("marks").alias("n"))
        )
        is_finite = F.every(F.abs("value") < float("inf"))
        feature_stats = counts_df.groupBy("no").agg(F.count("*"), is_finite).collect()
        if not all(finite for _, _, finite in feature_stats):
            raise TrainingDataError("Training rows have values that are not finite.")
        low_cardinality = [
            i for i, n_distinct, _ in feature_stats if n_distinct <= MAX_BINS
        ]
        candidates = counts_df.filter(
            F.col("no").isin(low_cardinality) | (F.col("n") > 0)
        ).toArrow()
    feature_ids, values, counts = (
        column.to_numpy() for column in candidates.sort_by("value").columns
    )
    return [
        _midpoints(values[feature_ids == i], counts[feature_ids == i])
        for i in range(len(feature_stats))
    ]


def _midpoints(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= MAX_BINS:
        return midpoints
    ranks = counts.sum() * np.arange(1, MAX_BINS) / MAX_BINS
    return np.unique(
        midpoints.take(np.searchsorted(counts.cumsum(), ranks), mode="clip")
    )


def _pack_blocks(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        bins = assign_bins(edges, batch["values"])
        labels = batch["label"].to_numpy()
        key_hashes = batch["draw"].to_numpy()
        arrays = bins, labels.astype(np.uint8), key_hashes.astype(np.uint32)
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], ["bins", "labels", "draws"]
        )


def _unpack_blocks(stored: Iterable[Row]) -> Iterator[Block]:
    """Deserialise blocks and merge them by label. They are stored small to repartition evenly."""
    buffers = {}

    def flush_buffer(label: int) -> Block:
        bins, key_hashes = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*buffers.pop(label))
        )
        return bins, label, key_hashes

    for row in stored:
        labels, key_hashes = np.frombuffer(row.labels, np.uint8), np.frombuffer(
            row.draws, np.uint32
        )
        bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(labels))
        for label in np.flatnonzero(np.bincount(labels)).tolist():
            indices = np.flatnonzero(labels == label)
            buffers.setdefault(label, []).append(
                (bins.take(indices, axis=1), key_hashes.take(indices))
            )
            if sum(len(hashes) for _, hashes in buffers[label]) >= _BLOCK_ROWS:
                yield flush_buffer(label)
    yield from map(flush_buffer, list(buffers))
