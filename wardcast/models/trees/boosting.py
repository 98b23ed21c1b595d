"""Gradient boosting with log loss. As in MLlib, each tree is fitted to the residuals."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from wardcast.models.trees.blocks import (
    CACHE_LEVEL,
    BinnedRows,
    Block,
    make_rng,
    make_tree_salt,
    uniform_bits,
)
from wardcast.models.trees.bundles import Bundles
from wardcast.models.trees.saved import load_ensemble
from wardcast.models.trees.scoring import Ensemble
from wardcast.models.trees.tree import (
    Tree,
    sample_candidate_features,
    init_tree,
    variance_gain,
)
from wardcast.scratch import get_file_system

# Sums of multiples of this unit are exact, and so order-independent, up to 500 million.
_FIXED_POINT_UNIT = 2.0**-24

# Collect histograms directly to the driver for up to this many tasks; use treeReduce above that.
_DIRECT_TASKS = 64

# Re-evaluating a few trees is cheaper than caching the margins after every tree.
_TREES_PER_CACHE = 3

# GC freeze threshold: a task adds fewer objects than this, while loaded modules hold far more.
_TASK_OBJECTS = 10_000

# Upper bound on the combined size of one block's temporary arrays.
_WORKING_BYTES = 2**24

# Splitting needs neither node variance nor row counts, so placeholders are stored for both.
_NAN_SQL = "double('NaN')"
_NODE_STATISTICS = (
    "second / first",
    _NAN_SQL,
    f"array(first, second, {_NAN_SQL})",
    "-1L",
)


class BinnedGBTClassifier(GBTClassifier):
    """``GBTClassifier`` for ``BinnedRows``, supporting the parameters exposed by ``Boosted``."""

    def _fit(self, dataset: BinnedRows) -> GBTClassificationModel:
        spark = dataset.table.sparkSession
        params = _BoostingParams(
            [1.0] + [self.getStepSize()] * (self.getMaxIter() - 1),
            self.getMaxDepth(),
            self.getSubsamplingRate(),
            math.ceil(float(self.getFeatureSubsetStrategy()) * len(dataset.edges)),
            self.getSeed(),
            Bundles.of(dataset.widths.tolist()),
            np.rint(dataset.class_weights / _FIXED_POINT_UNIT) * _FIXED_POINT_UNIT,
        )
        with dataset.cached(partial(_encode_block, params.bundles)) as blocks:
            if dataset.partitions == 1:
                trees = blocks.mapPartitions(params.grow_in_task).collect()
            else:
                with closing(
                    _MarginCache(spark, blocks, self.getCheckpointInterval())
                ) as margins:
                    trees = list(
                        params.grow(margins.draw, margins.total, margins.update)
                    )
            model_type = GBTClassificationModel
            steps = params.steps
            model = load_ensemble(
                model_type, self, dataset, trees, steps, _NODE_STATISTICS
            )
        # A margin is half the log-odds.
        outputs = [2 * _margin_deltas(tree, step) for tree, step in zip(trees, steps)]
        model.ensemble = Ensemble(dataset.edges, trees, outputs, gives_log_odds=True)
        return model


class _BoostingParams(NamedTuple):
    """Parameters and training loop for one boosting fit.

    A block holds bundle codes, a label and key hashes, plus margins after the first round. Each
    round's sample keeps only what the histograms need: codes, weight and weighted residuals.
    """

    steps: list[float]
    max_depth: int
    row_share: float
    n_candidates: int
    seed: int
    bundles: Bundles
    class_weights: np.ndarray

    def grow(
        self, resample: Callable, aggregate: Callable, update: Callable
    ) -> Iterator[Tree]:
        """Train and yield one tree per boosting round.

        ``resample`` maps each partition's blocks to the round's samples. ``aggregate`` calls a
        function with the given arguments on each partition's samples and sums the results.
        ``update`` transforms the blocks for the next round.
        """
        n_bins = np.array(self.bundles.widths)
        bin_mask = np.arange(n_bins.max()) < n_bins[:, None]
        histogram_fn = partial(_histograms, self.bundles)

        def compute_histograms(tree: Tree, nodes: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(nodes), *bin_mask.shape), complex)
            sums[:, bin_mask] = (
                aggregate(histogram_fn, tuple(tree), nodes) * _FIXED_POINT_UNIT
            )
            return sums

        for tree_idx, step in enumerate(self.steps):
            tree, rng = init_tree(), make_rng(self.seed, tree_idx, 0)
            salt = make_tree_salt(self.seed, tree_idx)
            resample(
                partial(
                    map,
                    partial(_sample_block, self.class_weights, self.row_share, salt),
                )
            )
            histograms = compute_histograms(tree, tree.open_nodes)
            while True:
                features = sample_candidate_features(
                    rng, tree, len(n_bins), self.n_candidates
                )
                parents = tree.open_nodes
                candidate_hists = histograms[np.arange(len(parents))[:, None], features]
                tree = tree.grown(features, candidate_hists, self.gain)
                if tree.depth >= self.max_depth or not len(tree.open_nodes):
                    break
                # Histogram subtraction: compute the lower-weight sibling and derive the other.
                sibling_weights = tree.sums[tree.first_open :].real.reshape(-1, 2)
                smaller_idx = 2 * np.arange(
                    len(sibling_weights)
                ) + sibling_weights.argmin(axis=1)
                smaller_hists = compute_histograms(tree, tree.first_open + smaller_idx)
                histograms = (
                    histograms[tree.is_split[parents]] - smaller_hists
                ).repeat(2, axis=0)
                histograms[smaller_idx] = smaller_hists
            yield tree
            update(partial(_update_margins, self.bundles, tree, step))

    def grow_in_task(self, partition: Iterable[tuple]) -> Iterator[Tree]:
        """Run ``grow`` in one task for single-partition data, which needs no histogram merging."""
        blocks, samples = list(partition), []

        def resample(sample_fn: Callable) -> None:
            samples[:] = sample_fn(blocks)

        def update(transform: Callable) -> None:
            blocks[:] = transform(blocks)

        return self.grow(
            resample, lambda count, *arguments: count(*arguments, samples), update
        )

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each split's variance gain, or 0 if a child is empty or ``max_depth`` is 0."""
        has_rows = np.minimum(left.real, right.real) > self.class_weights.min() / 2
        return np.where(has_rows & (self.max_depth > 0), variance_gain(left, right), 0)


class _MarginCache:
    """Cache of the blocks with their running margins, and of the current round's samples.

    Only the latest checkpoint is retained.
    """

    def __init__(self, spark: SparkSession, blocks: RDD, checkpoint_interval: int):
        self._spark = spark
        self._interval = checkpoint_interval
        self._blocks = [blocks]
        self._samples = []
        self._checkpoints = []
        self._changes, self._n_updates = (), 0
        self._pickled = cache(cloudpickle.dumps)

    def update(self, transform: Callable) -> None:
        """Queue a block transformation for the next pass, caching only every few updates."""
        self._changes += (transform,)
        self._n_updates += 1
        should_checkpoint = self._n_updates % self._interval == 0
        if should_checkpoint or len(self._changes) == _TREES_PER_CACHE:
            self._blocks.append(self._cached(*self._changes))
            self._changes = ()
            if should_checkpoint:
                self._blocks[-1].checkpoint()

    def draw(self, sample_fn: Callable) -> None:
        """Replace the cached samples. The new ones are computed lazily on the next pass."""
        self._release_samples()
        self._samples.append(self._cached(*self._changes, sample_fn))

    def total(self, count: Callable, *arguments) -> np.ndarray:
        """Sum the results of ``count`` over all sample partitions, pickling the function once."""
        (samples,) = self._samples
        partial_sums = samples.mapPartitions(
            partial(_count_with_frozen_gc, self._pickled(count), arguments)
        )
        if samples.getNumPartitions() > _DIRECT_TASKS:
            result = partial_sums.treeReduce(np.add)
        else:
            result = sum(partial_sums.collect())
        if len(self._blocks) > 1:
            if self._blocks[-1].isCheckpointed():
                self._checkpoints.append(self._blocks[-1].getCheckpointFile())
            self._release(keep=1)
        return result

    def close(self) -> None:
        """Unpersist all cached RDDs and delete the checkpoints created by the fit."""
        self._release_samples()
        self._release(keep=0)

    def _cached(self, *transforms: Callable) -> RDD:
        blocks = self._blocks[-1]
        for transform in transforms:
            blocks = blocks.mapPartitions(transform)
        return blocks.persist(CACHE_LEVEL)

    def _release_samples(self) -> None:
        while self._samples:
            self._samples.pop().unpersist()

    def _release(self, keep: int) -> None:
        while len(self._blocks) > keep:
            self._blocks.pop(0).unpersist()
        while len(self._checkpoints) > keep:
            fs, path = get_file_system(self._spark, self._checkpoints.pop(0))
            fs.delete(path, True)


def _count_with_frozen_gc(
    count: bytes, arguments: tuple, partition: Iterable[tuple]
) -> list[np.ndarray]:
    """Run the pickled ``count`` function on a partition, excluding loaded modules from GC.

    Workers run garbage collection after every task, and scanning their modules takes longer than
    the aggregation itself. Allocating and freeing one large array also makes glibc reuse the
    memory of smaller arrays instead of returning it to the OS after each block.
    """
    if len(gc.get_objects()) > _TASK_OBJECTS:
        gc.freeze()
        np.empty(_WORKING_BYTES, np.uint8)
    return [cloudpickle.loads(count)(*arguments, partition)]


def _encode_block(bundles: Bundles, block: Block) -> tuple:
    bins, label, key_hashes = block
    return bundles.codes_of(bins), label, key_hashes


def _sample_block(
    class_weights: np.ndarray, share: float, salt: np.ndarray, block: tuple
) -> tuple:
    """Subsample a block and return the sampled rows' codes, weight and weighted residuals.

    The weight and residuals are in units of ``_FIXED_POINT_UNIT``.
    """
    codes, label, key_hashes, *margins = block
    indices = np.flatnonzero(
        uniform_bits(key_hashes, salt) <= math.ceil(share * 2**32) - 1
    )
    weight = class_weights[label] / _FIXED_POINT_UNIT
    sign = 2.0 * label - 1
    residuals = np.full(len(indices), sign * weight)
    if margins:
        with np.errstate(over="ignore"):
            residuals *= 4 / (1 + np.exp(2 * sign * margins[0].take(indices)))
    exact_dtype = np.int32 if 4 * weight < 2**31 else float
    return codes.take(indices, axis=1), weight, np.rint(residuals).astype(exact_dtype)


def _histograms(
    bundles: Bundles, tree_fields: tuple, nodes: np.ndarray, samples: Iterable[tuple]
) -> np.ndarray:
    """Sum the sampled rows' weights and weighted residuals by node and feature bin."""
    tree = Tree(*tree_fields)
    sums = [np.zeros((len(nodes), 2**bits), complex) for bits in bundles.code_bits]
    node_positions = np.full(len(tree.child), len(nodes))
    node_positions[nodes] = np.arange(len(nodes))
    lookup_positions = bundles.marker(tree, node_positions)
    for codes, weight, residuals in samples:
        positions = np.zeros(1, np.intp)
        if tree.depth:
            positions = lookup_positions(codes)
            row_indices = np.flatnonzero(positions < len(nodes))
            codes = codes.take(row_indices, axis=1)
            residuals = residuals.take(row_indices)
            positions = positions.take(row_indices).astype(np.intp)
        values = np.empty(len(residuals), complex)
        values.real, values.imag = weight, residuals
        offsets = {bits: positions << bits for bits in set(bundles.code_bits)}
        for code_sums, code, bits in zip(sums, codes, bundles.code_bits):
            np.add.at(code_sums.ravel(), offsets[bits] + code, values)
    return bundles.by_feature(sums)


def _update_margins(
    bundles: Bundles, tree: Tree, step: float, blocks: Iterable[tuple]
) -> Iterator[tuple]:
    find_leaves = bundles.marker(tree, np.arange(len(tree.child)))
    deltas = _margin_deltas(tree, step)
    for codes, label, key_hashes, *margins in blocks:
        yield codes, label, key_hashes, sum(margins, deltas.take(find_leaves(codes)))


def _margin_deltas(tree: Tree, step: float) -> np.ndarray:
    return step * tree.sums.imag / tree.sums.real
