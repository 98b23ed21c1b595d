"""Batch scoring for tree ensembles, in chunks sized to fit the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.models.trees.blocks import assign_bins
from wardcast.models.trees.leaves import (
    MAX_NODES,
    build_leaf_bitsets,
    nodes_by_slot,
    find_leaf_slots,
)
from wardcast.models.trees.tree import Tree

# Contributions for this many rows fit in the CPU cache while being summed over all trees.
_CONTRIBUTION_BATCH_SIZE = 2_000


class Ensemble(NamedTuple):
    """Tree ensemble whose leaf ``outputs`` sum to the positive-class probability or log-odds."""

    edges: Sequence[np.ndarray]
    trees: Sequence[Tree]
    outputs: Sequence[np.ndarray]
    gives_log_odds: bool

    def router(self) -> Callable[[pa.ListArray], Iterator[np.ndarray]]:
        """Return a function that maps a batch of feature lists to leaf indices for each tree.

        If all trees are small, they share one bitset lookup. Otherwise each is traversed in turn.
        """
        edges = self.edges
        bin_counts = [len(bin_edges) + 1 for bin_edges in self.edges]

        def traverse_trees(features: pa.ListArray) -> Iterator[np.ndarray]:
            bins = assign_bins(edges, features)
            return (tree.nodes_of(bins) for tree in self.trees)

        if any(len(tree.child) > MAX_NODES for tree in self.trees):
            return traverse_trees
        bitsets = np.stack(
            [
                build_leaf_bitsets(tree, len(bin_counts), max(bin_counts))
                for tree in self.trees
            ],
            axis=-1,
        )
        tables = [
            feature_bitsets[:n_bins]
            for feature_bitsets, n_bins in zip(bitsets, bin_counts)
        ]
        nodes = np.array([*map(nodes_by_slot, self.trees)], np.uint8)
        return lambda features: map(
            np.take, nodes, find_leaf_slots(tables, assign_bins(edges, features)).T
        )

    def probabilities(self, leaves: Iterable[np.ndarray]) -> np.ndarray:
        """Return each row's positive-class probability, given its leaf index in every tree."""
        total = sum(map(np.take, self.outputs, leaves))
        return (
            np.exp(-np.logaddexp(0, -total))
            if self.gives_log_odds
            else np.minimum(total, 1)
        )

    def staged_losses(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the total ``weight`` and the total weighted log ``loss`` after each ``tree``."""
        losses, total_weight = np.zeros((2, len(self.trees)))
        for batch in filter(len, batches):
            bins = assign_bins(self.edges, batch["values"])
            weights = batch["weight"].to_numpy()
            signs = 1 - 2.0 * batch["label"].to_numpy()
            log_odds = np.zeros(len(batch))
            total_weight += weights.sum()
            for tree_idx, (tree, outputs) in enumerate(zip(self.trees, self.outputs)):
                log_odds += outputs.take(tree.nodes_of(bins))
                error_log_odds = signs * log_odds
                loss = np.maximum(error_log_odds, 0) + np.log1p(
                    np.exp(-np.abs(error_log_odds))
                )
                losses[tree_idx] += (weights * loss).sum()
        yield pa.record_batch(
            {"tree": np.arange(len(losses)), "loss": losses, "weight": total_weight}
        )

    def paths(self) -> Iterator[np.ndarray]:
        """Yield each tree's decision path contributions, with one row per node.

        A row holds the bias (the root's output), then each feature's contribution along the path
        to that node.
        """
        for tree, outputs in zip(self.trees, self.outputs):
            parents = np.flatnonzero(tree.is_split).repeat(2)
            deltas = np.zeros((len(outputs), 1 + len(self.edges)))
            deltas[0, 0] = outputs[0]
            deltas[np.arange(1, len(outputs)), 1 + tree.feature[parents]] = (
                outputs[1:] - outputs[parents]
            )
            paths = deltas.copy()
            for _ in range(tree.depth):
                paths[1:] = paths.take(parents, axis=0) + deltas[1:]
            yield paths


def mean_probability(ensembles: Sequence[Ensemble], feature_array: Column) -> Column:
    """Return the positive-class probability for a feature array, averaged over the ensembles."""
    members = [(ensemble, ensemble.router()) for ensemble in ensembles]

    def score(batch: pa.Array) -> pa.Array:
        total = sum(
            ensemble.probabilities(find_leaves(batch))
            for ensemble, find_leaves in members
        )
        return pa.array(total / len(members))

    return F.arrow_udf(score, "double")(feature_array)


def path_contributions(ensemble: Ensemble, feature_array: Column) -> Column:
    """Return each row's bias and feature contributions, summed over the ensemble's ``paths``."""
    paths = list(ensemble.paths())
    find_leaves = ensemble.router()

    def compute_contributions(batch: pa.Array) -> pa.Array:
        contributions = np.zeros((len(batch), paths[0].shape[1]))
        leaves = list(find_leaves(batch))
        for start in range(0, len(batch), _CONTRIBUTION_BATCH_SIZE):
            chunk = contributions[start : start + _CONTRIBUTION_BATCH_SIZE]
            for tree_paths, tree_leaves in zip(paths, leaves):
                chunk += tree_paths.take(
                    tree_leaves[start : start + _CONTRIBUTION_BATCH_SIZE], axis=0
                )
        offsets = np.arange(len(batch) + 1) * contributions.shape[1]
        return pa.ListArray.from_arrays(offsets, contributions.ravel())

    return F.arrow_udf(compute_contributions, "array<double>")(feature_array)
