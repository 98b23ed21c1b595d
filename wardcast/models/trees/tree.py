"""A decision tree grown level by level, with one pass over the data per level."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Sentinel split threshold for leaf nodes; no bin index exceeds it.
NO_SPLIT = np.uint8(255)

# Up to this depth, a vectorised column comparison per node is faster than a per-row lookup.
_SHALLOW_TREE_DEPTH = 5

# A gain per unit of weight below this is floating-point noise.
_MIN_GAIN = 1e-15


class Tree(NamedTuple):
    """A decision tree stored as arrays of nodes in breadth-first order.

    Nodes from ``first_open`` onwards have not yet been evaluated for a split. A row is routed to
    ``child``, or to ``child + 1`` if its bin for ``feature`` exceeds the threshold ``cut``. A leaf
    points to itself. ``sums`` packs each node's two statistics into the real and imaginary parts
    of a complex number, so that one operation accumulates both.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    gain: np.ndarray
    sums: np.ndarray
    depth: int
    first_open: int

    @property
    def open_nodes(self) -> np.ndarray:
        """Indices of the nodes at the deepest level."""
        return np.arange(self.first_open, len(self.child))

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the nodes that have children."""
        return self.child != np.arange(len(self.child))

    def nodes_of(
        self, bins: np.ndarray, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index for each row of a block, or only for ``row_indices`` if given."""
        nodes = np.zeros(bins.shape[1], np.uint8)
        level_end = 1
        for _ in range(_SHALLOW_TREE_DEPTH - 1):
            level_end = 1 + 2 * np.count_nonzero(self.is_split[:level_end])
        for node in np.flatnonzero(self.is_split[:level_end]).tolist():
            child_offsets = (bins[self.feature[node]] > self.cut[node]).view(np.uint8)
            child_offsets += int(self.child[node]) - node
            child_offsets *= (nodes == node).view(np.uint8)
            nodes += child_offsets
        nodes = (nodes if row_indices is None else nodes.take(row_indices)).astype(
            np.intp
        )
        feature_offsets = self.feature * bins.shape[1]
        for _ in range(_SHALLOW_TREE_DEPTH, self.depth):
            flat_indices = feature_offsets.take(nodes)
            flat_indices += (
                np.arange(len(nodes)) if row_indices is None else row_indices
            )
            goes_right = bins.take(flat_indices) > self.cut.take(nodes)
            nodes = self.child.take(nodes)
            nodes += goes_right
        return nodes

    def grown(
        self, features: np.ndarray, histograms: np.ndarray, gain_fn: Callable
    ) -> Tree:
        """Return a new tree with each open node's best split applied, if its gain is positive.

        ``features`` holds each open node's candidate features and ``histograms`` their per-bin
        sums. ``gain_fn`` scores a split from its left and right sums.
        """
        left = histograms.cumsum(axis=2)
        right = left[:, :, -1:] - left
        gains = gain_fn(left, right).reshape(len(features), -1)
        to_split = np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
        candidate, threshold = np.divmod(
            gains[to_split].argmax(axis=1), histograms.shape[2]
        )
        child_sums = np.column_stack(
            [
                left[to_split, candidate, threshold],
                right[to_split, candidate, threshold],
            ]
        ).ravel()
        n_nodes = len(self.child)
        parents = self.first_open + to_split
        tree = Tree(
            *map(np.concatenate, zip(self, _make_leaf_nodes(n_nodes, child_sums))),
            self.depth + 1,
            n_nodes,
        )
        tree.sums[self.open_nodes] = left[:, 0, -1]
        tree.feature[parents], tree.cut[parents] = (
            features[to_split, candidate],
            threshold,
        )
        tree.child[parents] = n_nodes + 2 * np.arange(len(to_split))
        tree.gain[parents] = gains[to_split].max(axis=1)
        return tree

    def cut_back(self, depth: int) -> Tree:
        """Return the tree truncated to the given depth."""
        if depth >= self.depth:
            return self
        level_start, level_end = 0, 1
        for _ in range(depth):
            level_start, level_end = level_end, 1 + 2 * int(
                self.is_split[:level_end].sum()
            )
        fields = zip(
            self, _make_leaf_nodes(level_start, self.sums[level_start:level_end])
        )
        return Tree(
            *(
                np.concatenate([field[:level_start], leaves])
                for field, leaves in fields
            ),
            depth,
            level_start,
        )


def init_tree() -> Tree:
    """Create an untrained tree with only a root node."""
    return Tree(*_make_leaf_nodes(0, np.zeros(1, complex)), depth=0, first_open=0)


def sample_candidate_features(
    rng: np.random.Generator, tree: Tree, n_features: int, n_candidates: int
) -> np.ndarray:
    """Sample candidate split features for each open node, sorted by feature index."""
    shuffled = rng.random((len(tree.open_nodes), n_features)).argsort(axis=1)
    return np.sort(shuffled[:, :n_candidates], axis=1)


def variance_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute variance reduction from each side's weight (real) and weighted target sum (imag)."""
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left.imag / left.real - right.imag / right.real
        return left.real * right.real * (mean_diff / (left.real + right.real)) ** 2


def _make_leaf_nodes(start_index: int, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    n = len(sums)
    return (
        np.zeros(n, np.intp),
        np.full(n, NO_SPLIT),
        start_index + np.arange(n),
        np.zeros(n),
        sums,
    )
