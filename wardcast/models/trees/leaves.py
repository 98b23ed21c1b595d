"""Find each row's leaf with one bitset lookup per column, regardless of the number of splits.

A bitset has one bit per leaf. Each column value clears the leaves whose split conditions it fails,
so intersecting the bitsets of all of a row's values identifies exactly one leaf.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wardcast.models.trees.tree import Tree

# A tree with up to this many nodes has at most 64 leaves.
MAX_NODES = 127

# Multiplying this de Bruijn sequence by a power of two gives a unique value in the top six bits.
_DE_BRUIJN = np.uint64(0x03F79D71B4CB0A89)

# Number of bitsets that fit in the CPU cache while all columns are looked up.
_BITSETS_PER_BATCH = 2**14


def build_leaf_bitsets(tree: Tree, n_features: int, n_bins: int) -> np.ndarray:
    """Build the bitset of reachable leaves for each feature and bin."""
    subtree_masks = np.zeros(len(tree.child), np.uint64)
    subtree_masks[~tree.is_split] = _single_leaf_masks(tree)
    bitsets = np.full((n_features, n_bins), subtree_masks.sum())
    for node in np.flatnonzero(tree.is_split)[::-1].tolist():
        left = subtree_masks[tree.child[node]]
        right = subtree_masks[tree.child[node] + 1]
        feature_bitsets = bitsets[tree.feature[node]]
        first_right_bin = int(tree.cut[node]) + 1
        feature_bitsets[:first_right_bin] &= ~right
        feature_bitsets[first_right_bin:] &= ~left
        subtree_masks[node] = left | right
    return bitsets


def find_leaf_slots(tables: Sequence[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf slot, using one value-to-bitset lookup table per column.

    If the tables have a second axis for trees, the result is indexed by row and tree.
    """
    slots = np.empty((columns.shape[1], *tables[0].shape[1:]), np.uint8)
    batch_size = max(_BITSETS_PER_BATCH // tables[0][0].size, 1)
    for start in range(0, len(slots), batch_size):
        batch = zip(tables, columns[:, start : start + batch_size])
        column_bitsets = (
            table.take(values, axis=0, mode="clip") for table, values in batch
        )
        reachable = next(column_bitsets)
        for bitsets in column_bitsets:
            reachable &= bitsets
        slots[start : start + batch_size] = _masks_to_slots(reachable)
    return slots


def nodes_by_slot(tree: Tree) -> np.ndarray:
    """Map each of the 64 slots to the node index of its leaf."""
    nodes = np.zeros(64, np.intp)
    nodes[_masks_to_slots(_single_leaf_masks(tree))] = np.flatnonzero(~tree.is_split)
    return nodes


def _single_leaf_masks(tree: Tree) -> np.ndarray:
    return np.uint64(1) << np.arange(np.count_nonzero(~tree.is_split), dtype=np.uint64)


def _masks_to_slots(leaf_masks: np.ndarray) -> np.ndarray:
    return leaf_masks * _DE_BRUIJN >> np.uint64(58)
