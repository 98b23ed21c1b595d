"""Tests for partition-local score explanations and leaf lookup. All test data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tests.tree_support import INPUT_COLUMNS, make_synthetic_rows
from wardcast.models.fitting import fit
from wardcast.models.learners import Boosted
from wardcast.models.trees.blocks import assign_bins
from wardcast.models.trees.scoring import Ensemble
from wardcast.models.trees.tree import Tree

WIDTHS = [11, 5, 256, 1, 28, 37, 128, 2]


def random_tree(n_leaves, bin_counts):
    """Build a random tree with ``n_leaves`` leaves at varying depths."""
    rng = np.random.default_rng(n_leaves)
    levels = []
    remaining_splits = n_leaves - 1
    frontier_size = 1
    while remaining_splits:
        n_split = min(
            remaining_splits, rng.integers(frontier_size // 2, frontier_size) + 1
        )
        levels.append(rng.permutation(frontier_size) < n_split)
        frontier_size = 2 * n_split
        remaining_splits = remaining_splits - n_split
    is_split = np.concatenate([*levels, np.zeros(frontier_size, bool)])
    feature = rng.choice(np.flatnonzero(np.greater(bin_counts, 1)), len(is_split))
    last_bin = max(bin_counts) - 1
    split_bin = np.where(
        is_split, rng.integers(np.take(bin_counts, feature) - 1), last_bin
    )
    child = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(is_split)))
    split_bin = split_bin.astype(np.min_scalar_type(last_bin))
    return Tree(feature, split_bin, child, None, None, len(levels), len(child))


@pytest.mark.parametrize("widths", [WIDTHS, [700, 3]])
@pytest.mark.parametrize("sizes", [[1], [1, 2, 9, 33, 64], [2, 65]])
def test_router_finds_correct_leaves_without_traversing_small_trees(
    sizes, widths, monkeypatch
):
    trees = [random_tree(n_leaves, widths) for n_leaves in sizes]
    edges = [np.arange(n_bins - 1.0) for n_bins in widths]
    values = pa.array(
        np.random.default_rng(0).integers(-1, widths, (7000, len(widths))).tolist()
    )
    expected_leaves = [tree.nodes_of(assign_bins(edges, values)) for tree in trees]
    if max(sizes) <= 64:
        monkeypatch.delattr(Tree, "nodes_of")
    actual_leaves = Ensemble(edges, trees, [], gives_log_odds=True).router()(values)
    np.testing.assert_array_equal(list(actual_leaves), expected_leaves)


def test_histogram_function_is_pickled_once_per_fit(spark, monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override
    pickled_names = []

    def reducer_spy(pickler, obj):
        pickled_names.append(getattr(obj, "__name__", None))
        return original_reducer(pickler, obj)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reducer_spy)
    monkeypatch.setattr(Boosted, "rows_per_task", 2000)
    fit(Boosted(trees=2, max_depth=2), make_synthetic_rows(spark), INPUT_COLUMNS, "id")
    assert pickled_names.count("_histograms") == 1
