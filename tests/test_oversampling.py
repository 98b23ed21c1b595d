"""Tests for nearest-neighbour search against brute-force distances, and for SMOTE oversampling."""

import numpy as np
import pytest

from tests.support import rows
from wardcast.hospital import FEATURES
from wardcast.operators.neighbours import NeighbourSearch
from wardcast.operators.oversampling import smote
from wardcast.operators.scaling import scaled_names
from wardcast.plans import features
from wardcast.session import create_small_df


def table(spark, points, labels=None):
    labels = [1] * len(points) if labels is None else labels
    data = zip(range(len(points)), labels, np.asarray(points, float).tolist())
    return create_small_df(spark, data, "id bigint, label int, features array<double>")


def pairwise_distances(points):
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def test_tiled_search_is_exact_with_many_duplicate_points(spark):
    points = np.random.default_rng(1).integers(0, 6, (300, 3))
    points[::3] = 2
    search = NeighbourSearch(cell_rows=100, tile_rows=40)
    nearest = np.argsort(pairwise_distances(points), axis=1, kind="stable")[:, :5]
    assert rows(search.neighbours(table(spark, points), "id", "features")) == [
        *enumerate(nearest.tolist())
    ]


def test_probing_ten_percent_of_cells_finds_approximate_neighbours(spark):
    points = np.random.default_rng(2).normal(size=(2000, 16)).astype("f4")
    result = rows(
        NeighbourSearch(cell_rows=25).neighbours(table(spark, points), "id", "features")
    )
    distances = pairwise_distances(points)
    max_distances = 1.1 * np.sort(distances, axis=1)[:, 4]
    assert (
        np.mean(
            [
                distances[row, neighbours] <= max_distances[row]
                for row, neighbours in result
            ]
        )
        > 0.9
    )


def test_smote_balances_training_set_by_interpolating_neighbours(spark, small_data):
    train_pdf = (
        features.training_set(spark, small_data).where("split = 'train'").toPandas()
    )
    train_pdf = train_pdf.set_index("encounter_id").sort_index()
    result = features.smote_oversample(spark, small_data).toPandas()
    result = result.sort_values(["encounter_id", "sample_no"])
    original_pdf = result[result.sample_no == 0]
    synthetic_pdf = result[result.sample_no > 0]
    np.testing.assert_allclose(
        np.stack(original_pdf.features), train_pdf[scaled_names(FEATURES)], atol=1e-12
    )
    assert result.label.mean() == 0.5 and original_pdf[
        ["neighbour_id", "gap"]
    ].isna().all(axis=None)
    assert (result.sample_no == result.groupby("encounter_id").cumcount()).all()

    minority_pdf = train_pdf.loc[train_pdf.label == 1, scaled_names(FEATURES)]
    start, end = (
        minority_pdf.index.get_indexer(synthetic_pdf[name])
        for name in ("encounter_id", "neighbour_id")
    )
    points = minority_pdf.to_numpy()
    gap = synthetic_pdf.gap.to_numpy()[:, None]
    interpolated = points[start] + gap * (points[end] - points[start])
    np.testing.assert_allclose(
        np.stack(synthetic_pdf.features), interpolated, atol=1e-12
    )
    ranks = np.argsort(np.argsort(pairwise_distances(points), axis=1), axis=1)[
        start, end
    ]
    assert np.bincount(ranks) / len(synthetic_pdf) == pytest.approx([0.2] * 5, abs=0.06)
    assert (
        0 <= gap.min() and gap.max() < 1 and gap.mean() == pytest.approx(0.5, abs=0.05)
    )


def test_smote_samples_do_not_depend_on_partitioning(spark):
    imbalanced_df = table(spark, np.arange(60).reshape(30, 2), [0] * 3 + [1] * 27)
    balanced = rows(smote(imbalanced_df.coalesce(1), "id"))
    assert len(balanced) == 54 and balanced == rows(
        smote(imbalanced_df.repartition(4), "id")
    )


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [0, 0, 1], [0, 1, 0, 1]])
def test_smote_is_noop_for_balanced_classes_or_fewer_than_two_minority_rows(
    spark, labels
):
    assert smote(table(spark, [[1]] * len(labels), labels), "id").count() == len(labels)
