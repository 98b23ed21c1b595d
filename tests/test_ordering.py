"""Tests for distributed row numbering and running totals against sequential references."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, rows
from wardcast.operators import ordering
from wardcast.session import create_small_df


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that work spans multiple tasks, as with large data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sort_by_numbers_rows_in_order_with_nulls_last(uncoalesced):
    rng = random.Random(3)
    values = [rng.randrange(-50, 200) for _ in range(1000)]
    df = create_small_df(uncoalesced, zip([None, *values]), "value int").repartition(5)
    numbered_df = ordering.sort_by(df, ["value"], "position")
    assert rows(numbered_df, "position", "value") == list(
        enumerate([*sorted(values), None], start=1)
    )


def test_sort_by_spreads_duplicate_keys_across_tasks(uncoalesced):
    duplicates_df = uncoalesced.range(0, 4000, numPartitions=16).select(
        F.lit(1).alias("value")
    )
    numbered_df = ordering.sort_by(duplicates_df, ["value"], "position")
    assert rows(numbered_df, "position") == list(zip(range(1, 4001)))
    assert len(numbered_df.inputFiles()) >= 6


def test_sort_by_handles_empty_input(spark):
    assert ordering.sort_by(spark.range(0), ["id"], "position").count() == 0


def test_top_k_returns_first_k_rows_with_ranks(spark):
    assert_rows_equal(
        ordering.top_k(spark.range(100), [F.desc("id")], 2), [(99, 1), (98, 2)]
    )


def test_ranges_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(20_000).select(
        (0.5 + F.pow(F.col("id") / 20_000, 3) * 1e-3).alias("x")
    )
    bucketed_df = ordering.with_range_id(
        skewed_df, "x", ordering.range_edges(skewed_df, "x")
    )
    sizes = [
        size
        for (size,) in rows(bucketed_df.groupBy(ordering.RANGE_ID).count(), "count")
    ]
    assert len(sizes) >= 32 and max(sizes) < 2 * 20_000 / len(sizes)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("edges", [[], [3.0, 3.5, 20.0, 90.0]])
def test_running_totals_do_not_depend_on_range_edges(spark, descending, edges):
    rng = random.Random(5)
    groups = {
        name: {x: rng.randrange(9) for x in rng.sample(range(50), 30)} for name in "ab"
    }
    data = [(name, x, n) for name, counts in groups.items() for x, n in counts.items()]
    bucketed_df = ordering.with_range_id(
        create_small_df(spark, data, "name string, x int, n int"), "x", edges
    )
    expected = []
    for name, counts in groups.items():
        sorted_keys = sorted(counts, reverse=descending)
        for x, running_total in zip(
            sorted_keys, accumulate(map(counts.get, sorted_keys))
        ):
            expected.append((name, x, counts[x], running_total, sum(counts.values())))
    assert_rows_equal(
        ordering.running_totals(bucketed_df, ["name"], "x", ["n"], descending), expected
    )
