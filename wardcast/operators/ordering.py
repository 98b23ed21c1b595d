"""Exact row numbers and running totals, without shuffling a table or group to one partition.

A window over a whole table, model or class runs in a single task. These operators range-partition
the data, process the ranges in parallel, and exchange only one total per range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardcast.scratch import materialize
from wardcast.session import get_parallelism, coalesce_partitions

RANGE_ID = "_range"

# Ranges are hash-partitioned across tasks; using several per task balances the load.
_RANGES_PER_TASK = 4


def sort_by(
    df: DataFrame, order_by: Sequence[str | Column], position_col: str
) -> DataFrame:
    """Sort the rows and add a global row number starting at 1.

    Sort columns passed by name are ordered ascending, nulls last. Ties are broken by input
    partition, so even a heavily skewed sort key is split across tasks. The sorted rows are
    materialized before counting, because a sort's partition boundaries are sampled and would
    differ on recomputation.
    """
    sort_exprs = [
        F.asc_nulls_last(col) if isinstance(col, str) else col for col in order_by
    ]
    sorted_df = materialize(
        df.withColumn("_part", F.spark_partition_id())
        .orderBy(*sort_exprs, "_part")
        .withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 1)
    next_position = 1
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = next_position - first_id
        next_position += n_rows
    numbered_df = sorted_df.withColumn(
        position_col, F.col("_id") + F.lit(offsets)[F.col("_part")]
    )
    return numbered_df.drop("_part", "_id")


def top_k(df: DataFrame, order_by: Sequence[str | Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order, with a ``rank`` starting at 1."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def range_edges(df: DataFrame, column: str) -> list[float]:
    """Compute boundaries that split a numeric column into ranges with roughly equal row counts.

    The boundaries are approximate quantiles, so they adapt to the data's distribution. They only
    affect how work is divided between tasks: any boundaries give the same results.
    """
    n_ranges = _RANGES_PER_TASK * get_parallelism(df.sparkSession)
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    quantiles = coalesce_partitions(df).approxQuantile(
        column, probabilities, relativeError=0.25 / n_ranges
    )
    return sorted({value for value in quantiles if math.isfinite(value)})


def with_range_id(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Bucket ``column`` into a ``RANGE_ID`` that is non-decreasing in the column's value."""
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=RANGE_ID
    ).transform(df)
    # A nullable join key would make Spark repeat the bucket lookup in a pushed-down null filter.
    return bucketed_df.withColumn(
        RANGE_ID, F.coalesce(F.col(RANGE_ID).cast("int"), F.lit(0))
    )


def cumulative_sum(value: str | Column, window: WindowSpec) -> Column:
    """Sum over the window up to and including the current row."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def exclusive_cumulative_sum(value: str | Column, window: WindowSpec) -> Column:
    """Sum over the window's preceding rows, returning 0 for the first row."""
    preceding_sum = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(preceding_sum, F.lit(0))


def window_total(value: str | Column, window: WindowSpec) -> Column:
    """Sum over the entire window partition."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window)


def running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add each measure's per-group ``running_`` sum, ordered by ``order_by``, and its ``total_``.

    ``bucketed_df`` must come from ``with_range_id`` and have one row per group and value. Rows
    with a null in ``group_cols`` are dropped.
    """
    direction = F.desc if descending else F.asc
    range_window = Window.partitionBy(RANGE_ID, *group_cols).orderBy(
        direction(order_by)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(direction(RANGE_ID))
    range_totals_df = bucketed_df.groupBy(RANGE_ID, *group_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = range_totals_df.select(
        *group_cols,
        RANGE_ID,
        *(
            exclusive_cumulative_sum(name, group_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(window_total(name, group_window).alias(f"total_{name}") for name in measures),
    )
    local_sums_df = bucketed_df.withColumns(
        {f"running_{name}": cumulative_sum(name, range_window) for name in measures}
    )
    global_sums = {
        f"running_{name}": F.col(f"running_{name}") + F.col(f"_before_{name}")
        for name in measures
    }
    return (
        local_sums_df.join(offsets_df, [RANGE_ID, *group_cols])
        .withColumns(global_sums)
        .drop(RANGE_ID, *(f"_before_{name}" for name in measures))
    )
