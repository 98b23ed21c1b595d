"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from wardcast.operators.columns import by_name
from wardcast.operators.joins import null_safe_join


def get_first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, with all its columns.

    Null keys form one group. Sort columns passed by name are ordered ascending, nulls last.

    Skewed keys are safe: Spark plans a partial ``WindowGroupLimit`` before the shuffle, so each
    input partition emits at most one row per key.
    """
    sort_exprs = [
        F.asc_nulls_last(col) if isinstance(col, str) else col for col in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def get_first_per_key_with_counts(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate with ``get_first_per_key`` and add per-key counts.

    ``n_rows`` is the row count and ``n_distinct`` the number of distinct ``order_by`` values.
    The counts read only two columns, so full rows are shuffled just once.
    """
    # A null-safe join would reshuffle both sides, so make the key non-null instead. Replace it in
    # place, since a copy or hash of the key would be shuffled with every row and compress poorly.
    non_null_key, restored_key = _null_safe_key(
        F.col(key), df.select(key).schema[0].dataType
    )
    keyed_df = df.withColumns({"_has_key": F.col(key).isNotNull(), key: non_null_key})
    group_cols = [key, "_has_key"]
    counts_df = keyed_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), F.count_distinct(order_by).alias("n_distinct")
    )
    deduped_df = get_first_per_key(keyed_df, group_cols, [order_by]).join(
        counts_df.hint("merge"), group_cols
    )
    restored_df = deduped_df.withColumn(key, F.when(F.col("_has_key"), restored_key))
    return restored_df.select(*map(by_name, df.columns), "n_rows", "n_distinct")


def filter_new_or_earlier_rows(
    existing_df: DataFrame, incoming_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return incoming rows that have a new key or sort no later than their key's existing row.

    Both inputs must have one row per key. The existing row is added as the struct ``previous``,
    which is null for new keys. Existing rows are first semi-joined to the incoming keys, so that
    a small batch does not shuffle a large table.
    """
    matched_df = null_safe_join(
        existing_df, incoming_df.select(key), [key], "left_semi"
    )
    previous_df = matched_df.select(
        key, F.struct(*existing_df.columns).alias("previous")
    )
    joined_df = null_safe_join(incoming_df, previous_df, [key], "left")
    return joined_df.filter(
        F.col("previous").isNull() | (F.col(order_by) <= F.col("previous")[order_by])
    )


def _null_safe_key(key: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return expressions to encode the key as non-null and to decode the replaced key column."""
    if isinstance(data_type, NumericType | StringType):
        return F.coalesce(key, F.lit(0).cast(data_type)), key
    # A struct can wrap any type, but is slower to sort.
    return F.struct(key.alias("value")), key["value"]
