"""Detect and count missing values, and convert them to null."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.columns import by_name


def sentinels_to_null(
    df: DataFrame, sentinels: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact matches of the sentinel values with null, in all string columns by default."""
    return df.replace(
        list(sentinels), None, subset=None if columns is None else list(columns)
    )


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as a very large value rather than a missing one."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    replacements = {
        name: F.when(~F.isnan(by_name(name)), by_name(name)) for name in float_cols
    }
    return df.withColumns(replacements) if replacements else df


def is_complete(columns: Sequence[str]) -> Column:
    """Check that all the given columns are non-null in a row."""
    return reduce(and_, (by_name(name).isNotNull() for name in columns), F.lit(True))


def incomplete_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys, null column names and null count for rows with nulls in ``columns``."""
    missing_names = [F.when(by_name(name).isNull(), name) for name in columns]
    return df.filter(~is_complete(columns)).select(
        *keys,
        F.concat_ws(",", *missing_names).alias("missing_features"),
        sum((by_name(name).isNull().cast("int") for name in columns), F.lit(0)).alias(
            "n_missing"
        ),
    )


def missing_value_counts(df: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Count nulls, sentinels and suspected sentinels in one pass, returning one row per column.

    ``n_tokens`` holds one count per sentinel. ``n_suspect`` counts strings that are blank or differ
    from a sentinel only in case or surrounding whitespace, which ``sentinels_to_null`` would miss.
    """
    sentinel_pattern = "|".join(map(re.escape, sentinels))
    suspect_pattern = (
        rf"(?i)\A\p{{IsWhite_Space}}*+(?:{sentinel_pattern})?\p{{IsWhite_Space}}*+\z"
    )
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    zero = F.lit(0).cast("long")

    def build_column_stats(name: str) -> Column:
        column = by_name(name)
        sentinel_counts = [zero] * len(sentinels)
        n_suspect = zero
        if name in string_cols:
            sentinel_counts = [F.count_if(column == sentinel) for sentinel in sentinels]
            n_suspect = F.count_if(
                ~column.isin(*sentinels) & column.rlike(suspect_pattern)
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column).alias("n_filled"),
            F.array(*sentinel_counts).alias("n_tokens"),
            n_suspect.alias("n_suspect"),
        )

    column_stats = F.array(*map(build_column_stats, df.columns))
    stats_df = df.agg(F.count("*").alias("n_rows"), column_stats.alias("columns"))
    return stats_df.select("n_rows", F.inline("columns")).select(
        "column_name",
        "n_rows",
        (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
        "n_tokens",
        "n_suspect",
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column summaries list every column for empty input."""
    null_row_df = df.sparkSession.range(0, 1, numPartitions=1).drop("id")
    return df.unionByName(null_row_df, allowMissingColumns=True)
