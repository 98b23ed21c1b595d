"""Single-pass aggregation by the values of multiple columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.columns import by_name


def aggregate_by_column_value(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the aggregates for each ``column_name`` and each non-null ``value`` of that column.

    Values are cast to ``data_type``. Rows are grouped by column position, which is faster to hash
    than the name, and partially aggregated before the shuffle, so a hot value causes no skew.
    """
    values = F.array(*(by_name(name).cast(data_type) for name in columns))
    exploded_df = df.select("*", F.posexplode(values).alias("_position", "_value"))
    grouped = exploded_df.filter(F.col("_value").isNotNull()).groupBy(
        "_position", *by, "_value"
    )
    aggregated_df = grouped.agg(*aggregates).withColumn(
        "_position", F.get(F.lit([*columns]), "_position")
    )
    return aggregated_df.withColumnsRenamed(
        {"_position": "column_name", "_value": "value"}
    )
