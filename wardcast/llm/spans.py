"""Document spans, represented as rows of ``doc_id``, ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.operators.ordering import cumulative_sum


def max_preceding_end(*tie_breakers: str | Column) -> Column:
    """Return the maximum ``end`` of the document's preceding spans, or -1 if there are none.

    Spans are ordered by ``start``, with longer spans first on ties.
    """
    window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), *tie_breakers)
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(max_end, F.lit(-1))


def merge_overlaps(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each group of overlapping spans into one row, computing ``aggregates`` per group."""
    flagged = spans.withColumn(
        "opens", (F.col("start") >= max_preceding_end()).cast("int")
    )
    window = Window.partitionBy("doc_id").orderBy("start", F.desc("opens"))
    groups = flagged.withColumn("chain", cumulative_sum("opens", window)).groupBy(
        "doc_id", "chain"
    )
    merged = groups.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *aggregates
    )
    return merged.drop("chain")
