"""Shared helpers for selecting corpus columns and filtering documents by id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators.joins import broadcast_if_small
from wardcast.scratch import materialize

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select non-null ``doc_id``, ``text`` (null becomes empty) and any extra columns."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return drop_null_ids(docs).select(
        doc_id, text_or_empty().alias("text"), *extra_cols
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already configures a limit.

    A task holds several copies of a batch outside the JVM heap, where Spark cannot spill them.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with a limited batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def in_fold(fold: int, folds: int) -> Column:
    """Check whether a document is in ``fold``, using the CRC32 of its id modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``. If there are no duplicates, only the ids are shuffled."""
    valid_docs = drop_null_ids(docs)
    duplicate_ids = valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    return (
        valid_docs.dropDuplicates(["doc_id"]) if duplicate_ids.count() else valid_docs
    )


def semi_join_by_id(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``included_ids``, unchanged."""
    return _filter_by_id(docs, included_ids, "left_semi")


def anti_join_by_id(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_ids``, unchanged."""
    return _filter_by_id(docs, excluded_ids, "left_anti")


def _filter_by_id(docs: DataFrame, filter_ids: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(
        materialize(filter_ids.select(F.col("doc_id").alias("listed_id")))
    )
    return drop_null_ids(docs).join(ids, F.col("doc_id") == ids["listed_id"], how)
