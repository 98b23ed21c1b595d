"""Helpers for creating a SparkSession, sizing parallelism and running actions concurrently."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

# Limits concurrent actions per step and concurrent model fits overall. Each running fit caches
# its own training data, so lower this if cluster memory can only hold a few copies.
CONCURRENCY_SETTING = "spark.wardcast.concurrentActions"

_DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_get_semaphore = functools.cache(threading.Semaphore)
_SEMAPHORE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. All jobs also work with a caller-provided session."""
    builder = SparkSession.builder.appName("wardcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as coefficients or fitted statistics.

    Converting through Arrow embeds the rows in the query plan, so reading them needs no Python
    workers and Spark knows their size.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of shuffle partitions and default parallelism."""
    shuffle_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce input partitions to reduce the number of partial sketches to merge."""
    return df.coalesce(get_parallelism(df.sparkSession))


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently, submitting them in the given order.

    Model fits and report tables are chains of short jobs that leave executors idle when run
    sequentially. The first failure is raised and pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(_get_max_concurrency(spark))
    try:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        for completed in as_completed(futures.values()):
            completed.result()
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def get_fit_semaphore(spark: SparkSession) -> threading.Semaphore:
    """Return the semaphore that limits concurrent model fits across all steps, even nested ones."""
    with _SEMAPHORE_LOCK:
        return _get_semaphore(_get_max_concurrency(spark))


def _get_max_concurrency(spark: SparkSession) -> int:
    return int(spark.conf.get(CONCURRENCY_SETTING, "8"))
