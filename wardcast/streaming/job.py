"""Base class and helpers for streaming jobs: file sources, checkpointing and query startup.

No job uses a watermark, because an encounter can arrive years late and must still be counted.
Results therefore do not depend on arrival order, batch boundaries or restarts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.versions import VersionedFolder

# Per-patient or per-encounter state outgrows the JVM heap. Store it in RocksDB and use changelog
# checkpointing to persist only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of snapshots to retain for each published result.
_MAX_RETAINED_SNAPSHOTS = 10

# Bit widths of an epoch timestamp in milliseconds (valid until 2109) and of its zero-bit count.
_TIME_BITS, _COUNT_BITS = 42, 6


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs in one folder on shared storage.

    Restarting a job with the same folder resumes from its checkpoint. All writes are idempotent,
    so a batch replayed after a restart is counted only once.
    """

    schema: ClassVar[StructType]
    default_settings: ClassVar[Mapping[str, str]] = {}
    default_partitions: ClassVar[int | None] = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def arrivals(self, location: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the Parquet files at ``location`` as a stream, using the job's schema."""
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(location)

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, by default, with ``availableNow``.

        ``partitions`` overrides the session's shuffle partition count. Spark fixes the number of
        state partitions on the first run, and each partition adds overhead to every batch.
        """
        spark = stream_df.sparkSession
        settings = {
            name: value
            for name, value in self.default_settings.items()
            if spark.conf.get(name, None) is None
        }
        if shuffle_partitions := partitions or self.default_partitions:
            settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _temporary_settings(spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, partitions=partitions).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


def stream_first_per_key(
    stream_df: DataFrame, key_col: str, order_col: str
) -> DataFrame:
    """Emit each key's first row by ``order_col`` whenever it changes. Requires update mode.

    Unlike streaming ``dropDuplicates``, this partially aggregates rows before the shuffle. Rows are
    tagged with the batch timestamp, which Spark records and reuses on replay. A stored row sorts
    before its later duplicates, so an unchanged key keeps its old timestamp and is filtered out.
    """
    candidates_df = stream_df.select(
        key_col,
        F.struct(
            order_col,
            F.current_timestamp().alias("arrived"),
            F.struct("*").alias("row"),
        ),
    ).toDF("key", "candidate")
    first_rows_df = candidates_df.groupBy("key").agg(F.min("candidate").alias("first"))
    return first_rows_df.filter(F.col("first.arrived") == F.current_timestamp()).select(
        "first.row.*"
    )


def stream_first_per_key_changes(
    stream_df: DataFrame, key_col: str, order_col: str
) -> DataFrame:
    """Emit each key's new ``first`` row and its ``previous`` one, if any. Requires update mode.

    Streaming aggregations do not expose the value they replace, so it is tracked in the state. Each
    batch gets a Berger code: its timestamp followed by the timestamp's zero-bit count. Every other
    batch then has a 0 in at least one bit position where the current batch has a 1. For each
    position, the state stores the first row across batches with a 0 there. The current batch thus
    leaves the positions where it has a 1 unchanged, and together they cover all earlier batches.
    State size per key is constant.
    """
    batch_time_ms = F.unix_millis(F.current_timestamp())
    berger_code = (
        F.shiftleft(batch_time_ms, _COUNT_BITS)
        + _TIME_BITS
        - F.bit_count(batch_time_ms)
    )
    state_cols = [f"at_{bit}" for bit in range(_TIME_BITS + _COUNT_BITS)]
    bit_flags = [F.getbit("code", F.lit(bit)) == 1 for bit in range(len(state_cols))]
    row = F.struct(order_col, *stream_df.drop(key_col, order_col).columns)
    encoded_df = stream_df.select(key_col, row.alias("row"), berger_code.alias("code"))
    state_df = encoded_df.groupBy(key_col).agg(
        *(
            F.min(F.when(~is_set, F.col("row"))).alias(name)
            for name, is_set in zip(state_cols, bit_flags)
        )
    )
    previous_row = F.least(
        *(F.when(is_set, F.col(name)) for name, is_set in zip(state_cols, bit_flags))
    )
    changes_df = state_df.withColumn("code", berger_code).select(
        key_col, F.least(*state_cols).alias("first"), previous_row.alias("previous")
    )
    return changes_df.filter(~F.col("first").eqNullSafe(F.col("previous")))


def upsert_into(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts each batch's updated aggregate rows into ``table``."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df)
    )


def publish_snapshot(folder: VersionedFolder, name: str, df: DataFrame) -> None:
    """Publish a snapshot of a small result and delete this run's expired snapshots."""
    with folder.new_version() as version:
        version.write(name, df)
    folder.retire(
        keep=range(version.number, version.number - _MAX_RETAINED_SNAPSHOTS, -1)
    )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
