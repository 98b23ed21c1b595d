"""Streaming jobs that monitor deployed models using their scores and observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardcast.functions.metrics import POSITIVE_CLASS_METRICS
from wardcast.hospital import RISK_SCORE_SCHEMA
from wardcast.operators.classification import (
    CONFUSION_CELLS,
    classification_metrics,
    is_valid_scored_row,
)
from wardcast.operators.thresholds import best_threshold, threshold_sweep
from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.versions import VersionedFolder, get_published_version
from wardcast.streaming.job import StreamJob, publish_snapshot, upsert_into

# Scores are aggregated before the shuffle, so the state is a few rows regardless of cluster size.
_NUM_PARTITIONS = 4


class MonthlyMetrics(StreamJob):
    """Maintains confusion counts, accuracy and F1 per model and month.

    Late-arriving rows count toward the month in which they were scored.
    """

    schema = RISK_SCORE_SCHEMA
    default_partitions = _NUM_PARTITIONS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._metrics = KeyedTable(spark, f"{folder}/metrics", ["model", "month_start"])

    def result(self) -> DataFrame:
        """Return the metrics, with one row per model and month."""
        return self._metrics.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Cast to date before truncating to avoid depending on the session time zone.
        month = F.trunc(F.col("scored_at").cast("date"), "month").alias("month_start")
        valid_df = stream_df.filter(
            is_valid_scored_row() & F.col("scored_at").isNotNull()
        )
        metrics_df = classification_metrics(valid_df, ["model", month])
        return upsert_into(self._metrics, metrics_df.drop("n", "precision", "recall"))


class StreamingThresholds(StreamJob):
    """Publishes each model's F1-optimal threshold over all scores so far after every batch.

    The state holds one row of counts per model, regardless of the number of scores processed.
    """

    schema = RISK_SCORE_SCHEMA
    default_partitions = _NUM_PARTITIONS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._published = VersionedFolder(spark, f"{folder}/thresholds")

    def result(self) -> DataFrame:
        """Return the latest thresholds, with one row per model."""
        return get_published_version(self.spark, f"{self.folder}/thresholds").read(
            "best"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sweep_df = threshold_sweep(stream_df.filter(is_valid_scored_row()), ["model"])
        return sweep_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, sweep_df: DataFrame, batch_id: int) -> None:
        n_rows = sum(map(F.col, CONFUSION_CELLS)).alias("n")
        thresholds_df = best_threshold(sweep_df, ["model"]).select(
            "model", n_rows, "threshold", *POSITIVE_CLASS_METRICS
        )
        publish_snapshot(self._published, "best", thresholds_df)
