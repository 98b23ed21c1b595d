"""Streaming inference on new encounters, so that follow-up can start soon after discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardcast.hospital import NEW_ENCOUNTER_SCHEMA, ENCOUNTER_ID
from wardcast.models.fitting import Scorer
from wardcast.plans.cohort import clean_values
from wardcast.plans.training import score_stays
from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.versions import Version
from wardcast.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    stream_first_per_key,
    upsert_into,
)


class StreamingScores(StreamJob):
    """Scores encounters with a saved model, dropping duplicates no matter how late they arrive."""

    schema = NEW_ENCOUNTER_SCHEMA
    default_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, saved_model: Version):
        super().__init__(spark, folder)
        self._scorer = Scorer.load(saved_model)
        self._scores = KeyedTable(spark, f"{folder}/scores", [ENCOUNTER_ID])

    def result(self) -> DataFrame:
        """Return the scores, with one row per encounter."""
        return self._scores.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Score before deduplicating, so the shuffle and state hold scores rather than features.
        scores_df = score_stays(self._scorer, clean_values(stream_df))
        return upsert_into(
            self._scores, stream_first_per_key(scores_df, ENCOUNTER_ID, ENCOUNTER_ID)
        )
