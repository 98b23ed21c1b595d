"""Streaming jobs that maintain the first-encounter cohort and its counts from out-of-order data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardcast.hospital import ENCOUNTER_SCHEMA, OUTCOME, PATIENT_ID, ENCOUNTER_ID
from wardcast.plans.cohort import clean_values
from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.versions import VersionedFolder, get_published_version
from wardcast.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    stream_first_per_key_changes,
    stream_first_per_key,
    publish_snapshot,
    upsert_into,
)

_TRACKED_COLUMNS = (
    "age_numeric",
    "time_in_hospital",
    "number_inpatient",
    "insulin",
    "label",
)


class StreamingCohort(StreamJob):
    """Maintains a table of each patient's earliest encounter seen so far.

    The state holds one encounter per patient. Partial aggregation before the shuffle avoids skew
    from frequent patient IDs, and each batch upserts only the patients whose first encounter
    changed.
    """

    schema = ENCOUNTER_SCHEMA
    default_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cohort = KeyedTable(spark, f"{folder}/cohort", [PATIENT_ID])

    def result(self) -> DataFrame:
        """Return the cohort, with one row per patient."""
        return self._cohort.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        encounters_df = clean_values(stream_df).withColumnRenamed(OUTCOME, "label")
        updates_df = stream_first_per_key(
            encounters_df.select(ENCOUNTER_ID, PATIENT_ID, *_TRACKED_COLUMNS),
            PATIENT_ID,
            ENCOUNTER_ID,
        )
        return upsert_into(self._cohort, updates_df)


class StreamingInsulinCrosstab(StreamJob):
    """Publishes first-encounter readmission counts by insulin status after every batch.

    When an earlier encounter arrives, the one it replaces is retracted from the counts. Encounters
    are partially aggregated before the shuffle, and each batch looks up only its own patients in
    the state store, so batch cost does not grow with the history.
    """

    schema = ENCOUNTER_SCHEMA
    default_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = VersionedFolder(spark, f"{folder}/crosstab")

    def result(self) -> DataFrame:
        """Return the latest counts, with one row per insulin status that has patients."""
        return get_published_version(self.spark, f"{self.folder}/crosstab").read(
            "counts"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        encounters_df = clean_values(
            stream_df.select(ENCOUNTER_ID, PATIENT_ID, "insulin", OUTCOME)
        )
        changes_df = stream_first_per_key_changes(
            encounters_df, PATIENT_ID, ENCOUNTER_ID
        )
        return changes_df.writeStream.outputMode("update").foreachBatch(self._absorb)

    def _absorb(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes and publish the counts as version ``batch_id + 1``.

        If a replayed batch was already published, use a no-op write to update only the state store.
        """
        if self._counts.next_number() <= batch_id + 1:
            self._publish_counts(changes_df)
        else:
            changes_df.write.format("noop").mode("overwrite").save()

    def _publish_counts(self, changes_df: DataFrame) -> None:
        addition = _crosstab_delta(F.col("first"), 1)
        retraction = _crosstab_delta(F.col("previous"), -1)
        deltas_df = changes_df.select(F.inline(F.array(addition, retraction))).dropna(
            subset="insulin"
        )
        if previous_version := self._counts.latest():
            deltas_df = deltas_df.unionByName(
                previous_version.read("counts").drop("positive_rate")
            )
        n_patients = F.col("n_not_readmitted") + F.col("n_readmitted")
        counts_df = (
            deltas_df.groupBy("insulin")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_not_readmitted", "n_readmitted")
                )
            )
            .filter(n_patients > 0)
            .withColumn("positive_rate", F.col("n_readmitted") / n_patients)
        )
        publish_snapshot(self._counts, "counts", counts_df)


def _crosstab_delta(encounter: Column, sign: int) -> Column:
    return F.struct(
        encounter["insulin"].alias("insulin"),
        (sign * (1 - encounter[OUTCOME])).alias("n_not_readmitted"),
        (sign * encounter[OUTCOME]).alias("n_readmitted"),
    )
