"""Build the study cohort of each patient's first encounter from raw hospital encounters.

Only first encounters are used, so that a model is never trained on a patient's later visits.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wardcast import hospital
from wardcast.functions.text import binary_label, parse_as, range_midpoint
from wardcast.hospital import SOURCE_ROW_NUMBER, OUTCOME, PATIENT_ID, ENCOUNTER_ID
from wardcast.operators import columns, dedup, missing
from wardcast.operators.balance import ClassCounts
from wardcast.operators.ordering import sort_by
from wardcast.scratch import materialize, new_output_folder
from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.tables import read_table

log = logging.getLogger(__name__)

# The columns of a cleaned encounter that the study uses.
STUDY_COLUMNS = (
    "race",
    "gender",
    "age",
    *hospital.INTEGER_FEATURES,
    hospital.A1C,
    "insulin",
    "change",
    OUTCOME,
    "age_numeric",
)


def is_readmitted() -> Column:
    """Return 1 for a raw encounter followed by readmission within 30 days, otherwise 0."""
    return binary_label(F.col(OUTCOME), hospital.POSITIVE_OUTCOME)


def standardize_columns(raw_df: DataFrame) -> DataFrame:
    """Rename columns to their canonical names. The outcome is required; the A1C test is optional.

    String encounter IDs and row numbers are parsed as integers because they determine encounter
    order. A non-integer value becomes null, and that encounter sorts last for its patient.
    """
    renamed_df = columns.rename_aliases(
        columns.normalize_column_names(raw_df), hospital.COLUMN_ALIASES
    )
    for name in (ENCOUNTER_ID, SOURCE_ROW_NUMBER):
        if (name, "string") in renamed_df.dtypes:
            renamed_df = renamed_df.withColumn(name, parse_as(F.col(name), LongType()))
    return columns.ensure_columns(
        renamed_df, required=[OUTCOME], optional={hospital.A1C: "string"}
    )


def clean_values(encounters: DataFrame) -> DataFrame:
    """Null out placeholders, derive ``age_numeric`` and encode the outcome; skip absent columns."""
    derived_columns = {}
    if OUTCOME in encounters.columns:
        derived_columns[OUTCOME] = is_readmitted()
    if "age" in encounters.columns:
        derived_columns["age_numeric"] = range_midpoint(F.col("age").cast("string"))
    return missing.sentinels_to_null(
        missing.nans_to_null(encounters.withColumns(derived_columns)),
        hospital.NULL_PLACEHOLDERS,
    )


def build_cohort(raw_df: DataFrame) -> DataFrame:
    """Return each patient's first encounter, cleaned. Null patient IDs count as one patient.

    Encounters are ordered by encounter ID, then by row number. If neither column exists, row
    numbers are assigned in read order.
    """
    encounters = standardize_columns(raw_df)
    if not columns.get_existing_columns(encounters, [ENCOUNTER_ID, SOURCE_ROW_NUMBER]):
        encounters = encounters.withColumn(
            SOURCE_ROW_NUMBER, F.monotonically_increasing_id()
        )
    if PATIENT_ID in encounters.columns:
        encounters = dedup.get_first_per_key(
            encounters,
            [PATIENT_ID],
            columns.get_existing_columns(encounters, [ENCOUNTER_ID, SOURCE_ROW_NUMBER]),
        )
    else:
        log.warning(
            "There is no %s column, so the stays are not deduplicated", PATIENT_ID
        )
    return clean_values(encounters)


def load_labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort from the ``encounters`` table and rename the outcome to ``label``."""
    cohort = build_cohort(read_table(spark, data_dir, "encounters"))
    return cohort.withColumnRenamed(OUTCOME, "label")


def materialize_and_log_cohort(name: str, cohort: DataFrame) -> DataFrame:
    """Materialize a cohort, then log its shape and readmission rate without recomputing it."""
    materialized_df = materialize(cohort)
    log.info(
        "%s: %s, %d columns",
        name,
        ClassCounts.of(materialized_df, OUTCOME),
        len(materialized_df.columns),
    )
    return materialized_df


def clean_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first encounters with placeholders set to null, a numeric age and a 0/1 outcome."""
    return materialize_and_log_cohort(
        "Cohort", build_cohort(read_table(spark, data_dir, "encounters"))
    )


def first_encounter_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's earliest raw encounter, with their row and distinct encounter counts."""
    encounters = read_table(spark, data_dir, "encounters")
    first_encounters = dedup.get_first_per_key_with_counts(
        encounters, PATIENT_ID, ENCOUNTER_ID
    )
    return first_encounters.withColumnRenamed("n_distinct", "n_encounters")


def sentinels_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value placeholders with null in all encounters."""
    encounters = read_table(spark, data_dir, "encounters")
    return missing.sentinels_to_null(encounters, hospital.NULL_PLACEHOLDERS)


def age_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoint of each encounter's age band, or null if it cannot be parsed."""
    encounters = read_table(spark, data_dir, "encounters")
    return encounters.select(
        ENCOUNTER_ID, "age", range_midpoint(F.col("age")).alias("age_numeric")
    )


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw outcome value with its label and row count, to check how typos are encoded."""
    outcome_counts = read_table(spark, data_dir, "encounters").groupBy(OUTCOME).count()
    return outcome_counts.select(
        OUTCOME, is_readmitted().alias("label"), F.col("count").alias("n")
    )


def sorted_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every encounter row with its position when sorted by encounter ID."""
    encounters = read_table(spark, data_dir, "encounters").select(
        ENCOUNTER_ID, PATIENT_ID
    )
    return sort_by(encounters, [ENCOUNTER_ID], "row_position").select(
        "row_position", ENCOUNTER_ID, PATIENT_ID
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the raw encounters, the cohort and the feature matrix."""
    raw_df = read_table(spark, data_dir, "encounters")
    cohort = build_cohort(raw_df)
    is_complete = missing.is_complete(
        columns.get_existing_columns(cohort, hospital.NUMERIC_FEATURES)
    )

    def build_shape(name: str, n_rows: Column, column_names: list[str]) -> Column:
        return F.struct(
            F.lit(name).alias("table_name"),
            n_rows.alias("n_rows"),
            F.lit(len(column_names)).alias("n_columns"),
        )

    raw_shape = F.array(build_shape("loaded", F.count("*"), raw_df.columns))
    derived_shapes = F.array(
        build_shape("cohort", F.count("*"), cohort.columns),
        build_shape(
            "features",
            F.count_if(is_complete),
            columns.get_existing_columns(cohort, hospital.FEATURES),
        ),
    )
    shapes = raw_df.agg(raw_shape.alias("shapes")).union(cohort.agg(derived_shapes))
    return shapes.select(F.inline("shapes"))


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and readmission rates for the raw, deduplicated, cohort and complete-case rows.

    All four stages share one scan: counts are rolled up by encounter, then patient, then overall.
    """
    encounters = clean_values(
        standardize_columns(read_table(spark, data_dir, "encounters"))
    )
    label = F.col(OUTCOME)
    is_complete = missing.is_complete(hospital.NUMERIC_FEATURES).cast("int")
    per_encounter = encounters.groupBy(
        PATIENT_ID, ENCOUNTER_ID, OUTCOME, is_complete.alias("is_complete")
    ).count()
    first_label = F.min_by(label, ENCOUNTER_ID)
    first_is_complete = F.min_by("is_complete", ENCOUNTER_ID)
    stages = {
        "loaded": (F.sum("count"), F.sum(F.col("count") * label)),
        "distinct": (F.count("*"), F.sum(label)),
        "cohort": (F.lit(1), first_label),
        "complete": (first_is_complete, first_is_complete * first_label),
    }
    per_patient = per_encounter.groupBy(PATIENT_ID).agg(
        *(F.array(*counts).alias(stage) for stage, counts in stages.items())
    )
    totals = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.sum(F.col(stage)[0]).alias("n_rows"),
            F.sum(F.col(stage)[1]).alias("n_positive"),
        )
        for stage in stages
    ]
    funnel = (
        per_patient.agg(F.array(*totals).alias("stages"))
        .select(F.inline("stages"))
        .fillna(0)
    )
    return funnel.withColumn("positive_rate", F.try_divide("n_positive", "n_rows"))


class StoredCohort:
    """A persisted cohort table that supports incremental upserts without the raw history."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, [PATIENT_ID])

    def rebuild(self, raw_df: DataFrame) -> None:
        """Build the cohort from the raw encounter history and overwrite the table."""
        merge_metadata = {"merge_action": F.lit("kept"), "merge_no": F.lit(0)}
        self._table.replace(build_cohort(raw_df).withColumns(merge_metadata))

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Upsert raw encounters and return the stored cohort with each patient's ``merge_action``.

        The action is 'inserted' for a new patient, 'replaced' for an earlier encounter, and
        'updated' for a new version of the stored one. Other rows are 'kept' and not rewritten.
        """
        target_df = self._table.read()
        merge_no = self._table.revision()
        upserts = dedup.filter_new_or_earlier_rows(
            target_df.select(PATIENT_ID, ENCOUNTER_ID),
            build_cohort(batch_df),
            PATIENT_ID,
            ENCOUNTER_ID,
        )
        action = (
            F.when(F.col("previous").isNull(), "inserted")
            .when(F.col(ENCOUNTER_ID) < F.col("previous")[ENCOUNTER_ID], "replaced")
            .otherwise("updated")
        )
        changes = upserts.withColumns(
            {"merge_action": action, "merge_no": F.lit(merge_no)}
        )
        self._table.upsert(changes.to(target_df.schema))
        current_action = F.when(
            F.col("merge_no") == merge_no, F.col("merge_action")
        ).otherwise("kept")
        return (
            self._table.read()
            .withColumn("merge_action", current_action)
            .drop("merge_no")
        )

    def read(self) -> DataFrame:
        """Read the stored cohort without its merge metadata."""
        return self._table.read().drop("merge_action", "merge_no")


def cohort_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the cohort, upsert late-arriving encounters and report each patient's merge action."""
    stored_cohort = StoredCohort(spark, output or new_output_folder(spark, "cohort"))
    stored_cohort.rebuild(read_table(spark, data_dir, "encounters"))
    merged_df = stored_cohort.merge(read_table(spark, data_dir, "late_encounters"))
    return merged_df.select(PATIENT_ID, ENCOUNTER_ID, *STUDY_COLUMNS, "merge_action")
