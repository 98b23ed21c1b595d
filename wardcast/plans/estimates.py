"""Approximate statistics for data too large to rank or deduplicate. Each job is a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.hospital import PATIENT_ID, ENCOUNTER_ID
from wardcast.operators import sketches
from wardcast.plans.evaluation import MODEL_KEYS, read_valid_scores
from wardcast.sources.tables import read_table


def approx_quartiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box-plot quartiles of the risk scores, per model and outcome."""
    return sketches.approx_quartiles(
        read_valid_scores(spark, data_dir), "score", ["model", "label"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC, with guaranteed bounds less than 0.003 apart."""
    return sketches.approx_roc_auc(read_valid_scores(spark, data_dir), MODEL_KEYS)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with 101 points for plotting."""
    return sketches.approx_roc_curve(read_valid_scores(spark, data_dir), MODEL_KEYS)


def approx_cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct encounter and patient counts, per discharge year and overall."""
    period = F.coalesce(F.year("discharged_at").cast("string"), F.lit("unknown"))
    encounters = read_table(spark, data_dir, "encounters").withColumn("period", period)
    columns_by_alias = {"n_encounters": ENCOUNTER_ID, "n_patients": PATIENT_ID}
    return sketches.approx_distinct_counts(
        encounters, "period", columns_by_alias, overall="all"
    )
