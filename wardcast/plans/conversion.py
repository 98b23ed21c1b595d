"""Convert the sites' CSV files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import hospital
from wardcast.operators.columns import by_name
from wardcast.scratch import scratch_scope
from wardcast.session import run_concurrently, create_small_df
from wardcast.sources.csv_files import CsvFile
from wardcast.sources.exports import BLANK, LOADED, REJECTED
from wardcast.sources.versions import Version, publish

_SUMMARY_SCHEMA = (
    "source_id bigint, column_name string, stored_type string, n_values bigint, value_min double, "
    "value_max double, n_loaded bigint, n_rejected bigint, n_blank bigint"
)


def convert_files(
    spark: SparkSession, files: Mapping[int, str], output: str | None = None
) -> DataFrame:
    """Convert each numbered CSV file to a table with all its columns, and return column profiles.

    Study columns use their declared types; other columns are inferred as the narrowest type that
    fits. File n is written to ``stays_n``, and its malformed lines to ``rejected_n`` with a line
    number and reason. Each line is one record, so a malformed line cannot corrupt another.
    """
    with publish(spark, output, "converted") as version:
        conversions = {
            n: partial(_convert_file, version, n, location)
            for n, location in files.items()
        }
        rows = [
            row
            for file_rows in run_concurrently(spark, conversions).values()
            for row in file_rows
        ]
        return version.write("columns", create_small_df(spark, rows, _SUMMARY_SCHEMA))


def _convert_file(version: Version, source_id: int, location: str) -> list[tuple]:
    with scratch_scope(version.spark):
        file = CsvFile.read(
            version.spark, location, hospital.COLUMN_ALIASES, multi_line=False
        )
        encounters = version.write(
            f"stays_{source_id}", file.table(hospital.EXPORTED_ENCOUNTER_SCHEMA)
        )
        version.write(f"rejected_{source_id}", file.rejected())
        status_counts = dict(file.records.groupBy("status").count().collect())
    line_counts = [status_counts.get(status, 0) for status in (LOADED, REJECTED, BLANK)]
    profiles = encounters.agg(
        *(_profile_column(*column) for column in encounters.dtypes)
    ).first()
    return [
        (
            source_id,
            hospital.A1C_HEADER if name == hospital.A1C else name,
            data_type,
            *profile,
            *line_counts,
        )
        for (name, data_type), profile in zip(encounters.dtypes, profiles)
    ]


def _profile_column(name: str, data_type: str) -> Column:
    numeric_value = (F.lit(None) if data_type == "string" else by_name(name)).cast(
        "double"
    )
    return F.struct(F.count(by_name(name)), F.min(numeric_value), F.max(numeric_value))
