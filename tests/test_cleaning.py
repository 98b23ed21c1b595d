"""Tests for column name normalization, missing values, deduplication and cohort building."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, physical_plan, collect_plan_metrics, rows
from wardcast import hospital
from wardcast.errors import SchemaError
from wardcast.operators import columns, dedup, joins, missing
from wardcast.plans import cohort
from wardcast.session import create_small_df
from wardcast.sources.tables import read_table


def make_df_with_columns(spark, *names):
    return spark.range(1).select([F.lit("x").alias(name) for name in names])


def canonicalize_columns(df):
    return columns.rename_aliases(
        columns.normalize_column_names(df), hospital.COLUMN_ALIASES
    )


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        (
            [" Patient NBR ", "\tAGE", "Weight,  kg"],
            ["patient_nbr", "age", "weight,__kg"],
        ),
        (["A1C Result"], ["a1cresult"]),
        (["HbA1c Result"], ["a1cresult"]),
        (["HbA1c Result", "A1Cresult"], ["hba1c_result", "a1cresult"]),
    ],
)
def test_column_names_are_canonicalized(spark, given, expected):
    assert canonicalize_columns(make_df_with_columns(spark, *given)).columns == expected


@pytest.mark.parametrize(
    "given", [["insulin", "Insulin "], ["A1C Result", "A1Cresult"]]
)
def test_column_name_collisions_raise_schema_error(spark, given):
    with pytest.raises(SchemaError, match="resolve to"):
        canonicalize_columns(make_df_with_columns(spark, *given))


def test_select_existing_columns_preserves_requested_order(spark):
    selected_df = columns.select_existing_columns(
        make_df_with_columns(spark, "a.b", "c", "d"), ["c", "absent", "a.b"]
    )
    assert selected_df.columns == ["c", "a.b"]


def test_sentinels_to_null_replaces_only_exact_matches(spark):
    values = ["?", "None", "none", " ?", "", "None at all", None]
    df = create_small_df(
        spark, [(value, 1) for value in values], "`odd.name` string, n int"
    )
    cleaned_df = missing.sentinels_to_null(df, hospital.NULL_PLACEHOLDERS)
    assert_rows_equal(cleaned_df, [(value, 1) for value in [None, None, *values[2:]]])
    assert rows(
        missing.sentinels_to_null(cleaned_df, hospital.NULL_PLACEHOLDERS)
    ) == rows(cleaned_df)


def test_sentinels_to_null_respects_column_subset(spark):
    df = create_small_df(spark, [("None", "None")], "race string, a1cresult string")
    assert_rows_equal(
        missing.sentinels_to_null(df, ["None"], ["race"]), [(None, "None")]
    )


def test_first_per_key_keeps_entire_row_with_lowest_id(spark):
    stays = [
        (10, 1, "late"),
        (9, 1, None),
        (9, 1, None),
        (5, 2, "a"),
        (None, 2, "no id"),
    ]
    stays += [(7, None, "b"), (8, None, "c")]
    df = create_small_df(spark, stays, "id int, patient int, note string").repartition(
        3
    )
    deduped_df = dedup.get_first_per_key(df, ["patient"], ["id"])
    assert_rows_equal(deduped_df, [(9, 1, None), (5, 2, "a"), (7, None, "b")])
    assert rows(dedup.get_first_per_key(deduped_df, ["patient"], ["id"])) == rows(
        deduped_df
    )


@pytest.mark.parametrize(
    ("key_type", "zero", "other"),
    [
        ("bigint", 0, -1),
        ("string", "0", ""),
        ("date", date(1970, 1, 1), date(2020, 2, 29)),
    ],
)
def test_first_per_key_with_counts_distinguishes_null_and_zero_keys(
    spark, key_type, zero, other
):
    stays = [
        (10, zero, "late"),
        (9, zero, None),
        (9, zero, None),
        (None, other, "no id"),
    ]
    stays += [(7, None, "b"), (8, None, "c"), (8, None, "c"), (None, None, None)]
    df = create_small_df(
        spark, stays, f"id int, patient {key_type}, note string"
    ).repartition(3)
    deduped_df = dedup.get_first_per_key_with_counts(df, "patient", "id")
    assert deduped_df.dtypes == [
        *df.dtypes,
        ("n_rows", "bigint"),
        ("n_distinct", "bigint"),
    ]
    assert_rows_equal(
        deduped_df,
        [(9, zero, None, 3, 2), (None, other, "no id", 1, 0), (7, None, "b", 4, 2)],
    )
    assert (
        rows(dedup.get_first_per_key_with_counts(df.filter("id < 0"), "patient", "id"))
        == []
    )


def test_first_per_key_with_counts_does_not_shuffle_redundant_key_columns(spark):
    df = create_small_df(
        spark, [(n, n or None) for n in range(1000)], "id bigint, patient bigint"
    )
    deduped_df = dedup.get_first_per_key_with_counts(df, "patient", "id")
    shuffled_bytes = collect_plan_metrics(deduped_df, "Exchange", "dataSize")
    # Each row has 8 bytes of overhead, plus 8 bytes each for the key, null flag, id and count.
    assert len(shuffled_bytes) == 3 and max(shuffled_bytes) <= 40 * 1000


def test_build_cohort_requires_outcome_column(spark):
    with pytest.raises(SchemaError, match="readmitted"):
        cohort.build_cohort(make_df_with_columns(spark, "encounter_id", "patient_nbr"))


def test_build_cohort_skips_dedup_without_patient_ids_and_adds_a1c_column(
    spark, caplog
):
    raw_df = create_small_df(
        spark, [(1, "<30"), (1, "<30")], "encounter_id int, ` Readmitted` string"
    )
    cleaned_df = cohort.build_cohort(raw_df)
    assert cleaned_df.dtypes[1:] == [("readmitted", "int"), ("a1cresult", "string")]
    assert_rows_equal(cleaned_df, [(1, 1, None)] * 2)
    assert "not deduplicated" in caplog.text


def test_build_cohort_deduplicates_by_input_order_without_encounter_ids(spark):
    stays = [(1, "<30"), (2, "NO"), (1, "NO")]
    raw_df = create_small_df(spark, stays, "patient_nbr int, readmitted string")
    assert rows(cohort.build_cohort(raw_df), "patient_nbr", "readmitted") == [
        (1, 1),
        (2, 0),
    ]


def test_build_cohort_converts_nan_to_null(spark):
    schema = "encounter_id int, time_in_hospital double, readmitted string"
    raw_df = create_small_df(spark, [(1, float("nan"), "NO"), (2, 3.0, "NO")], schema)
    assert rows(cohort.build_cohort(raw_df), "time_in_hospital") == [(3.0,), (None,)]


@pytest.mark.parametrize("job", [cohort.clean_cohort])
def test_cohort_jobs_log_summary_statistics(spark, small_data, caplog, job):
    with caplog.at_level(logging.INFO, "wardcast"):
        result_df = job(spark, small_data)
    n_rows, positive_rate = result_df.agg(F.count("*"), F.avg("readmitted")).first()
    assert (
        f"{n_rows:,} rows, {positive_rate:.1%} positive, {len(result_df.columns)} columns"
        in caplog.text
    )


def test_cohort_merge_is_idempotent(spark, awkward_data, tmp_path):
    late_df = read_table(spark, awkward_data, "late_encounters")
    cohort.StoredCohort(spark, str(tmp_path)).rebuild(
        read_table(spark, awkward_data, "encounters")
    )
    stored_cohort = cohort.StoredCohort(spark, str(tmp_path))
    first_merge_df = stored_cohort.merge(late_df)
    second_merge_df = stored_cohort.merge(late_df)
    assert len(set(rows(first_merge_df, "merge_action"))) == 4
    assert set(rows(second_merge_df, "merge_action")) == {("kept",), ("updated",)}
    assert rows(stored_cohort.read()) == rows(first_merge_df.drop("merge_action"))
    assert set(rows(stored_cohort.merge(late_df.limit(0)), "merge_action")) == {
        ("kept",)
    }


def test_lookup_join_uses_salting_above_broadcast_threshold(spark):
    lines_df = spark.range(300).withColumn(
        "file", F.when(F.col("id") < 200, 0).otherwise(F.col("id"))
    )
    files_df = create_small_df(
        spark, [(0, "big"), (250, "small")], "file bigint, name string"
    )
    broadcast_df = joins.lookup_join(lines_df, files_df, "file", spread_by="id")
    salted_df = joins.lookup_join(
        lines_df, files_df, "file", spread_by="id", broadcast_bytes=0
    )
    assert "Broadcast" in physical_plan(
        broadcast_df
    ) and "Broadcast" not in physical_plan(salted_df)
    assert "_salt" in physical_plan(salted_df)
    assert rows(salted_df) == rows(broadcast_df) and salted_df.count() == 300


def test_string_encounter_ids_are_ordered_numerically(spark):
    stays = [("10", 1, "<30"), (" 9", 1, "NO"), ("?", 1, "<30"), ("x", 2, "<30")]
    raw_df = create_small_df(
        spark, stays, "encounter_id string, patient_nbr int, readmitted string"
    )
    assert rows(cohort.build_cohort(raw_df), *raw_df.columns) == [
        (9, 1, 0),
        (None, 2, 1),
    ]
