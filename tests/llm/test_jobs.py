"""Tests for the jobs: parity with reference SQL, physical plans and the CLI."""

import pytest

from tests.llm import corpora
from tests.llm.corpora import Doc
from tests.support import assert_matches_sql, physical_plan, rows
from wardcast.llm import jobs, sql
from wardcast.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_copies, sql.EXACT_DUPLICATES),
        (jobs.near_copies, sql.NEAR_DUPLICATES),
        (jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["exact_copies", "near_copies", "benchmark_overlap"],
)
def test_job_matches_reference_sql(spark, medium_data, job, statement):
    assert_matches_sql(job(spark, medium_data), statement, medium_data)


@pytest.mark.parametrize(
    "job", [jobs.document_licenses, jobs.without_boilerplate, jobs.personal_data]
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(
    spark, small_data, monkeypatch, job
):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    write_spy = property(
        lambda df: plans.append(physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(df_class, "write", write_spy)
    plans.append(physical_plan(job(spark, small_data)))
    for operator in (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(operator in plan for plan in plans)


@pytest.fixture(scope="module")
def null_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("nulls")
    docs = corpora.table(
        spark, [Doc(doc_id, None, None, None) for doc_id in (1, 2, 3, None)]
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", jobs.JOBS)
def test_all_null_columns_yield_one_row_per_document(spark, null_data, name):
    assert [row[0] for row in rows(jobs.JOBS[name](spark, null_data))] == [1, 2, 3]


def test_job_runs_from_cli(spark, small_data, tmp_path):
    main(["token_counts", "--data", small_data, "--save", f"{tmp_path}/counts"])
    assert (
        spark.read.parquet(f"{tmp_path}/counts").where("n_tokens > n_words").count() > 0
    )
