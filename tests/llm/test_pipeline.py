"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import Doc, apply_random_edits, generate_text
from tests.support import rows, list_scratch_dirs
from wardcast.scratch import materialize
from wardcast.session import create_small_df

BENCHMARK_ITEM = generate_text(500, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_small_df(
        spark, [(1, BENCHMARK_ITEM), (2, "lowest id")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_drops_injected_bad_documents_and_keeps_clean_ones(
    spark, folder, nothing_is_small
):
    clean_docs = [
        Doc(n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["en", "de"] * 10, 100)
    ]
    bad_docs = [
        Doc(1, "404 404"),
        Doc(2, clean_docs[0].text),
        Doc(200, apply_random_edits(clean_docs[1].text, 1, 1), "de"),
        Doc(201, f"{generate_text(201, 100)} {BENCHMARK_ITEM}"),
    ]
    corpora.table(spark, clean_docs + bad_docs).write.parquet(
        f"{folder}/documents.parquet"
    )
    dirs_before = list_scratch_dirs(spark)
    assert rows(corpus_pipeline.run(spark, folder), *Doc._fields) == clean_docs
    assert len(list_scratch_dirs(spark) - dirs_before) == 1


def test_each_stage_handles_edge_case_rows(spark, folder, awkward_docs):
    min_id, max_id = -(2**63), 2**63 - 1
    dropped_ids_by_stage = {
        "language_id": [1, 2, 3, 10],
        "exact_dedup": [1, 4, 7, min_id],
        "jaccard_join": [5, 6, 7, 8, max_id],
        "decontamination": [min_id, max_id],
    }
    input_rows = rows(awkward_docs.filter("doc_id IS NOT NULL"))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, awkward_docs, folder))
        expected = list(input_rows)
        for doc_id in dropped_ids_by_stage[name]:
            expected.remove(next(row for row in input_rows if row[0] == doc_id))
        assert (
            filtered_df.dtypes == awkward_docs.dtypes and rows(filtered_df) == expected
        ), name
    mixed_df = mix_stage(spark, awkward_docs, folder)
    assert sorted(mixed_df.columns) == sorted(awkward_docs.columns)
    assert set(rows(mixed_df, *Doc._fields)) < set(corpora.EDGE_CASE_DOCS)


def test_each_stage_handles_empty_input(spark, folder, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert materialize(stage(spark, no_docs, folder)).count() == 0
