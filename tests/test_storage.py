"""Tests for scratch tables, versioned outputs and keyed tables."""

import shutil
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, list_scratch_dirs
from wardcast import scratch
from wardcast.errors import SetupError, SourceError
from wardcast.session import run_concurrently, create_small_df
from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.versions import publish, get_published_version


def make_fake_session(conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_fake_session({}))
    session = make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
    scratch.get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    checkpoint_dir = scratch.get_checkpoint_folder(spark).removeprefix("file:")
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())


def test_scratch_scope_removes_only_its_own_tables(spark):
    existing_df = scratch.materialize(spark.range(1))
    dirs_before = list_scratch_dirs(spark)
    with pytest.raises(KeyboardInterrupt), scratch.scratch_scope(spark):
        with scratch.scratch_scope(spark) as inner_scope:
            results = run_concurrently(
                spark, {"side": lambda: scratch.materialize(spark.range(2))}
            )
            retained_df = inner_scope.keep(results["side"])
        assert (
            len(list_scratch_dirs(spark) - dirs_before) == 1
            and retained_df.count() == 2
        )
        raise KeyboardInterrupt
    assert list_scratch_dirs(spark) == dirs_before and existing_df.count() == 1


def test_interrupted_publish_keeps_previous_version_and_rerun_replaces_it(
    spark, tmp_path
):
    output = str(tmp_path / "monthly report")
    with pytest.raises(SourceError, match="No complete output"):
        get_published_version(spark, output)
    with publish(spark, output, "test") as version:
        version.write_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(KeyboardInterrupt), publish(spark, output, "test") as version:
        version.write("a", spark.range(2))
        raise KeyboardInterrupt
    assert [
        get_published_version(spark, output).read(name).count() for name in "ab"
    ] == [1, 1]
    with publish(spark, output, "test") as version:
        version.write_all({"a": spark.range(3), "b": spark.range(3)})
    assert [
        get_published_version(spark, output).read(name).count() for name in "ab"
    ] == [3, 3]


@pytest.mark.parametrize(("n_stored", "is_rewritten"), [(1, True), (20_000, False)])
def test_upserts_match_dict_updates_across_compactions(
    spark, tmp_path, n_stored, is_rewritten
):
    def dict_to_df(mapping):
        return create_small_df(spark, mapping.items(), "key int, value string")

    expected = {key: f"stored as {key}" for key in [None, *range(n_stored)]}
    KeyedTable(spark, str(tmp_path), ["key"]).replace(dict_to_df(expected))
    dirs_before = set(tmp_path.iterdir())
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    for step in range(7):
        updates = {None if step == 4 else step % 4: f"step {step}", step + 10: "new"}
        table.upsert(dict_to_df(updates))
        expected |= updates
        assert_rows_equal(table.read(), expected.items())
    dirs_after = set(tmp_path.iterdir())
    assert dirs_before < dirs_after and len(dirs_after) < table.revision()
    assert (
        any("-full-" in folder.name for folder in dirs_after - dirs_before)
        == is_rewritten
    )


def test_versions_from_previous_runs_are_listed_as_superseded_but_not_deleted(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not written by the library")
    for step in range(12):
        table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=4)
        table.upsert(spark.range(step, step + 1, numPartitions=1))
    assert len(list(tmp_path.iterdir())) == table.revision() + 1
    for version in table.superseded():
        shutil.rmtree(version.location.removeprefix("file:"))
    assert len(list(tmp_path.glob("0*"))) <= 4 and (tmp_path / "notes.txt").exists()
    assert_rows_equal(table.read(), [(step,) for step in range(12)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2).withColumn("value", F.lit("old")))
    failing_expr = F.when(F.col("id") < 7, "new").otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(spark.range(8).withColumn("value", failing_expr))
    assert_rows_equal(table.read(), [(0, "old"), (1, "old")])
    table.upsert(spark.range(1).withColumn("value", F.lit("new")))
    assert_rows_equal(table.read(), [(0, "new"), (1, "old")])


def test_run_concurrently_returns_results_by_key_and_propagates_errors(spark):
    counts = run_concurrently(
        spark, {size: spark.range(size).count for size in (3, 1, 2)}
    )
    assert list(counts.items()) == [(3, 3), (1, 1), (2, 2)]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(1).count, "broken": lambda: 1 / 0})
