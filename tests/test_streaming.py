"""Tests that streaming jobs match batch results regardless of arrival order, batching or crashes."""

from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows_equal, rows
from wardcast.hospital import FEATURES
from wardcast.plans import cohort, evaluation, features
from wardcast.sources.tables import read_table
from wardcast.sources.versions import VersionedFolder
from wardcast.streaming.cohort import StreamingCohort
from wardcast.streaming.job import ROCKSDB_STATE_SETTINGS
from wardcast.streaming.monitoring import StreamingThresholds, MonthlyMetrics


class StreamHarness:
    """Feeds a table to a job as three files, highest ids first, so earlier encounters arrive late."""

    def __init__(self, spark, base_dir, table_path, job_factory):
        table = pq.read_table(table_path)
        table = table.sort_by([(table.column_names[0], "descending")])
        chunk_size = table.num_rows // 3 + 1
        self.waiting = [
            table.slice(start, chunk_size)
            for start in range(0, table.num_rows, chunk_size)
        ]
        self.new_job = partial(job_factory, spark, str(base_dir / "job"))
        self._arrivals = base_dir / "arrivals"
        self._arrivals.mkdir()

    def deliver(self, n_files):
        for _ in range(n_files):
            pq.write_table(
                self.waiting.pop(0), self._arrivals / f"{len(self.waiting)}.parquet"
            )
        return self

    def run(self):
        """Simulate a restart with a new job instance in the same folder, and process all available files."""
        job = self.new_job()
        job.catch_up(job.arrivals(str(self._arrivals), files_per_batch=1), partitions=3)
        return job


def crash_after_write(harness, monkeypatch, n_writes=1):
    """Run the job and crash it after ``n_writes`` writes, before Spark commits the micro-batch."""
    new_version = VersionedFolder.new_version
    written_versions = []

    @contextmanager
    def write_then_crash(folder, *args):
        with new_version(folder, *args) as version:
            yield version
        written_versions.append(version)
        if len(written_versions) == n_writes:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(VersionedFolder, "new_version", write_then_crash)
        harness.run()


def run_with_crash_recovery(harness, monkeypatch, n_writes=1):
    harness.deliver(1).run()
    crash_after_write(harness.deliver(n_writes), monkeypatch, n_writes)
    return harness.deliver(len(harness.waiting)).run()


def test_streaming_cohort_matches_batch(spark, awkward_data, tmp_path, monkeypatch):
    harness = StreamHarness(
        spark, tmp_path, f"{awkward_data}/encounters.parquet", StreamingCohort
    )
    harness.waiting.append(harness.waiting[0])
    result = run_with_crash_recovery(harness, monkeypatch).result()
    assert_rows_equal(
        result, rows(cohort.load_labelled_cohort(spark, awkward_data), *result.columns)
    )
    assert all(
        spark.conf.get(setting, None) is None for setting in ROCKSDB_STATE_SETTINGS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_monthly_metrics(spark, awkward_data, tmp_path, monkeypatch):
    harness = StreamHarness(
        spark, tmp_path, f"{awkward_data}/risk_scores.parquet", MonthlyMetrics
    )
    result = run_with_crash_recovery(harness, monkeypatch).result()
    scores_pdf = (
        evaluation.read_valid_scores(spark, awkward_data)
        .dropna(subset="scored_at")
        .toPandas()
    )
    expected = []
    for (model, month), group in scores_pdf.groupby(
        ["model", scores_pdf.scored_at.dt.to_period("M")]
    ):
        tn, fp, fn, tp = np.bincount(
            2 * group.label + (group.score > 0.5), minlength=4
        ).tolist()
        accuracy = (tp + tn) / len(group)
        f1 = 2 * tp / (2 * tp + fp + fn or 1)
        expected.append((model, month.start_time.date(), tn, fp, fn, tp, accuracy, f1))
    assert_rows_equal(result, expected)


def test_streaming_thresholds_match_batch(spark, awkward_data, tmp_path, monkeypatch):
    harness = StreamHarness(
        spark, tmp_path, f"{awkward_data}/risk_scores.parquet", StreamingThresholds
    )
    result = run_with_crash_recovery(harness, monkeypatch).result()
    assert_rows_equal(
        result.drop("n"), rows(evaluation.best_threshold(spark, awkward_data))
    )
    metrics_df = evaluation.classification_metrics(spark, awkward_data)
    assert rows(result, "model", "n") == rows(metrics_df, "model", "n")
