"""Tests for the command-line interface."""

from tests.support import rows
from wardcast.cli import main
from wardcast.plans.catalog import JOBS
from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.tables import read_table


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["jobs"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_trained_model_can_score_a_stream(spark, small_data, tmp_path):
    model_dir, arrivals_dir, output_dir = (
        str(tmp_path / name) for name in ("model", "arrivals", "output")
    )
    new_stays_df = read_table(spark, small_data, "new_encounters")
    new_stays_df.write.parquet(arrivals_dir)
    assert main(["train", "logistic", "--data", small_data, "--output", model_dir]) == 0
    options = ["--arrivals", arrivals_dir, "--output", output_dir, "--model", model_dir]
    assert main(["stream", "scores", *options]) == 0
    scores_df = KeyedTable(spark, f"{output_dir}/scores", ["encounter_id"]).read()
    assert scores_df.count() == new_stays_df.distinct().count()


def test_converts_csv_and_lists_superseded_versions(spark, tmp_path, capsys):
    (tmp_path / "site.csv").write_text("beds\n3\n")
    for _ in range(2):
        assert (
            main(["convert", f"{tmp_path}/site.csv", "--output", f"{tmp_path}/tables"])
            == 0
        )
    assert "bigint" in capsys.readouterr().out
    assert main(["superseded", f"{tmp_path}/tables"]) == 0
    (superseded_path,) = capsys.readouterr().out.split()
    assert "/000001-full-" in superseded_path


def test_expected_failures_exit_with_error_message(spark, tmp_path, capsys):
    missing_path = str(tmp_path / "absent.csv")
    assert (
        main(
            [
                "study",
                "--csv",
                missing_path,
                "--csv-lines",
                missing_path,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert missing_path in capsys.readouterr().err
    assert (
        main(["run", "roc_auc", "--data", missing_path, "--output", str(tmp_path)]) == 1
    )
    assert "use --save" in capsys.readouterr().err
