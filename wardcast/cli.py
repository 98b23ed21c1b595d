"""Run the readmission study, or any part of it, on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardcast.errors import SetupError, WardcastError
from wardcast.models.learners import Learners
from wardcast.plans.catalog import JOBS
from wardcast.plans.conversion import convert_files
from wardcast.plans.ingest import csv_source, delivery_source, parquet_source
from wardcast.plans.study import run_study
from wardcast.plans.training import save_scorer
from wardcast.session import build_session
from wardcast.sources.csv_files import write_csv
from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.versions import get_published_version
from wardcast.streaming.cohort import StreamingCohort, StreamingInsulinCrosstab
from wardcast.streaming.ingest import ExportIngest
from wardcast.streaming.job import StreamJob
from wardcast.streaming.monitoring import StreamingThresholds, MonthlyMetrics
from wardcast.streaming.scoring import StreamingScores

_STREAM_JOBS = {
    "exports": ExportIngest,
    "cohort": StreamingCohort,
    "insulin-crosstab": StreamingInsulinCrosstab,
    "scores": StreamingScores,
    "monthly-metrics": MonthlyMetrics,
    "thresholds": StreamingThresholds,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    try:
        args.command(args)
    except WardcastError as error:
        print(f"wardcast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name listed by 'jobs'"
    )
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--output", help="where a job that writes a report publishes it"
    )

    show_parser = add_command("show", _show_report_table)
    show_parser.add_argument("output", help="the output location of an earlier run")
    show_parser.add_argument(
        "table", nargs="?", help="without it, the tables are listed"
    )

    for command_parser in (run_parser, show_parser):
        command_parser.add_argument(
            "--save", help="new folder for the rows, which are else shown"
        )
        command_parser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )

    study_parser = add_command("study", _run_study)
    source_kwargs = {"dest": "sources", "action": "append", "metavar": "LOCATION"}
    study_parser.add_argument(
        "--parquet", type=parquet_source, help="stays in Parquet", **source_kwargs
    )
    study_parser.add_argument(
        "--delivery", type=delivery_source, help="features and targets", **source_kwargs
    )
    study_parser.add_argument(
        "--csv", type=csv_source, help="stays in CSV files", **source_kwargs
    )
    single_line_source = partial(csv_source, multi_line=False)
    study_parser.add_argument(
        "--csv-lines",
        type=single_line_source,
        help="the same, one per line",
        **source_kwargs,
    )
    study_parser.add_argument(
        "--output", required=True, help="where the report is published"
    )

    convert_parser = add_command("convert", _convert_csv)
    convert_parser.add_argument(
        "files", nargs="+", help="they are numbered from 1, in this order"
    )
    convert_parser.add_argument(
        "--output", required=True, help="where the tables are published"
    )

    superseded_parser = add_command("superseded", _list_superseded)
    superseded_parser.add_argument(
        "output", help="a report's location, or a table in a stream's folder"
    )

    train_parser = add_command("train", _train)
    train_parser.add_argument("model", choices=Learners._fields)
    train_parser.add_argument("--data", required=True, help="folder of input tables")
    train_parser.add_argument(
        "--output", required=True, help="where the model is published"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the checkpoint and tables"
    )
    stream_parser.add_argument(
        "--every", help="poll at this interval, such as '1 minute'; else catch up"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="by default, all that are waiting"
    )
    stream_parser.add_argument(
        "--partitions", type=int, help="of the job's state; fixed once started"
    )
    stream_parser.add_argument(
        "--headers", help="for 'exports': Parquet table of the files' headers"
    )
    stream_parser.add_argument("--model", help="for 'scores': the output of 'train'")
    return parser


def _list_jobs(args: argparse.Namespace) -> None:
    """List the batch jobs."""
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one batch job."""
    job = JOBS[args.job]
    options = {"output": args.output} if args.output else {}
    if options and "output" not in inspect.signature(job).parameters:
        raise SetupError(f"{args.job} writes no report; use --save to keep its result.")
    _output_result(job(build_session(), args.data, **options), args)


def _show_report_table(args: argparse.Namespace) -> None:
    """Show or export a table of a published report."""
    report = get_published_version(build_session(), args.output)
    if args.table:
        _output_result(report.read(args.table), args)
    else:
        print("\n".join(report.names()))


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        result.show(truncate=False)
    elif args.format == "csv":
        write_csv(result, args.save)
    else:
        result.write.parquet(args.save)


def _run_study(args: argparse.Namespace) -> None:
    """Run the full study on the first readable source."""
    summary = run_study(build_session(), args.sources or [], args.output)
    summary.orderBy("model_order").show()


def _convert_csv(args: argparse.Namespace) -> None:
    """Convert CSV files into typed tables and quarantine malformed lines."""
    convert_files(
        build_session(), dict(enumerate(args.files, start=1)), args.output
    ).show()


def _list_superseded(args: argparse.Namespace) -> None:
    """List an output's superseded version folders, which are eligible for expiry."""
    for version in KeyedTable(build_session(), args.output, keys=()).superseded():
        print(version.location)


def _train(args: argparse.Namespace) -> None:
    """Train a model on all historical data and save it with its preprocessor."""
    save_scorer(
        build_session(), args.data, getattr(Learners(), args.model), args.output
    )


def _run_stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = _build_stream_job(build_session(), args)
    stream_df = job.arrivals(args.arrivals, args.files_per_batch)
    job.start(stream_df, args.every, args.partitions).awaitTermination()


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.job == "exports":
        return ExportIngest(
            spark, args.output, spark.read.parquet(_require_option(args, "headers"))
        )
    if args.job == "scores":
        return StreamingScores(
            spark,
            args.output,
            get_published_version(spark, _require_option(args, "model")),
        )
    return _STREAM_JOBS[args.job](spark, args.output)


def _require_option(args: argparse.Namespace, option: str) -> str:
    if not getattr(args, option):
        raise SetupError(f"The {args.job} stream needs --{option}.")
    return getattr(args, option)
