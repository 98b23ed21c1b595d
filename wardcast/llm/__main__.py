"""Run a corpus job on the tables of a data folder."""

import argparse

from wardcast.llm.jobs import JOBS
from wardcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Run the job specified on the command line, and save or show its result."""
    parser = argparse.ArgumentParser(prog="python -m wardcast.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--save", help="new folder for the rows, which are else shown")
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
