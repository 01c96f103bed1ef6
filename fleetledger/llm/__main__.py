"""Command-line interface for the text jobs: `python -m fleetledger.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetledger.jobs import get_module_jobs, get_job_description
from fleetledger.llm import queries
from fleetledger.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fleetledger.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="job")
    for name, job in get_module_jobs(queries).items():
        job_parser = subparsers.add_parser(name, help=get_job_description(job))
        job_parser.add_argument(
            "--inputs", required=True, help="folder of input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session(f"fleetledger {args.name}")
    args.job(spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
