"""Run one text job on a folder of corpus tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playledger.llm import jobs
from playledger.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m playledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs_by_name.items():
        command = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("%", "%%")
        )
        command.add_argument(
            "--tables", required=True, help="folder of the corpus's tables"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    jobs_by_name[options.job](spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
