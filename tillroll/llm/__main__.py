"""Run a corpus report against the tables in a data directory and write the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm import queries
from tillroll.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report, reusing the active Spark session if there is one."""
    parser = ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=report.__doc__, description=report.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--out", required=True, help="new folder for the result as Parquet"
            )
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
