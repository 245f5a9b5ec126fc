"""Command-line interface: ``python -m feedmill.llm PLAN --data FOLDER [--output FOLDER]``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedmill.llm import plans
from feedmill.scratch import scratch_scope
from feedmill.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a plan and show or write its result, creating a Spark session if none is provided."""
    parser = ArgumentParser(prog="feedmill.llm")
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in inspect.getmembers(
        plans, lambda member: inspect.getmodule(member) is plans
    ):
        subparser = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder that holds each table as <name>.parquet",
        )
        subparser.add_argument("--output", help="new folder for the result as Parquet")
        subparser.set_defaults(plan=plan)
    options = parser.parse_args(argv)
    with scratch_scope():
        result_df = options.plan(spark or build_session(), options.data)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
