"""Command-line interface for running a predefined query on a corpus folder."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from txnscore.errors import TxnScoreError
from txnscore.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run a query, write its result to a new Parquet table, and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"txnscore.llm {args.name}").getOrCreate()
    try:
        args.query(spark, args.data).write.parquet(args.output)
    except (TxnScoreError, AnalysisException) as error:
        print(f"txnscore.llm {args.name}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "txnscore.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            docstring = inspect.getdoc(query)
            subparser = subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--data", required=True, metavar="FOLDER", help="corpus folder"
            )
            subparser.add_argument(
                "--output", required=True, metavar="LOCATION", help="new table"
            )
    return parser
