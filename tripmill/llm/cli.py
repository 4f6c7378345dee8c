"""Command-line interface for the corpus queries: `python -m tripmill.llm QUERY DATA_DIR [--output FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripmill.llm import queries
from tripmill.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, and show the result or write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tripmill.llm",
        description="Prepare a corpus for training language models.",
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, function in QUERIES.items():
        query_parser = subparsers.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        query_parser.add_argument("data_dir", metavar="DATA_DIR")
        query_parser.add_argument(
            "--output", help="write all rows to this new folder, as Parquet"
        )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
