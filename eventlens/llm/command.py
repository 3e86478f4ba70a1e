"""Command-line interface for the corpus queries."""

from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import build_session
from eventlens.workspace import tidying_up

Query = Callable[[SparkSession, str], DataFrame]


def run_from_command_line(
    queries: Mapping[str, Query], argv: Sequence[str] | None = None
) -> None:
    """Run one of `queries`, write its result as Parquet and remove its intermediate tables."""
    parser = ArgumentParser(description="Run a query over the tables of a text corpus.")
    if len(queries) > 1:
        parser.add_argument("query", choices=queries)
    parser.add_argument(
        "--data", required=True, help="folder with the tables as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.set_defaults(query=next(iter(queries)))
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("eventlens-corpus")
    with tidying_up():
        queries[args.query](spark, args.data).write.parquet(args.output)
