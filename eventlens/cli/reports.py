"""Subcommands that show a result or write it to a new folder."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame

from eventlens.cli import arguments
from eventlens.cli.arguments import EVENTS, command, option, session
from eventlens.jobs.exports import export_line_protocol
from eventlens.models import churn
from eventlens.plans.catalog import AREAS, QUERIES, discover_queries
from eventlens.sinks.tables import open_table

_TABLE = option("table", "folder of a table that a job keeps")
_OUTPUT_FOLDER = option("--output", "new folder to write to", required=True)
_RESULT = arguments.combine_options(
    option("--output", "new folder for all rows as Parquet (default: show some)"),
    option("--show", "rows to show (default: %(default)s)", type=int, default=20),
)


@command()
def queries(_: Namespace) -> None:
    """List the built-in queries."""
    for area in AREAS:
        print(area.__doc__)
        for name, query_fn in discover_queries(area).items():
            print(f"  {name:<30}{inspect.getdoc(query_fn).splitlines()[0]}")


@command(
    option("name", "one of the ready-made queries", choices=QUERIES, metavar="NAME"),
    arguments.DATA,
    _RESULT,
)
def query(given: Namespace) -> None:
    """Run a built-in query over the shop's tables."""
    _write_or_show(QUERIES[given.name](session(), given.data), given)


@command(_TABLE)
def superseded(given: Namespace) -> None:
    """List the folders that a job's table no longer needs. Safe while the job is running."""
    for folder in open_table(session(), given.table).superseded_folders():
        print(folder)


@command(_TABLE, _RESULT)
def read(given: Namespace) -> None:
    """Read the current rows of a job's table."""
    _write_or_show(open_table(session(), given.table).read(), given)


@command(
    arguments.one_of(
        arguments.dotted_name_option(
            "--table", "a whole table", "DATABASE.SCHEMA.TABLE"
        ),
        option("--sql", "text of a query"),
    ),
    arguments.WAREHOUSE,
    _RESULT,
)
def extract(given: Namespace) -> None:
    """Extract a table or a query from the warehouse, with lower-case column names."""
    source = arguments.warehouse(given)
    rows = (
        source.read_table(*given.table) if given.table else source.read_query(given.sql)
    )
    _write_or_show(rows, given)


@command(EVENTS, _OUTPUT_FOLDER)
def export_lines(given: Namespace) -> None:
    """Export stored events as line-protocol text for a bulk load into a time-series store."""
    export_line_protocol(arguments.read_stored_events(given), given.output)


@command(EVENTS, _OUTPUT_FOLDER)
def train_churn(given: Namespace) -> None:
    """Train a churn model on all users and save it for score-churn."""
    churn.train_churn_model(arguments.read_stored_events(given), given.output)


def _write_or_show(rows: DataFrame, given: Namespace) -> None:
    if given.output:
        rows.write.parquet(given.output)
    else:
        rows.show(given.show, truncate=40)
