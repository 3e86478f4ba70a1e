"""Entry point for the `eventlens` CLI, with one subcommand per scheduled or manual job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

import eventlens
from eventlens.cli import batches, reports, streams
from eventlens.cli.arguments import Command
from eventlens.workspace import tidying_up


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventlens", description=eventlens.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (streams, batches, reports):
        for name, command in vars(module).items():
            if isinstance(command, Command):
                doc = inspect.getdoc(command.run)
                command.configure(
                    subparsers.add_parser(
                        name.replace("_", "-"),
                        help=doc.splitlines()[0],
                        description=doc,
                    )
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(eventlens.__name__).setLevel(logging.INFO)
    with tidying_up():
        args.run(args)
