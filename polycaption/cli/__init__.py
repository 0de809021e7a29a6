"""Command-line interface with one subcommand per batch or streaming job."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from polycaption.cli import batch, streams
from polycaption.cli.options import Command
from polycaption.functions.columns import SchemaError
from polycaption.session import build_session


def build_parser(
    prog: str = "polycaption",
    description: str = "Jobs on image-caption tables.",
    modules: Sequence[ModuleType] = (batch, streams),
) -> ArgumentParser:
    """Build a parser for the subcommands in ``modules``. ``args.run`` is the selected handler."""
    parser = ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    members = [member for module in modules for member in vars(module).values()]
    for handler, arguments in (
        member for member in members if isinstance(member, Command)
    ):
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name, kwargs in arguments:
            subparser.add_argument(name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the caption job specified on the command line."""
    run_job(build_parser(), argv)


def run_job(parser: ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the selected subcommand, exiting with a one-line error on invalid input or output."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("polycaption").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (FileExistsError, FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
