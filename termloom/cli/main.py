"""CLI parsing and dispatch. The exit code is 0 on success, 1 on failure and 2 on a usage error."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from termloom.cli.commands import COMMANDS, OPTIONS, SETTING_OPTIONS
from termloom.cli.request import Request
from termloom.errors import TermloomError
from termloom.session import build_session
from termloom.sources import storage
from termloom.sources.claims import set_aside

log = logging.getLogger("termloom")

_REDO_HELP = (
    "first set aside a half-written output; only if the job that left it has stopped"
)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = ArgumentParser(
        prog="termloom", description="Corpus term statistics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("input", help="file, folder or Parquet table to read")
        subparser.add_argument("output", help="folder to write")
        subparser.add_argument(
            "--redo-unfinished", action="store_true", help=_REDO_HELP
        )
        for option in command.options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    settings = {
        name: provided_args[name]
        for name in SETTING_OPTIONS.keys() & provided_args.keys()
    }
    try:
        spark = SparkSession.getActiveSession() or build_session()
        if args.redo_unfinished and storage.is_unfinished(spark, args.output):
            set_aside(spark, args.output)
        COMMANDS[args.command].run(Request(spark, args), **settings)
    except (TermloomError, PySparkException, Py4JJavaError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
