"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

import tonewatch
from tonewatch.cli import batches, streams
from tonewatch.cli.options import CONF_OPTION, UsageError
from tonewatch.session import defaults_while, file_listing_conf


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="tonewatch", description=tonewatch.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in (*streams.COMMANDS, *batches.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(run=command.run)
        for option in (*command.options, CONF_OPTION):
            option.add_to(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command to completion."""
    parser = build_parser()
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"tonewatch {args.command}")
    spark = builder.config(map=dict(args.conf)).getOrCreate()
    try:
        with defaults_while(spark, file_listing_conf(spark)):
            args.run(spark, args)
    except UsageError as error:
        parser.error(str(error))
