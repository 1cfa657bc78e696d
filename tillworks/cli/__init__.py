"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit.

The exit status is 0 on success, 1 if a job rejects its input and 2 on a usage error.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.cli.commands import COMMANDS
from tillworks.cli.options import OPTIONS, CommandContext
from tillworks.errors import JobError
from tillworks.reporting import log
from tillworks.session import build_session, local_settings


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. The parsed `run` attribute is the selected job."""
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    subcommands = parser.add_subparsers(
        dest="command", metavar="COMMAND", required=True
    )
    for name, (job, options) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(run=job)
        for option in options:
            subcommand.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    settings = local_settings(args.cores) if args.cores else None
    spark = SparkSession.getActiveSession() or build_session(
        f"tillworks {args.command}", settings
    )
    try:
        args.run(CommandContext(spark, args))
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
