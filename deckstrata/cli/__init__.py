"""Run a job of the card pipeline. The exit status is 0 on success and 1 on failure."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from deckstrata.cli import batch, changes, reporting
from deckstrata.cli.options import OPTIONS
from deckstrata.session import build_session

log = logging.getLogger("deckstrata")


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per command function, using its name and docstring."""
    parser = ArgumentParser(prog="deckstrata", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log the whole trace of a failure"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*batch.COMMANDS, *reporting.COMMANDS, *changes.COMMANDS):
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.run.__name__.replace("_", "-"), help=summary, description=summary
        )
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(run=command.run, **command.defaults)
    return parser
