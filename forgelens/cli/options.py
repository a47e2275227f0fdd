"""Subcommand registration helpers and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

Option = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], None]


def option(*flags: str, **kwargs: Any) -> Option:
    """Define a CLI argument using the same parameters as ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def mutually_exclusive(*options: Option) -> Option:
    """Define a mutually exclusive group that requires exactly one of the options."""

    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_option in options:
            add_option(group)

    return add_group


class CommandGroup:
    """A group of subcommands. Each handler's name and docstring become the subcommand's name and help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[CommandHandler, tuple[Option, ...]]] = []

    def command(self, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a subcommand with the given options."""

        def register(handler: CommandHandler) -> CommandHandler:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for each registered subcommand."""
        for handler, options in self._declared:
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
            )
            parser.set_defaults(run=handler)
            for add_option in options:
                add_option(parser)


WAREHOUSE = option("--warehouse", required=True, help="the warehouse's folder")
FEED_FOLDER = option(
    "--folder",
    required=True,
    help="a folder of JSON lines, a landed feed or a .parquet of lines",
)
DOCUMENTS = option(
    "--documents", required=True, help="a Parquet dataset of typed documents"
)
DATA_DIR = option("--data-dir", required=True, help="the archive's folder")
MODEL_DIR = option("--model-dir", required=True, help="the model's folder")
OUT = option("--out", required=True, help="the folder to publish the result in")
COMMIT = option(
    "--commit",
    action="store_true",
    help="make the changes; without it this is a dry run",
)
