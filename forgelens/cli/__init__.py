"""Command-line interface. Each job is a subcommand; a failed quality check or invalid input exits with status 1."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forgelens.cli import ingestion, learning, reporting, warehousing
from forgelens.errors import JobError
from forgelens.session import build_session, temporary_steps

log = logging.getLogger("forgelens")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="forgelens", description="Analytics on the activity of code repositories."
    )
    subparsers = parser.add_subparsers(
        title="jobs", dest="job", metavar="JOB", required=True
    )
    for module in (ingestion, warehousing, learning, reporting):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"forgelens {args.job}")
    try:
        with temporary_steps(spark):
            args.run(spark, args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
