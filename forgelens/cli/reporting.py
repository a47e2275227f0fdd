"""Subcommands that run streaming jobs, named queries, and SQL on stored tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from forgelens.catalog import discover_queries
from forgelens.cli.options import DATA_DIR, OUT, WAREHOUSE, CommandGroup, option
from forgelens.functions.times import DateRange
from forgelens.sources.store import Store, Table
from forgelens.streaming import commits, issues
from forgelens.warehouse.models import LEADERBOARD

commands = CommandGroup()

_STREAMS = {
    "land-commits": commits.land_commits,
    "load-commits": commits.load_commits,
    "validate-batches": commits.validate_batches,
    "daily-commit-counts": commits.count_daily_commits,
    "top-committers": commits.rank_committers,
    "commit-sessions": commits.build_sessions,
    "issue-snapshots": issues.maintain_snapshots,
    "open-issue-counts": issues.count_open_issues,
    "issue-transitions": issues.emit_transitions,
}
_SHOW = option(
    "--show",
    type=int,
    default=20,
    metavar="ROWS",
    help="how many rows to print (default: %(default)s)",
)


@commands.command(
    option("name", choices=_STREAMS),
    option(
        "--inbox",
        required=True,
        help="the folder in which Parquet files of documents arrive",
    ),
    OUT,
    option(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as every '1 minute' (default: catch up and stop)",
    ),
    option(
        "--partitions",
        type=int,
        default=0,
        help="the partitions of a new job's state (default: one per core)",
    ),
    option(
        "--today",
        type=date.fromisoformat,
        help="the last date of issue-snapshots (default: the clock's, in UTC)",
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Start a streaming job, or resume it from the checkpoint stored with its output."""
    job = _STREAMS[args.name]
    if job is issues.maintain_snapshots:
        job = job.configured(
            dates=DateRange.ending(args.today or datetime.now(UTC).date())
        )
    job.start(
        args.inbox, Store(spark, args.out), args.every, args.partitions
    ).awaitTermination()


@commands.command(
    option(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    ),
    DATA_DIR,
    option("--out", help="also store the whole result here, as a table of that name"),
    _SHOW,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query or report on an archive."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.out:
        with Store(spark, args.out).transaction() as txn:
            result_df = txn.replace(Table(args.name), result_df).read()
    result_df.show(args.show)


@commands.command(WAREHOUSE, option("statement"), _SHOW)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL with a temp view for each stored table, and for the leaderboard if its source tables exist."""
    warehouse = Store(spark, args.warehouse)
    table_names = warehouse.table_names()
    if all(source.name in table_names for source in LEADERBOARD.sources):
        LEADERBOARD.create_view(warehouse)
    for name in table_names:
        warehouse.read(name).createOrReplaceTempView(name)
    spark.sql(args.statement).show(args.show, truncate=False)
