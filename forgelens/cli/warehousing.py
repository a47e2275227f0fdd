"""Subcommands that create, load, derive and maintain warehouse tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from forgelens.cli.options import (
    COMMIT,
    DOCUMENTS,
    FEED_FOLDER,
    WAREHOUSE,
    CommandGroup,
    mutually_exclusive,
    option,
)
from forgelens.functions.times import LOOKBACK_DAYS, DateRange
from forgelens.quality.required_keys import ValidationSuite
from forgelens.sources.archive import SCHEMAS
from forgelens.sources.feeds import read_feed
from forgelens.sources.publishing import publish_table
from forgelens.sources.store import Store
from forgelens.warehouse.deliveries import load_batches
from forgelens.warehouse.loader import load_feed, load_passing_batches
from forgelens.warehouse.merges import merge_current_issues, merge_repositories
from forgelens.warehouse.models import LEADERBOARD, LEADERBOARD_TESTS, run_tests
from forgelens.warehouse.snapshots import repair_daily_snapshots, store_daily_snapshots
from forgelens.warehouse.sql_loader import SqlScript, load_with_scripts
from forgelens.warehouse.tables import COMMITS, ISSUES, USERS, init_warehouse
from forgelens.warehouse.transforms import TRANSFORMS

commands = CommandGroup()


@commands.command(WAREHOUSE, COMMIT)
def init(spark: SparkSession, args: Namespace) -> None:
    """Recreate commits, users, issues and daily_issues as empty tables."""
    init_warehouse(Store(spark, args.warehouse), args.commit)


@commands.command(
    WAREHOUSE,
    FEED_FOLDER,
    mutually_exclusive(
        option(
            "--transforms", nargs="+", choices=TRANSFORMS, help="the tables to fill"
        ),
        option(
            "--scripts",
            nargs="+",
            type=Path,
            metavar="TABLE.sql",
            help="your own Spark SQL, run in order",
        ),
    ),
    option(
        "--parameters",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="what :NAME stands for in the scripts",
    ),
    COMMIT,
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Stage a raw feed once and load it into the target tables atomically."""
    warehouse = Store(spark, args.warehouse)
    if args.scripts:
        parameters = dict(pair.partition("=")[::2] for pair in args.parameters)
        load_with_scripts(
            warehouse,
            args.folder,
            [SqlScript.read(path) for path in args.scripts],
            args.commit,
            parameters,
        )
    else:
        load_feed(
            warehouse,
            args.folder,
            [TRANSFORMS[name] for name in args.transforms],
            args.commit,
        )


@commands.command(
    WAREHOUSE,
    FEED_FOLDER,
    option("--transforms", nargs="+", choices=TRANSFORMS, default=["commits", "users"]),
    option("--suite", default="commits", help="commits, or the path of a .json suite"),
)
def gated_load(spark: SparkSession, args: Namespace) -> None:
    """Load the daily files that pass required-key validation, and skip those that fail."""
    suite = ValidationSuite.load(args.suite)
    transforms = [TRANSFORMS[name] for name in args.transforms]
    batches = read_feed(spark, args.folder, empty_files=True).filter(
        suite.covers(col("path"))
    )
    load_passing_batches(
        Store(spark, args.warehouse), batches, suite.required_keys, transforms
    )


@commands.command(
    option("kind", choices=["commits", "issues"]),
    WAREHOUSE,
    DOCUMENTS,
    option(
        "--batch",
        type=int,
        required=True,
        help="the batch's number; a completed one is skipped",
    ),
)
def load_batch(spark: SparkSession, args: Namespace) -> None:
    """Insert new commits and users, or new issue revisions, from one batch of typed documents."""
    dataset, tables = (
        ("commit_docs", [COMMITS, USERS])
        if args.kind == "commits"
        else ("issue_docs", [ISSUES])
    )
    docs = spark.read.schema(SCHEMAS[dataset]).parquet(args.documents)
    load_batches(Store(spark, args.warehouse), {args.batch: docs}, tables)


@commands.command(
    option("kind", choices=["issues", "repositories"]),
    WAREHOUSE,
    DOCUMENTS,
    option(
        "--batch",
        type=int,
        default=0,
        help="the number to record with the issues that the batch changes",
    ),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge typed documents into the current issues table or the repositories table."""
    warehouse = Store(spark, args.warehouse)
    if args.kind == "issues":
        merge_current_issues(
            warehouse,
            spark.read.schema(SCHEMAS["issue_docs"]).parquet(args.documents),
            args.batch,
        )
    else:
        merge_repositories(
            warehouse, spark.read.schema(SCHEMAS["repo_docs"]).parquet(args.documents)
        )


@commands.command(
    WAREHOUSE,
    option(
        "--today",
        type=date.fromisoformat,
        help="the last date (default: the clock's, in UTC)",
    ),
    option(
        "--num-days",
        type=int,
        default=LOOKBACK_DAYS,
        help="how many dates before it (default: %(default)s)",
    ),
    option(
        "--repair",
        action="store_true",
        help="also replace the rows that late revisions have superseded",
    ),
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Store daily issue snapshots for today and the lookback window."""
    warehouse = Store(spark, args.warehouse)
    today = args.today or datetime.now(UTC).date()
    if args.repair:
        repair_daily_snapshots(warehouse, DateRange.ending(today, args.num_days))
    else:
        store_daily_snapshots(warehouse, today, args.num_days)


@commands.command(WAREHOUSE)
def leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the top_committers table from the stored commits and users."""
    LEADERBOARD.save_as_table(Store(spark, args.warehouse))


@commands.command(WAREHOUSE)
def test_models(spark: SparkSession, args: Namespace) -> None:
    """Run the leaderboard's data tests, store the violations, and fail if there are any."""
    run_tests(Store(spark, args.warehouse), LEADERBOARD_TESTS).require()


@commands.command(
    WAREHOUSE,
    option("table"),
    option(
        "--to", required=True, help="a new folder, or one that an earlier export made"
    ),
    option("--format", default="parquet", choices=["parquet", "orc", "json"]),
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a table's current rows as plain files for tools that cannot read the store."""
    publish_table(Store(spark, args.warehouse), args.table, args.to, args.format)


@commands.command(WAREHOUSE, option("tables", nargs="+"))
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table's small files from incremental loads into a few large files."""
    with Store(spark, args.warehouse).transaction() as txn:
        for name in args.tables:
            txn.compact(name)


@commands.command(
    option("store", help="the folder of a warehouse, landed feed or model")
)
def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List folders that contain only superseded or uncommitted data, without deleting them."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)
