"""Subcommands that collect, validate, compact and flatten raw feeds."""

from __future__ import annotations

import json
from argparse import Namespace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelens.cli.options import (
    FEED_FOLDER,
    OUT,
    CommandGroup,
    mutually_exclusive,
    option,
)
from forgelens.collection import collector
from forgelens.collection.compaction import compact_commit_feed
from forgelens.collection.endpoints import FEEDS
from forgelens.exploration import flat_tables
from forgelens.functions.times import TimeWindow
from forgelens.operators.frames import create_small_df
from forgelens.plans.refresh import Refresh
from forgelens.quality import required_keys
from forgelens.sources.archive import RESPONSES_SCHEMA
from forgelens.sources.feeds import LOADED_SUFFIX, read_feed
from forgelens.sources.pages import LivePages, PageSource, RecordedPages
from forgelens.sources.rest import TOKEN_ENV_VAR, RestClient, environment_token
from forgelens.sources.store import Store

commands = CommandGroup()

_COLLECTION_OPTIONS = (
    mutually_exclusive(
        option(
            "--repos",
            nargs="+",
            metavar="OWNER/NAME",
            help="the repositories to collect",
        ),
        option("--repo-file", help="a text file with one owner/name per line"),
    ),
    option("--api-url", required=True, help="the root of the host's REST service"),
    mutually_exclusive(
        option(
            "--journal",
            help="ask the live service and log its answers here; the same folder resumes a stop",
        ),
        option(
            "--recorded", help="read the answers from this Parquet recording instead"
        ),
    ),
    option(
        "--since",
        type=date.fromisoformat,
        help="the window's first date (default: three days ago)",
    ),
    option(
        "--until",
        type=date.fromisoformat,
        help="the date at whose 00:00 the window ends (default: now)",
    ),
    option(
        "--num-days",
        type=int,
        help="this many whole days before today, whatever --since and --until say",
    ),
    option(
        "--now",
        type=datetime.fromisoformat,
        help="the time to take as now (default: the clock, in UTC)",
    ),
    option(
        "--token-variable",
        default=TOKEN_ENV_VAR,
        help="the executors' variable with the bearer token",
    ),
    option(
        "--headers",
        type=json.loads,
        default={},
        help="further request headers, as a JSON object",
    ),
    option(
        "--requests-per-hour",
        type=float,
        default=RestClient.requests_per_hour,
        help="the host's rate limit",
    ),
    option(
        "--workers",
        type=int,
        default=LivePages.workers,
        help="the tasks that share that limit",
    ),
)
_SUITE = option(
    "--suite",
    default="commits",
    help="commits, repositories, or the path of a .json suite",
)


@commands.command(
    option("--feed", required=True, choices=FEEDS), *_COLLECTION_OPTIONS, OUT
)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Fetch one feed for the repositories and write it as JSON Lines, overwriting the existing feed."""
    collector.collect(
        FEEDS[args.feed], *_resolve_collection_args(spark, args), Store(spark, args.out)
    )


@commands.command(
    *_COLLECTION_OPTIONS,
    option(
        "--raw-zone", required=True, help="the folder that gets a subfolder per feed"
    ),
)
def collect_all(spark: SparkSession, args: Namespace) -> None:
    """Collect commits, issues and repositories, and print the counts for each feed."""
    collector.collect_all(*_resolve_collection_args(spark, args), args.raw_zone).show()


@commands.command(
    option("result", choices=["leaderboard", "issue-backlog"]),
    *_COLLECTION_OPTIONS,
    option(
        "--project", required=True, help="the folder of the raw feeds and the warehouse"
    ),
    option(
        "--run-id",
        required=True,
        help="a name for this run; giving it again resumes the run",
    ),
    option("--stop-after", metavar="STAGE", help="stop once this stage is done"),
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from collection to the leaderboard or issue backlog, skipping completed stages."""
    pipeline = Refresh(
        args.project, args.run_id, *_resolve_collection_args(spark, args)
    )
    (pipeline.leaderboard if args.result == "leaderboard" else pipeline.issue_backlog)(
        args.stop_after
    )


@commands.command(FEED_FOLDER, _SUITE, OUT)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Check a feed for the suite's required keys, store the report, and fail unless all checks pass."""
    suite = required_keys.ValidationSuite.load(args.suite)
    required_keys.validate_feed(
        spark, args.folder, suite, Store(spark, args.out)
    ).require()


@commands.command(
    FEED_FOLDER,
    option(
        "--files",
        nargs="+",
        required=True,
        help="the changed files; those that are no batch are skipped",
    ),
    option(
        "--prefix", help="the feed's folder as those paths spell it (default: --folder)"
    ),
    _SUITE,
    OUT,
)
def validate_files(spark: SparkSession, args: Namespace) -> None:
    """Run the same checks as validate on the listed files only."""
    suite = required_keys.ValidationSuite.load(args.suite)
    prefix = (args.prefix or args.folder).rstrip("/") + "/"
    required_keys.validate_files(
        spark, args.folder, suite, Store(spark, args.out), args.files, prefix
    ).require()


@commands.command(FEED_FOLDER, OUT)
def compact_feed(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of a commit feed."""
    compact_commit_feed(
        read_feed(spark, args.folder, LOADED_SUFFIX), Store(spark, args.out)
    )


@commands.command(
    FEED_FOLDER,
    option("--suffix", default=LOADED_SUFFIX, help="how the files' names end"),
    OUT,
)
def flatten_feed(spark: SparkSession, args: Namespace) -> None:
    """Flatten a feed into the flat_documents table, with inferred types and a dotted column per nested field."""
    flat_tables.flatten_feed(Store(spark, args.out), args.folder, args.suffix)


def _resolve_collection_args(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, TimeWindow, PageSource]:
    """Build the repository list, time window and page source from the collection options."""
    if args.repos:
        repo_list = create_small_df(
            spark, [(name,) for name in args.repos], "line string"
        )
    else:
        repo_list = spark.read.text(args.repo_file).toDF("line")
    now = args.now or datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    if args.recorded:
        source = RecordedPages(
            args.api_url, spark.read.schema(RESPONSES_SCHEMA).parquet(args.recorded)
        )
    else:
        token_provider = partial(environment_token, args.token_variable)
        client = RestClient(
            args.api_url, token_provider, args.headers, args.requests_per_hour
        )
        source = LivePages(client, Store(spark, args.journal), args.workers)
        now = source.started_at(now)
    return (
        repo_list,
        TimeWindow.resolve(now, args.since, args.until, args.num_days),
        source,
    )
