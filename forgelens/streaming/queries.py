"""Queries that replay each streaming job over the archive, restarting after every batch, and return its output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from forgelens.entities import ROLES
from forgelens.functions.documents import STRICT_JSON, build_string_schema
from forgelens.functions.times import DateRange
from forgelens.session import with_full_parallelism
from forgelens.sources.archive import ACTIVITY_RANGE, read_dataset
from forgelens.sources.feeds import read_landed
from forgelens.sources.store import Store
from forgelens.streaming import commits, issues
from forgelens.streaming.replay import replay
from forgelens.streaming.runner import StreamJob
from forgelens.warehouse.deliveries import load_documents
from forgelens.warehouse.tables import COMMITS, USERS


def stream_land_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land streamed commits as JSON lines partitioned by day, and read them back."""
    with with_full_parallelism(spark):
        feed = _run_replay(spark, data_dir, commits.land_commits)
    doc = from_json(
        "data",
        build_string_schema(["repo", "sha", "fetched_at", "commit.message"]),
        STRICT_JSON,
    )
    fetched_at = col("doc.fetched_at").cast("timestamp_ntz").alias("fetched_at")
    landed = read_landed(spark, feed.root).withColumn("doc", doc)
    return landed.select("day", "doc.repo", "doc.sha", fetched_at, "doc.commit.message")


def stream_load_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the commits and users tables from a stream, and return each commit with its author and committer logins."""
    warehouse = _run_replay(spark, data_dir, commits.load_commits)
    enriched = warehouse.read(COMMITS)
    users = warehouse.read(USERS)
    for role in ROLES:
        enriched = enriched.join(
            users.selectExpr(f"id AS {role}_id", f"login AS {role}_login"),
            f"{role}_id",
            "left",
        )
    return enriched.select(*COMMITS.columns, "author_login", "committer_login")


def stream_validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily commit file's required keys as its lines arrive."""
    return _run_replay(spark, data_dir, commits.validate_batches).read(
        commits.BATCH_VALIDATION_RESULTS
    )


def stream_daily_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct streamed commits per repository and day, with late arrivals counted separately."""
    return _run_replay(spark, data_dir, commits.count_daily_commits).read(
        commits.DAILY_COMMIT_COUNTS
    )


def stream_top_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users table, then update the leaderboard from a stream of commits."""
    warehouse = Store.scratch(spark)
    load_documents(warehouse, read_dataset(spark, data_dir, "commit_docs"), [USERS])
    replay(commits.rank_committers, warehouse, data_dir)
    return warehouse.read(commits.LIVE_LEADERBOARD)


def stream_commit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed commits by repository and committer."""
    return (
        _run_replay(spark, data_dir, commits.build_sessions)
        .read(commits.COMMIT_SESSIONS)
        .drop("day")
    )


def stream_daily_issue_snapshots(
    spark: SparkSession, data_dir: str, today: date = ACTIVITY_RANGE.last
) -> DataFrame:
    """Maintain recent daily issue snapshots, handling late and out-of-order revisions."""
    job = issues.maintain_snapshots.configured(dates=DateRange.ending(today))
    return _run_replay(spark, data_dir, job).read(issues.LIVE_DAILY_ISSUES)


def stream_open_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of open and closed issues per repository."""
    return _run_replay(spark, data_dir, issues.count_open_issues).read(
        issues.ISSUE_COUNTS
    )


def stream_issue_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one event when an issue first appears in the stream or changes state."""
    return _run_replay(spark, data_dir, issues.emit_transitions).read(
        issues.ISSUE_TRANSITIONS
    )


def _run_replay(spark: SparkSession, data_dir: str, job: StreamJob) -> Store:
    store = Store.scratch(spark)
    replay(job, store, data_dir)
    return store
