"""Streaming jobs over commit documents and raw commit lines.

Jobs that deduplicate by keeping the first record treat stream order as arrival order. No batch scans a full
output table: running counts live in Spark's state store, and date-partitioned tables are read and overwritten by day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from forgelens.functions.documents import KEEP_NULLS
from forgelens.functions.times import LOOKBACK_DAYS, DateRange, day_of, time_bucket
from forgelens.operators.frames import union_by_name
from forgelens.quality.required_keys import ValidationSuite, check_batches
from forgelens.session import materialize, materialize_with_metrics
from forgelens.sources.feeds import day_partition_value
from forgelens.sources.files import repartition_for_write
from forgelens.sources.store import Store, Table, Transaction
from forgelens.streaming.runner import (
    TotalsAggregation,
    deduplicate_stream,
    checkpoint_location,
    stream_job,
    write_batches,
)
from forgelens.warehouse.deliveries import load_documents
from forgelens.warehouse.models import LEADERBOARD, count_human_commits
from forgelens.warehouse.tables import COMMITS, USERS

BATCH_VALIDATION_RESULTS = Table(
    "batch_verdicts",
    "path string, records bigint, unreadable bigint, missing_keys array<string>, passed boolean",
    key=("path",),
)
DAILY_COMMIT_COUNTS = Table(
    "daily_commit_counts",
    "repo string, day date, commits bigint, late_commits bigint",
    key=("repo", "day"),
    partition_by="day",
)
QUARANTINED_COMMITS = Table(
    "commits_set_aside",
    "repo string, sha string, day date, fetched_at timestamp_ntz, reason string",
)
LIVE_LEADERBOARD = Table(
    "live_top_committers", LEADERBOARD.table.schema, LEADERBOARD.table.key
)
# day is the session's start date.
COMMIT_SESSIONS = Table(
    "commit_sessions",
    """repo string, committer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, commits bigint,
    day date""",
    key=("repo", "committer_id", "session_start"),
    partition_by="day",
)

_MAX_SESSION_SPAN_KEY = "most_midnights_in_a_session"
_DELIVERY_COLUMNS = ("sha", "repo", "fetched_at")
_LOSSLESS_JSON_OPTIONS = {
    **KEEP_NULLS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@stream_job("commit_docs")
def land_commits(docs: DataFrame, feed: Store) -> DataStreamWriter:
    """Append documents as JSON lines partitioned by committer date. The file sink's log ensures exactly-once output."""
    day = day_partition_value(day_of("commit.committer.date"))
    lines = docs.select(
        day.alias("day"), to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("data")
    )
    writer = (
        repartition_for_write(lines, "day")
        .writeStream.format("text")
        .partitionBy("day")
    )
    return writer.options(
        path=feed.root, checkpointLocation=checkpoint_location(feed, "land_commits")
    )


@stream_job(
    "commit_docs",
    *_DELIVERY_COLUMNS,
    "node_id",
    "commit.author.date",
    "author",
    "committer",
)
def load_commits(docs: DataFrame, warehouse: Store) -> DataStreamWriter:
    """Insert new commits and accounts into their tables in a single transaction."""
    return write_batches(
        docs,
        warehouse,
        "load_commits",
        lambda txn, batch, _: load_documents(txn, batch, [COMMITS, USERS]),
    )


@stream_job("commit_lines")
def validate_batches(lines: DataFrame, reports: Store) -> DataStreamWriter:
    """Maintain each daily file's required-key validation result. A late line can make a failing day pass."""
    suite = ValidationSuite.load("commits")
    results = check_batches(
        lines.filter(suite.covers(col("path"))), suite.required_keys
    )
    return write_batches(
        results,
        reports,
        "validate_batches",
        lambda txn, batch, _: txn.upsert(BATCH_VALIDATION_RESULTS, batch),
    )


@stream_job("commit_docs", *_DELIVERY_COLUMNS, "commit.committer.date")
def count_daily_commits(
    docs: DataFrame, warehouse: Store, lookback_days: int = LOOKBACK_DAYS
) -> DataStreamWriter:
    """Count distinct commits per repository and day, with arrivals after the lookback window counted separately.

    Late and undated commits are also written to `QUARANTINED_COMMITS`.
    """
    is_late = datediff(day_of("fetched_at"), "day") > lookback_days

    def process_batch(txn: Transaction, batch: DataFrame, _: int) -> None:
        commits, metrics = materialize_with_metrics(
            batch, days=collect_set(col("day").cast("string"))
        )
        reason = when(isnull("day"), "undated").when(is_late, "late")
        txn.append(
            QUARANTINED_COMMITS,
            commits.withColumn("reason", reason).filter(isnotnull("reason")),
        )
        grouped = commits.dropna().groupBy("repo", "day")
        batch_counts = grouped.agg(
            count_if(~is_late).alias("commits"), count_if(is_late).alias("late_commits")
        )
        combined_counts = batch_counts.unionByName(
            txn.read(DAILY_COMMIT_COUNTS, partitions=metrics["days"])
        )
        agg_exprs = (F.sum(name).alias(name) for name in ("commits", "late_commits"))
        txn.replace_partitions(
            DAILY_COMMIT_COUNTS, combined_counts.groupBy("repo", "day").agg(*agg_exprs)
        )

    commit_days = docs.select(
        "repo", "sha", "fetched_at", day_of("commit.committer.date").alias("day")
    )
    deduplicated = deduplicate_stream(commit_days, ["sha", "repo"], ["fetched_at"])
    return write_batches(deduplicated, warehouse, "count_daily_commits", process_batch)


@stream_job("commit_docs", *_DELIVERY_COLUMNS, "committer.id")
def rank_committers(docs: DataFrame, warehouse: Store) -> DataStreamWriter:
    """Add new commits to the leaderboard, looking up each committer's login in the users table."""

    def process_batch(txn: Transaction, batch: DataFrame, _: int) -> DataFrame:
        commits = materialize(batch)
        return count_human_commits(
            commits,
            txn.read(USERS.name, among=commits.selectExpr("committer_id AS id")),
        )

    def sum_deltas(deltas: DataFrame, store: Store) -> DataStreamWriter:
        counts = deltas.groupBy(*LIVE_LEADERBOARD.key).agg(
            F.sum("count").alias("count")
        )
        return write_batches(
            counts,
            store,
            "leaderboard",
            lambda txn, batch, _: txn.upsert(LIVE_LEADERBOARD, batch),
        )

    events = docs.select(
        "sha",
        "repo",
        "fetched_at",
        col("committer.id").cast("string").alias("committer_id"),
    )
    deduplicated = deduplicate_stream(events, ["sha"], ["fetched_at", "repo"])
    return write_batches(
        deduplicated,
        warehouse,
        "rank_committers",
        process_batch,
        TotalsAggregation(LIVE_LEADERBOARD.schema, sum_deltas),
    )


@stream_job("commit_docs", *_DELIVERY_COLUMNS, "committer.id", "commit.committer.date")
def build_sessions(
    docs: DataFrame, warehouse: Store, gap_minutes: int = 30
) -> DataStreamWriter:
    """Sessionize commits by repository and committer. A gap longer than ``gap_minutes`` starts a new session.

    A late commit can extend a session or bridge two sessions, in which case the merged session replaces both.
    """
    keys = ["repo", "committer_id"]
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("commits").alias("commits"),
    ]

    def process_batch(txn: Transaction, batch: DataFrame, _: int) -> None:
        # Commits in the same gap-sized time bucket always share a session. Pre-aggregating them limits the
        # window below to one new row per bucket, even for very active committers.
        events = batch.withColumns(
            {"session_start": col("at"), "session_end": col("at"), "commits": lit(1)}
        )
        buckets = events.groupBy(
            *keys, time_bucket(col("at"), gap_minutes * 60).alias("slot")
        ).agg(*agg_exprs)
        gap = make_dt_interval(mins=lit(gap_minutes))
        date_bounds = array(col("session_start") - gap, col("session_end") + gap).cast(
            "array<date>"
        )
        buckets, metrics = materialize_with_metrics(
            buckets, reaches=collect_set(date_bounds.cast("array<string>"))
        )

        # Look back by the longest session span so far to find every stored session that a bucket could merge with.
        max_span_days = txn.note(_MAX_SESSION_SPAN_KEY, 0)
        days = set()
        for start, end in (
            map(date.fromisoformat, bounds) for bounds in metrics["reaches"]
        ):
            days.update(DateRange(start - timedelta(days=max_span_days), end).days())
        intervals = _assign_session_ids(
            union_by_name([buckets, txn.read(COMMIT_SESSIONS, partitions=days)]),
            keys,
            gap_minutes,
        )
        sessions = (
            intervals.groupBy(*keys, "session")
            .agg(*agg_exprs)
            .withColumn("day", day_of("session_start"))
        )
        max_span_expr = F.max(datediff(day_of("session_end"), "day"))
        result = txn.replace_partitions(
            COMMIT_SESSIONS, sessions, also=days, midnights=max_span_expr
        )
        txn.set_note(
            _MAX_SESSION_SPAN_KEY, max(max_span_days, result.measures["midnights"] or 0)
        )

    events = docs.selectExpr(
        "sha", "repo", "committer.id AS committer_id", "commit.committer.date AS at"
    ).dropna()
    return write_batches(
        deduplicate_stream(events, events.columns),
        warehouse,
        "build_sessions",
        process_batch,
    )


def _assign_session_ids(
    intervals: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Assign the same ``session`` ID to consecutive intervals that are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") - previous_end > make_dt_interval(
        mins=lit(gap_minutes)
    )
    return intervals.withColumn("after_gap", is_new_session).withColumn(
        "session", count_if("after_gap").over(window)
    )
