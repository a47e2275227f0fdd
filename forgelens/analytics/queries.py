"""Entry points for running reports on the archive. Dates default to the year of activity it covers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelens.analytics import (
    activity,
    backlog,
    contributors,
    forks,
    history,
    identities,
    issue_events,
    sketches,
)
from forgelens.functions.times import DateRange
from forgelens.sources.archive import ACTIVITY_RANGE, read_dataset
from forgelens.sources.store import Store


def issue_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each issue revision's labels into rows, keeping unlabelled revisions."""
    return issue_events.explode_labels(read_dataset(spark, data_dir, "issue_docs"))


def issue_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each label was added to or removed from each issue."""
    return issue_events.label_changes(read_dataset(spark, data_dir, "issue_docs"))


def issue_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each issue's revisions into periods of unchanged state, flagging reopenings."""
    return issue_events.state_periods(read_dataset(spark, data_dir, "issue_docs"))


def weekly_issue_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues opened, closed and reopened per repository and week."""
    return issue_events.weekly_flow(read_dataset(spark, data_dir, "issue_docs"))


def open_issue_backlog(
    spark: SparkSession, data_dir: str, dates: DateRange = ACTIVITY_RANGE
) -> DataFrame:
    """Count open and closed issues per repository and day."""
    return backlog.daily_backlog(read_dataset(spark, data_dir, "issue_docs"), dates)


def label_backlog(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 8, 1),
    last_month: date = date(2024, 7, 1),
) -> DataFrame:
    """Count each label's open issues at the start of every month."""
    return backlog.monthly_label_backlog(
        read_dataset(spark, data_dir, "issue_docs"), first_month, last_month
    )


def open_issue_ageing(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 30)
) -> DataFrame:
    """Bucket each repository's open issues by age, with stale and unanswered counts."""
    return backlog.count_open_issues_by_age(
        read_dataset(spark, data_dir, "issue_docs"), cutoff
    )


def issue_close_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of issue close time for each repository."""
    return backlog.close_time_summary(read_dataset(spark, data_dir, "issue_docs"))


def monthly_top_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three human committers per repository and month, including ties."""
    return contributors.rank_monthly_committers(
        read_dataset(spark, data_dir, "commit_docs")
    )


def committer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's commits are among its top human committers."""
    return contributors.compute_commit_concentration(
        read_dataset(spark, data_dir, "commit_docs")
    )


def author_committer_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's commits as author and as committer, per repository."""
    return contributors.count_commits_by_role(
        read_dataset(spark, data_dir, "commit_docs")
    )


def commit_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up commits by committer class at three levels, including classes excluded from the leaderboard."""
    return contributors.committer_class_rollup(
        read_dataset(spark, data_dir, "commit_docs")
    )


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each repository's monthly cohorts of new authors."""
    return contributors.compute_cohort_retention(
        read_dataset(spark, data_dir, "commit_docs")
    )


def rolling_active_authors(
    spark: SparkSession, data_dir: str, dates: DateRange = ACTIVITY_RANGE
) -> DataFrame:
    """Count each owner's distinct authors and commits over the trailing 30 days, for every day."""
    return contributors.count_rolling_authors(
        read_dataset(spark, data_dir, "commit_docs"), dates
    )


def committer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by PageRank on the author-to-committer graph to highlight maintainers."""
    return contributors.compute_committer_pagerank(
        read_dataset(spark, data_dir, "commit_docs")
    )


def account_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's login history to identify stale rows in the insert-only users table."""
    return identities.build_login_history(read_dataset(spark, data_dir, "commit_docs"))


def author_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve emails and accounts into identities so that unlinked commits can be attributed."""
    return identities.resolve_identities(read_dataset(spark, data_dir, "commit_docs"))


def commit_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily commit spikes against each repository's trailing four-week baseline; spikes distort forecasts."""
    return activity.detect_volume_spikes(read_dataset(spark, data_dir, "commit_docs"))


def commit_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between author date and committer date for each repository."""
    return activity.summarize_commit_delays(
        read_dataset(spark, data_dir, "commit_docs")
    )


def repository_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each repository's metadata with its commit and issue metrics."""
    return activity.build_repository_scorecard(
        *(
            read_dataset(spark, data_dir, f"{kind}_docs")
            for kind in ("commit", "issue", "repo")
        )
    )


def commit_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parent commits that were never ingested so that they can be backfilled."""
    return history.find_missing_parents(read_dataset(spark, data_dir, "commit_docs"))


def first_parent_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commit's first-parent depth, giving an ordering that does not rely on timestamps."""
    return history.first_parent_depths(read_dataset(spark, data_dir, "commit_docs"))


def commits_reachable_from_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each commit as mainline, merged or unreachable from its repository's latest commit."""
    return history.reachability_from_head(read_dataset(spark, data_dir, "commit_docs"))


def repositories_sharing_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs with shared commits and report how the commits table attributes those commits."""
    return forks.compute_commit_overlap(read_dataset(spark, data_dir, "commit_docs"))


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert author sketches per repository and month, then estimate distinct authors at every rollup level."""
    store = Store.scratch(spark)
    sketches.upsert_author_sketches(store, read_dataset(spark, data_dir, "commit_docs"))
    return sketches.estimate_distinct_authors(store)


def approx_close_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate issue close time percentiles per label using bounded memory."""
    return sketches.estimate_close_time_percentiles(
        read_dataset(spark, data_dir, "issue_docs")
    )


def approx_heavy_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts in the raw commit feed using bounded memory."""
    return sketches.find_frequent_committers(
        read_dataset(spark, data_dir, "commit_docs")
    )
