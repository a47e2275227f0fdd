"""Per-repository activity metrics: commit volume, commit delays and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    lower,
    sqrt,
    unix_date,
    when,
)

from forgelens import entities
from forgelens.functions.times import day_of, hours_between, descending_time_key
from forgelens.operators.keys import first_per_key
from forgelens.operators.ordered import exact_percentile, rank_values


def commits_per_day(docs: DataFrame) -> DataFrame:
    """Count distinct ``commits`` per repository and committer ``day``, excluding commits with a null date."""
    dated_commits = entities.deduplicate_repository_commits(
        docs, day=day_of("commit.committer.date")
    ).filter(isnotnull("day"))
    return dated_commits.groupBy("repo", "day").agg(count("*").alias("commits"))


def detect_volume_spikes(
    docs: DataFrame, baseline_days: int = 28, z_threshold: int = 3, min_commits: int = 5
) -> DataFrame:
    """Find days when a repository's commit count is over ``z_threshold`` standard deviations above its trailing mean.

    Days without commits count as zero. The comparison uses integer arithmetic, so rounding cannot
    misclassify a day that is exactly on the threshold.
    """
    day_window = Window.partitionBy("repo").orderBy(unix_date("day"))
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    commits = col("commits").cast("decimal(13, 0)")
    total, sum_of_squares = (
        coalesce(F.sum(value).over(baseline_window), lit(0))
        for value in (commits, commits * commits)
    )
    daily_stats = commits_per_day(docs).withColumns(
        {
            "age": datediff("day", F.min("day").over(day_window)),
            "total": total,
            "squares": sum_of_squares,
        }
    )
    # Scale the deviation from the mean by baseline_days and the variance by its square to avoid division.
    scaled_deviation = commits * baseline_days - col("total")
    scaled_variance = col("squares") * baseline_days - col("total") * col("total")
    eligible_days = daily_stats.filter(
        (col("age") >= baseline_days) & (col("commits") >= min_commits)
    )
    return eligible_days.filter(
        (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    ).select(
        "repo",
        "day",
        "commits",
        (col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
    )


def summarize_commit_delays(docs: DataFrame) -> DataFrame:
    """Summarize the delay between author date and committer date for each repository."""
    delay = col("delay")
    commits = entities.deduplicate_commits(
        docs,
        delay=hours_between(col("commit.author.date"), col("commit.committer.date")),
    )
    delay_conditions = {
        "undated": delay.isNull(),
        "negative": delay < 0,
        "immediate": delay == 0,
        "delayed": delay > 0,
    }
    classified_commits = commits.select(
        "repo",
        coalesce(
            *(when(condition, kind) for kind, condition in delay_conditions.items())
        ).alias("kind"),
        when(delay > 0, delay).alias("hours"),
    )
    return (
        rank_values(classified_commits, ["repo", "kind"], "hours", chunk_width=1)
        .groupBy("repo")
        .agg(
            F.sum("copies").alias("commits"),
            *(
                F.sum(when(col("kind") == kind, col("copies")).otherwise(0)).alias(kind)
                for kind in delay_conditions
            ),
            exact_percentile("hours", 0.5).alias("p50_hours"),
            exact_percentile("hours", 0.9).alias("p90_hours"),
        )
    )


def build_repository_scorecard(
    commit_docs: DataFrame, issue_docs: DataFrame, repo_docs: DataFrame
) -> DataFrame:
    """Return one summary row per lowercased repository name found in any of the three feeds."""
    repo_key = lower("repo").alias("repo")
    commit_stats = (
        entities.deduplicate_commits(
            commit_docs,
            committer_id="committer.id",
            committed_at="commit.committer.date",
        )
        .groupBy(repo_key)
        .agg(
            count("*").alias("commits"),
            count_distinct("committer_id").alias("committers"),
            F.max("committed_at").alias("last_commit_at"),
        )
    )
    issue_stats = (
        entities.get_latest_revisions(issue_docs, "repo", "state")
        .groupBy(repo_key)
        .agg(*entities.state_counts())
    )
    repo_snapshots = repo_docs.selectExpr(
        "lower(full_name) AS repo", "id AS repo_id", "private", "fetched_at"
    )
    latest_by_id = first_per_key(
        repo_snapshots, ["repo_id"], [descending_time_key("fetched_at")]
    )
    repo_metadata = first_per_key(
        latest_by_id, ["repo"], [descending_time_key("fetched_at"), "repo_id"]
    ).drop("fetched_at")
    scorecard = repo_metadata.join(commit_stats, "repo", "full").join(
        issue_stats, "repo", "full"
    )
    return scorecard.fillna(
        0, ["commits", "committers", "open_issues", "closed_issues"]
    )
