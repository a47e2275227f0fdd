"""Data quality checks and reports that run on the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    posexplode,
    replace,
)

from forgelens import entities
from forgelens.collection.endpoints import COMMIT_FEED, ISSUE_FEED, Feed
from forgelens.functions.documents import parse_documents, build_string_schema
from forgelens.functions.names import batch_date
from forgelens.functions.times import LOOKBACK_DAYS, day_of, leading_date, month_of
from forgelens.operators.frames import union_by_name
from forgelens.quality.constraints import measure_completeness, find_key_violations
from forgelens.quality.required_keys import (
    ValidationSuite,
    validate_feed,
    validate_files,
)
from forgelens.sources.archive import read_dataset
from forgelens.sources.feeds import LOADED_SUFFIX, locate_feed, read_feed
from forgelens.sources.store import Store

# Commit fields that the warehouse, leaderboard and forecast depend on.
MONITORED_FIELDS = (
    "node_id",
    "commit.author.date",
    "commit.committer.date",
    "author.id",
    "committer.id",
    "committer.login",
    "committer.type",
    "committer.user_view_type",
    "parents",
)


def validate_commit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every daily commit file for the required keys. Return the report even if validation fails."""
    feed_path = locate_feed(spark, data_dir, "commits")
    return validate_feed(
        spark, feed_path, ValidationSuite.load("commits"), Store.scratch(spark)
    ).report


def validate_changed_files(
    spark: SparkSession, data_dir: str, prefix: str = "data/raw/commits/"
) -> DataFrame:
    """Check only the changed daily commit files for the required keys."""
    suite = ValidationSuite.load("commits")
    relative_path = replace("path", lit(prefix), lit(""))
    paths_df = (
        read_dataset(spark, data_dir, "changed_files")
        .filter(suite.covers(relative_path))
        .select(relative_path)
    )
    # Safe to collect: only daily files remain, so there is at most one path per day.
    changed_paths = [path for (path,) in paths_df.distinct().collect()]
    feed_path = locate_feed(spark, data_dir, "commits")
    validation = validate_files(
        spark, feed_path, suite, Store.scratch(spark), changed_paths, prefix
    )
    return validation.report.drop("records", "with_key")


def validate_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the repository file for the required keys."""
    feed_path = locate_feed(spark, data_dir, "repositories")
    return validate_feed(
        spark, feed_path, ValidationSuite.load("repositories"), Store.scratch(spark)
    ).report.drop("path")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in raw commits and issues before loading. Keys are compared as strings."""

    def find_violations(table: str, *key_fields: str) -> DataFrame:
        lines = read_feed(spark, locate_feed(spark, data_dir, table), LOADED_SUFFIX)
        key_cols = {
            f"key_{i}": col("doc")[name] for i, name in enumerate(key_fields, start=1)
        }
        docs = (
            parse_documents(lines, build_string_schema(key_fields))
            .filter(isnotnull("doc"))
            .withColumns(key_cols)
        )
        return find_key_violations(docs, list(key_cols)).withColumn(
            "table_name", lit(table)
        )

    violation_dfs = [
        find_violations("commits", "sha"),
        find_violations("issues", "id", "updated_at"),
    ]
    return union_by_name(violation_dfs).select(
        "table_name", "key_1", "key_2", "problem", "documents", "files"
    )


def misfiled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded documents stored outside the daily file for their date, which that day's validation misses."""

    def count_misfiled(feed: Feed) -> DataFrame:
        lines = read_feed(spark, locate_feed(spark, data_dir, feed.name), LOADED_SUFFIX)
        day = leading_date(col(f"doc.{feed.dated_by}")).alias("day")
        docs = parse_documents(lines, build_string_schema([feed.dated_by])).filter(
            isnotnull("doc")
        )
        counts = docs.groupBy(lit(feed.name).alias("feed"), "path", day).agg(
            count("*").alias("documents")
        )
        return counts.filter(~col("day").eqNullSafe(batch_date(col("path"))))

    return count_misfiled(COMMIT_FEED).union(count_misfiled(ISSUE_FEED))


def pull_request_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of pull requests in each repository's issue feed. The issue tables count them as issues."""
    lines = read_feed(spark, locate_feed(spark, data_dir, "issues"), LOADED_SUFFIX)
    return (
        parse_documents(lines, build_string_schema(["repo", "id", "pull_request"]))
        .filter(isnotnull("doc.id"))
        .groupBy("doc.repo", "doc.id")
        .agg(bool_or(isnotnull("doc.pull_request")).alias("is_pull_request"))
        .groupBy("repo")
        .agg(
            count("*").alias("issues"),
            count_if("is_pull_request").alias("pull_requests"),
        )
        .withColumn("share", col("pull_requests") / col("issues"))
    )


def field_completeness(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Count nulls per commit field and ingestion month."""
    return measure_completeness(
        read_dataset(spark, data_dir, "commit_docs"),
        fields,
        month=month_of("fetched_at"),
    )


def reconcile_daily_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw and warehouse commit counts, accounting for duplicates and author vs. committer dates."""
    docs = read_dataset(spark, data_dir, "commit_docs")
    committer_day = day_of("commit.committer.date")
    raw = docs.groupBy(committer_day.alias("day")).agg(count("*").alias("raw_rows"))
    is_committer = col("role") == 0
    is_author = col("role") == 1
    deduplicated = (
        entities.deduplicate_commits(
            docs, committed_on=committer_day, authored_on=day_of("commit.author.date")
        )
        .select(
            "authored_on",
            posexplode(array("committed_on", "authored_on")).alias("role", "day"),
        )
        .groupBy("day")
        .agg(
            count_if(is_committer).alias("committed"),
            count_if(is_author).alias("authored"),
            count_if(is_committer & col("day").eqNullSafe(col("authored_on"))).alias(
                "same_day"
            ),
        )
    )
    count_cols = ["raw_rows", "committed", "authored", "same_day"]
    return (
        union_by_name([raw, deduplicated])
        .groupBy("day")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
        .fillna(0)
    )


def feed_arrival_lag(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Measure the first-arrival lag of commits and revisions in days, to size the collector's lookback window."""
    commits = entities.deduplicate_commits(
        read_dataset(spark, data_dir, "commit_docs"), at="commit.committer.date"
    )
    revisions = entities.deduplicate_revisions(
        read_dataset(spark, data_dir, "issue_docs")
    )

    def compute_lags(feed_name: str, df: DataFrame, timestamp_col: str) -> DataFrame:
        lag = datediff(day_of("fetched_at"), day_of(timestamp_col))
        return df.filter(isnotnull(timestamp_col)).select(
            lit(feed_name).alias("feed"), lag.alias("lag_days")
        )

    lags = compute_lags("commits", commits, "at").union(
        compute_lags("issues", revisions, "updated_at")
    )
    # The window partitions are small: the input is aggregated to one row per feed and lag.
    feed_window = Window.partitionBy("feed")
    share = F.sum("documents").over(feed_window.orderBy("lag_days")) / F.sum(
        "documents"
    ).over(feed_window)
    histogram = lags.groupBy("feed", "lag_days").agg(count("*").alias("documents"))
    return histogram.withColumns(
        {"cumulative_share": share, "beyond_lookback": col("lag_days") > lookback_days}
    )
