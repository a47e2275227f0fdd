"""Collection jobs and reports, run on the archive's recorded responses and documents."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from forgelens import entities
from forgelens.collection.collector import collect
from forgelens.collection.compaction import compact_commit_feed
from forgelens.collection.endpoints import (
    COMMIT_FEED,
    ISSUE_FEED,
    REPOSITORY_FEED,
    Feed,
    parse_repository_list,
)
from forgelens.collection.paging import summarize_pagination, follow_pagination
from forgelens.functions.documents import STRICT_JSON, build_string_schema
from forgelens.functions.times import TimeWindow, moment
from forgelens.sources.archive import RECORDED_WINDOW, read_dataset
from forgelens.sources.feeds import LOADED_SUFFIX, locate_feed, read_feed, read_landed
from forgelens.sources.pages import RecordedPages
from forgelens.sources.store import Store

# One request for each way of specifying a time window.
WINDOW_REQUESTS = {
    "default": {},
    "explicit": {"since": date(2024, 3, 1), "until": date(2024, 3, 31)},
    "last_30": {"since": date(2024, 3, 1), "until": date(2024, 3, 31), "num_days": 30},
    "zero_days": {"since": date(2024, 6, 15), "num_days": 0},
}


def collect_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed repositories' commits, partitioned by committer date, and return the landed records."""
    landed = _with_parsed_fields(
        _collect_and_read(spark, data_dir, COMMIT_FEED), "repo", "sha"
    )
    return landed.select("day", "doc.*", "data")


def collect_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the listed repositories' issues by day, adding an opening revision for each closed issue."""
    landed = _with_parsed_fields(
        _collect_and_read(spark, data_dir, ISSUE_FEED),
        "repo",
        "id",
        "state",
        "updated_at",
        "closed_at",
    )
    return landed.select("day", "doc.*", "data")


def collect_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one metadata document per listed repository and return the landed records."""
    fields = ["id", "full_name", "owner.login", "private", "description"]
    landed = _with_parsed_fields(
        _collect_and_read(spark, data_dir, REPOSITORY_FEED), *fields
    )
    return landed.select(
        *(col(f"doc.{name}").alias(name.replace(".", "_")) for name in fields), "data"
    )


def collection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether commit and issue pagination completed for each repository and, if not, where it stopped."""
    source = RecordedPages.of_archive(spark, data_dir)
    feed_url_entries = [
        item
        for feed in (COMMIT_FEED, ISSUE_FEED)
        for item in (
            lit(feed.name),
            feed.first_url(source.api_url, col("repo"), RECORDED_WINDOW),
        )
    ]
    valid_repos = parse_repository_list(
        read_dataset(spark, data_dir, "repo_list")
    ).filter("well_formed")
    start_urls = valid_repos.select(
        "repo", explode(create_map(*feed_url_entries)).alias("feed", "url")
    )
    return summarize_pagination(
        follow_pagination(source.responses(start_urls, follow=True), start_urls)
    )


def compact_raw_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw commit feed, rewrite it partitioned by commit date, and return the result."""
    destination = Store.scratch(spark)
    compact_commit_feed(
        read_feed(spark, locate_feed(spark, data_dir, "commits"), LOADED_SUFFIX),
        destination,
    )
    return _with_parsed_fields(
        read_landed(spark, destination.root), "repo", "sha"
    ).select("day", "doc.*", "data")


def commit_time_window(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 6, 30, 12),
    requests: Mapping[str, dict] = WINDOW_REQUESTS,
) -> DataFrame:
    """Return the commits that fall within each requested collection window."""
    committed_at = col("committed_at")
    matches = []
    for name, window_kwargs in requests.items():
        window = TimeWindow.resolve(now, **window_kwargs)
        bounds = [
            moment(window.start).alias("window_start"),
            moment(window.end).alias("window_end"),
        ]
        matches.append(
            when(
                window.contains(committed_at),
                struct(lit(name).alias("request"), *bounds),
            )
        )
    docs = read_dataset(spark, data_dir, "commit_docs")
    return (
        entities.deduplicate_repository_commits(
            docs, committed_at="commit.committer.date"
        )
        .select("*", inline(array(*matches)))
        .filter(isnotnull("request"))
        .select("request", "repo", "sha", "committed_at", "window_start", "window_end")
    )


def _collect_and_read(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    destination = Store.scratch(spark)
    repo_list = read_dataset(spark, data_dir, "repo_list")
    collect(
        feed,
        repo_list,
        RECORDED_WINDOW,
        RecordedPages.of_archive(spark, data_dir),
        destination,
    )
    return read_landed(spark, destination.root)


def _with_parsed_fields(landed: DataFrame, *fields: str) -> DataFrame:
    return landed.withColumn(
        "doc", from_json("data", build_string_schema(fields), STRICT_JSON)
    )
