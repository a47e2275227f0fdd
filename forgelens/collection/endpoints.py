"""Definitions of the commit, issue and repository feeds and their API endpoints."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from forgelens.functions.names import is_slug, strip
from forgelens.functions.times import TimeWindow


@dataclass(frozen=True)
class Feed:
    """A feed of one document type. Feeds with a ``dated_by`` field are paginated and partitioned by day."""

    name: str
    endpoint: str
    dated_by: str | None = None

    def first_url(self, api_url: str, repo: Column, window: TimeWindow) -> Column:
        """Build the URL of the first page for a repository and time window."""
        endpoint = self.endpoint.format(
            since=_format_time_param(window.start), until=_format_time_param(window.end)
        )
        return concat(lit(f"{api_url.rstrip('/')}/repos/"), repo, lit(endpoint))


COMMIT_FEED = Feed(
    "commits",
    "/commits?since={since}&until={until}&per_page=100",
    "commit.committer.date",
)
ISSUE_FEED = Feed(
    "issues", "/issues?since={since}&until={until}&state=all&per_page=100", "updated_at"
)
REPOSITORY_FEED = Feed("repositories", "")

FEEDS = {feed.name: feed for feed in (COMMIT_FEED, ISSUE_FEED, REPOSITORY_FEED)}


def parse_repository_list(repo_list: DataFrame) -> DataFrame:
    """Return the distinct trimmed ``line`` values as ``repo``, with a ``well_formed`` validity flag."""
    repos = repo_list.select(strip(col("line")).alias("repo")).distinct()
    return repos.withColumn("well_formed", is_slug(col("repo")))


def _format_time_param(dt: datetime) -> str:
    return (
        dt.date().isoformat()
        if dt.time() == time.min
        else dt.isoformat(timespec="seconds") + "Z"
    )
