"""Compaction of the raw commit feed to remove duplicates caused by overlapping fetches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from forgelens.collection.endpoints import COMMIT_FEED
from forgelens.functions.documents import parse_documents, build_string_schema
from forgelens.functions.times import leading_date
from forgelens.operators.keys import first_per_key
from forgelens.quality.quarantine import UNREADABLE, quarantine
from forgelens.session import cached
from forgelens.sources.feeds import land_feed
from forgelens.sources.store import Store

log = logging.getLogger(__name__)


def compact_commit_feed(lines: DataFrame, destination: Store) -> int:
    """Deduplicate by repository and SHA, writing each first line unchanged, partitioned by commit date.

    Unparseable lines and lines without a SHA are quarantined in the destination, and their count is returned.
    In-place compaction is safe: the destination is replaced only after the new feed is fully written.
    """
    schema = build_string_schema(["repo", "sha", COMMIT_FEED.dated_by])
    reason = when(isnull("doc"), UNREADABLE).when(isnull("doc.sha"), "sha: missing")
    parsed = parse_documents(lines.filter(isnotnull("data")), schema).select(
        "path",
        "line_id",
        "data",
        "doc.repo",
        "doc.sha",
        leading_date(col(f"doc.{COMMIT_FEED.dated_by}")).alias("day"),
        reason.alias("reason"),
    )
    with cached(parsed), destination.transaction() as txn:
        valid_lines = parsed.filter(isnull("reason")).drop("reason")
        land_feed(txn, first_per_key(valid_lines, ["sha", "repo"], ["path", "line_id"]))
        quarantined_count = quarantine(txn, parsed.filter(isnotnull("reason")))
    log.info("compacted the commit feed and set %d lines aside", quarantined_count)
    return quarantined_count
