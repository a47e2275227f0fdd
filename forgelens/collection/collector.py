"""The collection job: fetch one feed for a list of repositories and write it as JSON Lines."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    from_json,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from forgelens.collection.endpoints import (
    FEEDS,
    ISSUE_FEED,
    Feed,
    parse_repository_list,
)
from forgelens.collection.paging import (
    COMPLETE,
    summarize_pagination,
    follow_pagination,
)
from forgelens.functions import documents
from forgelens.functions.times import TimeWindow, leading_date
from forgelens.operators.frames import create_small_df, union_by_name
from forgelens.sources.feeds import land_feed, read_landed
from forgelens.sources.pages import PageSource
from forgelens.sources.store import Store, Table

log = logging.getLogger(__name__)

# Stored with each feed: the collection outcome for each distinct line of the repository list.
OUTCOMES = Table(
    "outcomes",
    "repo string, outcome string, stop_url string, page_count bigint, documents bigint, failed_attempts bigint",
    key=("repo",),
)

MALFORMED = "malformed"


@dataclass(frozen=True)
class CollectionReport:
    """Failure counts for a collection run. See the feed's `OUTCOMES` table for per-repository details.

    ``failed_attempts`` includes failed requests that later succeeded on retry.
    """

    failed_repositories: int
    malformed_lines: int
    failed_attempts: int


def collect(
    feed: Feed,
    repo_list: DataFrame,
    window: TimeWindow,
    source: PageSource,
    destination: Store,
    *,
    keep_order: bool = False,
) -> CollectionReport:
    """Overwrite the feed at ``destination`` with the documents of the repositories in ``repo_list``.

    A repository's documents are written only if its pagination completes. The existing feed is replaced
    atomically once the new one is fully written. Lines that do not match ``owner/name`` are not fetched.
    With ``keep_order``, each document records its original position
    in a ``collected`` field, because partitioning by day loses that order.
    """
    is_paginated = feed.dated_by is not None
    repos = parse_repository_list(repo_list)
    is_well_formed = col("well_formed")
    first_url = feed.first_url(source.api_url, col("repo"), window)
    start_urls = repos.filter(is_well_formed).select(
        "repo", lit(feed.name).alias("feed"), first_url.alias("url")
    )
    responses = source.responses(start_urls, follow=is_paginated)
    visited_pages = follow_pagination(responses, start_urls, is_paginated)

    outcome = col("outcome")
    malformed = repos.filter(~is_well_formed).select(
        "repo", lit(MALFORMED).alias("outcome")
    )
    with destination.transaction() as txn:
        outcomes = txn.replace(
            OUTCOMES,
            union_by_name([summarize_pagination(visited_pages), malformed]),
            failed_repositories=count_if(~outcome.isin(COMPLETE, MALFORMED)),
            malformed_lines=count_if(outcome == MALFORMED),
            failed_attempts=coalesce(F.sum("failed_attempts"), lit(0)),
        )
        failed_repos = outcomes.read().filter(outcome != COMPLETE)
        valid_page_ids = visited_pages.join(failed_repos, "repo", "left_anti").select(
            "repo", "step", "response_id"
        )
        pages = responses.select("response_id", "body").join(
            valid_page_ids, "response_id"
        )
        if is_paginated:
            land_feed(txn, _extract_page_documents(feed, pages, keep_order))
        else:
            land_feed(
                txn,
                pages.select(documents.remove_line_breaks(col("body")).alias("data")),
            )

    report = CollectionReport(**outcomes.measures)
    has_failures = report.failed_repositories or report.malformed_lines
    log.log(
        logging.WARNING if has_failures else logging.INFO,
        "collected %s: %s",
        feed.name,
        report,
    )
    return report


def collect_all(
    repo_list: DataFrame, window: TimeWindow, source: PageSource, raw_zone: str
) -> DataFrame:
    """Collect every feed into its subfolder of the raw zone, and return one row of counts per feed.

    Feeds are collected sequentially because they share the live source's rate limit.
    """
    spark, rows = repo_list.sparkSession, []
    for name, feed in FEEDS.items():
        destination = Store(spark, f"{raw_zone}/{name}")
        report = collect(feed, repo_list, window, source, destination)
        rows.append(
            (name, read_landed(spark, destination.root).count(), *astuple(report))
        )
    schema = "feed string, documents bigint, failed_repositories bigint, malformed_lines bigint, failed_attempts bigint"
    return create_small_df(spark, rows, schema)


def _extract_page_documents(
    feed: Feed, pages: DataFrame, keep_order: bool
) -> DataFrame:
    """Explode pages into ``day`` and ``data`` rows, tagging each document with its repository.

    The API returns only an issue's current state. To record when a closed issue was open, also emit a
    synthetic opening revision: a copy with state ``open`` and ``updated_at`` set to its creation time.
    """
    element = col("element")
    schema = documents.build_string_schema([feed.dated_by, "state", "created_at"])
    exploded = posexplode(
        documents.split_json_array(documents.protect_numbers(col("body")))
    )
    elements = pages.select(
        "repo", col("step").alias("page"), exploded.alias("position", "element")
    )
    elements = elements.withColumn(
        "doc", from_json(element, schema, documents.STRICT_JSON)
    )

    def build_record(copy_index: int, date_field: str, **fields: Column) -> Column:
        if keep_order:
            fields["collected"] = struct(
                lit(copy_index).alias("copy"), "page", "position"
            )
        data = documents.set_members(element, repo=col("repo"), **fields)
        return struct(
            leading_date(col(f"doc.{date_field}")).alias("day"), data.alias("data")
        )

    records = [build_record(0, feed.dated_by)]
    if feed == ISSUE_FEED:
        raw_created_at = try_variant_get(
            try_parse_json(element), "$.created_at", "variant"
        )
        created_at = coalesce(raw_created_at, col("doc.created_at").cast("variant"))
        opening_revision = build_record(
            1, "created_at", state=lit("open"), updated_at=created_at
        )
        records.append(when(col("doc.state") == "closed", opening_revision))
    enriched = elements.select(inline(array(*records))).filter(isnotnull("data"))
    return enriched.withColumn("data", documents.restore_numbers(col("data")))
