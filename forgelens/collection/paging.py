"""Pagination over a log of API responses. Traversal uses only URLs, and only visited pages are parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forgelens.functions.documents import count_objects, is_json_object
from forgelens.operators.chains import follow_links
from forgelens.session import materialize

COMPLETE = "complete"


def follow_pagination(
    responses: DataFrame, start_urls: DataFrame, paginated: bool = True
) -> DataFrame:
    """Return one row per chain in ``start_urls`` (``repo``, ``feed``, ``url``) and distinct URL visited.

    Each URL resolves to its earliest response with status 200. A page is valid if its body is an array of
    objects, or a single object when the feed is not ``paginated``. Only links on valid pages are followed.
    Rows contain the ``step`` from the start, the page's ``response_id``, its ``documents`` count (null
    for invalid pages), its ``next_url``, and the URL's ``failed_attempts``.
    """
    next_url = when(lit(paginated), col("next_url"))
    page = when(col("status") == 200, struct("response_id", next_url.alias("next_url")))
    pages = (
        responses.groupBy("url")
        .agg(
            F.min(page).alias("page"), count_if(page.isNull()).alias("failed_attempts")
        )
        .select("url", "page.*", "failed_attempts")
    )
    visited_urls = start_urls.withColumn("step", lit(0))
    if paginated:
        pages = materialize(pages)
        links = pages.selectExpr("url AS node", "next_url AS next")
        visited_urls = follow_links(
            links, start_urls.withColumnRenamed("url", "node")
        ).withColumnRenamed("node", "url")
    visited_pages = materialize(visited_urls.join(pages, "url", "left"))

    body = col("body")
    doc_count = count_objects(body) if paginated else when(is_json_object(body), 1)
    matched = responses.join(
        visited_pages.select("response_id"), "response_id", "left_semi"
    )
    validated = visited_pages.join(
        matched.select("response_id", doc_count.alias("documents")),
        "response_id",
        "left",
    )
    first_invalid_step = F.min(when(isnull("documents"), col("step"))).over(
        Window.partitionBy("repo", "feed")
    )
    truncated = validated.withColumn(
        "last_step", coalesce(first_invalid_step, "step")
    ).filter("step <= last_step")
    return materialize(truncated.drop("last_step"))


def summarize_pagination(visited_pages: DataFrame) -> DataFrame:
    """Return each chain's outcome: ``complete``, or ``missing``, ``bad_body`` or ``loop`` at ``stop_url``."""
    chains = visited_pages.groupBy("repo", "feed").agg(
        F.max(struct("step", "url", "response_id", "documents", "next_url")).alias(
            "last"
        ),
        count("documents").alias("page_count"),
        coalesce(F.sum("documents"), lit(0)).alias("documents"),
        coalesce(F.sum("failed_attempts"), lit(0)).alias("failed_attempts"),
    )
    # A next link on a chain's last distinct URL must point to an already visited URL, so it indicates a cycle.
    outcome = (
        when(isnull("last.response_id"), "missing")
        .when(isnull("last.documents"), "bad_body")
        .when(isnotnull("last.next_url"), "loop")
        .otherwise(COMPLETE)
    )
    stop_url = when(isnull("last.documents"), col("last.url")).otherwise(
        col("last.next_url")
    )
    count_columns = ["page_count", "documents", "failed_attempts"]
    return chains.select(
        "repo",
        "feed",
        outcome.alias("outcome"),
        stop_url.alias("stop_url"),
        *count_columns,
    )
