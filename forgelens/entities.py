"""Deduplication of fetched records into commits, accounts and issue revisions.

Overlapping fetches and forks produce duplicate records for the same entity, sometimes with different
content. These functions select the canonical record. Each takes the additional columns that its
caller needs, by name or as ``alias=column``, so that unused columns are not read or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from forgelens.functions.times import moment, descending_time_key, time_bucket
from forgelens.operators.keys import first_per_key
from forgelens.operators.ordered import ChunkedWindow

ROLES = ("author", "committer")

# The hosting platform's system account, recorded as the committer for merges and edits made in the web UI.
SYSTEM_LOGIN = "web-flow"


def deduplicate_commits(
    docs: DataFrame, *names: str, **columns: Column | str
) -> DataFrame:
    """Return the earliest fetched record per ``sha``, attributing the commit to that record's ``repo``."""
    projected = _select(docs, ["sha", "fetched_at", "repo", *names], columns)
    return first_per_key(projected, ["sha"], ["fetched_at", "repo"])


def deduplicate_repository_commits(
    docs: DataFrame, *names: str, **columns: Column | str
) -> DataFrame:
    """Return the earliest fetched record per ``repo`` and ``sha``."""
    projected = _select(docs, ["repo", "sha", "fetched_at", *names], columns)
    return first_per_key(projected, ["sha", "repo"], ["fetched_at"])


def extract_account_occurrences(docs: DataFrame, *fields: str) -> DataFrame:
    """Return one row per commit record and ``role`` (0 author, 1 committer) with a non-null account ``id``.

    Most commits are committed by their author, so the committer row is omitted when it duplicates the author's.
    """
    author, committer = (
        [f"{role}.{name}" for name in ("id", *fields)] for role in ROLES
    )
    occurrences = array(
        struct(lit(0).alias("role"), *author),
        when(
            struct(*committer) != struct(*author),
            struct(lit(1).alias("role"), *committer),
        ),
    )
    return docs.select("fetched_at", "repo", "sha", inline(occurrences)).filter(
        isnotnull("id")
    )


def get_distinct_accounts(docs: DataFrame, *fields: str) -> DataFrame:
    """Return one row per account ``id``, with the field values from its earliest occurrence."""
    earliest = first_per_key(
        extract_account_occurrences(docs, *fields),
        ["id"],
        ["fetched_at", "role", "repo", "sha"],
    )
    return earliest.select("id", *fields)


def is_human(excluded_logins: Sequence[str] = (SYSTEM_LOGIN,)) -> Column:
    """Return a predicate that identifies human accounts by ``type`` and ``login``."""
    return (
        (col("type") == "User")
        & col("login").isNotNull()
        & ~col("login").isin(*excluded_logins)
    )


def deduplicate_revisions(
    docs: DataFrame, *names: str, **columns: Column | str
) -> DataFrame:
    """Return the earliest fetched record per issue ``id`` and ``updated_at``."""
    projected = _select(docs, ["id", "updated_at", "fetched_at", *names], columns)
    return first_per_key(projected, ["id", "updated_at"], ["fetched_at"])


def get_latest_revisions(
    docs: DataFrame, *names: str, **columns: Column | str
) -> DataFrame:
    """Return the latest revision per issue ``id``, breaking ties by earliest fetch time."""
    projected = _select(docs, ["id", "updated_at", "fetched_at", *names], columns)
    return first_per_key(
        projected, ["id"], [descending_time_key("updated_at"), "fetched_at"]
    )


def state_counts(weight: Column | int = 1) -> list[Column]:
    """Return the ``open_issues`` and ``closed_issues`` aggregate expressions over the ``state`` column."""
    return [
        F.sum(when(col("state") == state, weight).otherwise(0)).alias(f"{state}_issues")
        for state in ("open", "closed")
    ]


def issue_history_window() -> ChunkedWindow:
    """Return a window over each issue's revisions, ordered by update time and chunked by hour."""
    return ChunkedWindow(["id"], ["updated_at"], time_bucket(col("updated_at")))


def split_by_arrival_time(
    docs: DataFrame, boundaries: Sequence[date]
) -> dict[int, DataFrame]:
    """Split records by ``fetched_at`` into batches numbered from 1; each boundary is a batch's inclusive start."""
    batches = {}
    for batch_id, (start, end) in enumerate(
        pairwise([None, *boundaries, None]), start=1
    ):
        batch = (
            docs if start is None else docs.filter(col("fetched_at") >= moment(start))
        )
        batches[batch_id] = (
            batch if end is None else batch.filter(col("fetched_at") < moment(end))
        )
    return batches


def _select(
    docs: DataFrame, names: Sequence[str], columns: dict[str, Column | str]
) -> DataFrame:
    aliased = [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
    return docs.select(*names, *aliased)
