"""Definitions of the four warehouse tables. All are insert-only: the first row written for each key is kept."""

from __future__ import annotations

import logging

from forgelens.sources.store import Store, Table

log = logging.getLogger(__name__)

# created_at is the author date, not the committer date.
COMMITS = Table(
    "commits",
    "sha string, node_id string, author_id string, created_at timestamp_ntz, repo string, committer_id string",
    key=("sha",),
)

USERS = Table(
    "users",
    """login string, id string, node_id string, avatar_url string, url string, type string,
    user_view_type string, site_admin string""",
    key=("id",),
)

# One row per revision of an issue.
ISSUES = Table(
    "issues",
    """url string, repository_url string, id string, node_id string, number bigint, title string,
    labels array<string>, state string, locked boolean, comments bigint, created_at timestamp_ntz,
    updated_at timestamp_ntz, closed_at timestamp_ntz, author_association string, repo string""",
    key=("id", "updated_at"),
)

# Daily snapshot of each issue as of 00:00.
DAILY_ISSUES = Table(
    "daily_issues",
    """id string, number bigint, state string, created_at timestamp_ntz, updated_at timestamp_ntz,
    closed_at timestamp_ntz, date date, repo string""",
    key=("id", "updated_at", "date"),
    partition_by="date",
)

TABLES = {table.name: table for table in (COMMITS, USERS, ISSUES, DAILY_ISSUES)}

# Store metadata key that tracks which numbered batches have been loaded.
COMPLETED_BATCHES = "completed_batches"


def init_warehouse(warehouse: Store, commit: bool = False) -> list[str]:
    """Recreate the four tables with no rows and return their names. This is a dry run unless ``commit`` is set."""
    if commit:
        with warehouse.transaction() as store:
            for table in TABLES.values():
                store.create(table)
            store.set_note(COMPLETED_BATCHES, {})
    log.info("%s %s", "recreated" if commit else "would recreate", ", ".join(TABLES))
    return list(TABLES)
