"""Tests for reports on a synthetic archive small enough to compute every expected row by hand."""

from datetime import datetime

import pytest

from forgelens.catalog import discover_queries
from tests.support import (
    account,
    parse_timestamp,
    commit,
    make_issue,
    tuples,
    write_archive,
)

ASH, KAI = account(1, "ash"), account(2, "kai")
BUG_LABEL = {"name": "bug"}


def make_commit_dates(authored_at: str, committed_at: str) -> dict:
    return {
        "author": {"date": parse_timestamp(authored_at)},
        "committer": {"date": parse_timestamp(committed_at)},
    }


COMMITS = [
    commit("c1", by=ASH, parents=["gone"]),
    commit("c1", "zed/fork", fetched="2024-03-09", by=ASH, parents=["gone"]),
    commit("c2", fetched="2024-03-03", by=ASH, parents=["c1", "w1", "w1"])
    | {
        "author": KAI,
        "commit": make_commit_dates("2024-03-02 06:00", "2024-03-02 10:00"),
    },
    commit("c3", fetched="2024-05-21", by=KAI)
    | {
        "author": account(1, "ash2"),
        "commit": make_commit_dates("2024-03-31 10:00", "2024-05-20 10:00"),
    },
    commit("c4", when="2024-05-21 10:00", committer=account(3, "web-flow")),
    commit("w1", "acme/web", "2024-06-30 10:00", by=account(4, "ash", "Bot")),
    commit("w2", "acme/web", None, "2024-06-30"),
]

ISSUES = [
    make_issue(
        1, "2024-06-03 09:00", created="2024-06-03", labels=[BUG_LABEL, BUG_LABEL]
    ),
    make_issue(
        1, "2024-06-03 09:00", "closed", fetched="2024-06-20", created="2024-06-03"
    ),
    make_issue(
        1,
        "2024-06-05",
        "closed",
        created="2024-06-03",
        closed_at=parse_timestamp("2024-06-04"),
        labels=[{"name": "Bug"}],
    ),
    make_issue(
        1, "2024-06-28 10:00", repo="acme/web", created="2024-06-03", comments=0
    ),
    make_issue(2, "2024-05-20", labels=[BUG_LABEL]),
    make_issue(
        3,
        "2024-06-29",
        "closed",
        created="2024-03-11",
        closed_at=parse_timestamp("2024-03-11 10:00"),
    ),
    make_issue(
        4,
        "2024-06-30 08:00",
        "closed",
        created="2024-06-24",
        closed_at=parse_timestamp("2024-06-25 06:00"),
    ),
]

COMMIT_LINES = [
    (
        "2024/03/01/data.json",
        '{"sha": "a", "commit": {"committer": {"date": "2024-03-01T23:00:00-08:00"}}}',
    ),
    (
        "2024/03/02/data.json",
        '{"sha": "a", "commit": {"committer": {"date": "2024-03-01T10:00:00Z"}}}',
    ),
    (
        "2024/03/02/data.json",
        '{"author": {"id": 1, "site_admin": 0}, "committer": {"id": 2, "site_admin": 0}}',
    ),
    ("2024/03/02/data.jsonl", '{"sha": "a"}'),
]

ISSUE_LINES = [
    (
        "2024/03/01/data.json",
        '{"id": 7, "repo": "r", "updated_at": "2024-03-01T10:00:00Z"}',
    ),
    (
        "2024/03/01/data.json",
        '{"id": "7", "repo": "r", "updated_at": "2024-03-01T10:00:00Z", "pull_request": {}}',
    ),
    ("2024/03/01/data.json", '{"id": 8, "repo": "r", "number": "many"}'),
    ("2024/03/01/data.json", "[]"),
]


def shown(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%m-%dT%H}"
    return (
        "-"
        if value is None
        else f"{value:g}" if isinstance(value, float) else str(value)
    )


def format_sorted_rows(df) -> list[str]:
    return sorted(" ".join(map(shown, row)) for row in tuples(df))


@pytest.fixture(scope="module")
def small_archive(tmp_path_factory):
    feeds = {
        name: [
            {"line_id": line_id, "path": path, "data": data}
            for line_id, (path, data) in enumerate(lines)
        ]
        for name, lines in (
            ("commit_lines", COMMIT_LINES),
            ("issue_lines", ISSUE_LINES),
        )
    }
    repo_docs = [
        {
            "id": 9,
            "full_name": "Acme/API",
            "private": True,
            "fetched_at": parse_timestamp("2024-06-01"),
        }
    ]
    archive_dir = tmp_path_factory.mktemp("small")
    return write_archive(
        archive_dir,
        commit_docs=COMMITS,
        issue_docs=ISSUES,
        repo_docs=repo_docs,
        **feeds,
    )


def test_spike_detection_requires_four_weeks_of_history(spark, tmp_path):
    # Seven commits on one of 28 days give a daily mean of 0.25 and a variance of 49 / 28 - 0.25 ** 2 = 1.6875.
    commit_counts = {
        ("old", "03-01"): 7,
        ("old", "03-29"): 5,
        ("young", "03-02"): 1,
        ("young", "03-29"): 9,
    }
    docs = [
        commit(f"{day}-{n}", repo, f"2024-{day}")
        for (repo, day), count in commit_counts.items()
        for n in range(count)
    ]
    spikes_df = discover_queries()["commit_volume_spikes"](
        spark, write_archive(tmp_path, commit_docs=docs)
    )
    assert format_sorted_rows(spikes_df) == ["old 2024-03-29 5 0.25 1.29904"]
