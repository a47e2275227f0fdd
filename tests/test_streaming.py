"""Tests for streaming jobs on synthetic data, including out-of-order batches and batch replay after a crash."""

import re
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forgelens.functions.times import DateRange
from forgelens.session import sql_settings
from forgelens.sources.feeds import read_feed
from forgelens.sources.store import Transaction
from forgelens.streaming import commits, issues
from forgelens.warehouse.deliveries import load_documents
from forgelens.warehouse.tables import USERS
from tests.support import (
    account,
    make_arrow_table,
    parse_timestamp,
    commit,
    make_dataframe,
    make_issue,
    tuples,
)


@pytest.fixture
def deliver(store, tmp_path):
    """Return a function that writes rows to the input directory and runs a job on all available input."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job, *rows):
        pq.write_table(
            make_arrow_table(job.dataset, list(rows)),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        query = job.start(str(input_dir), store)
        query.awaitTermination()
        return query

    return run_job


@pytest.fixture
def appended_plans(monkeypatch):
    """Capture the physical plan of each appended DataFrame, keyed by table name."""
    plans = defaultdict(list)
    original_append = Transaction.append

    def append_spy(self, table, df, **metrics):
        plans[table.name].append(df._jdf.queryExecution().executedPlan().toString())
        return original_append(self, table, df, **metrics)

    monkeypatch.setattr(Transaction, "append", append_spy)
    return plans


def simulate_crash_before_checkpoint_commit(store, job_name="*"):
    """Delete the latest checkpoint commit to simulate a crash just after the batch's output was published."""
    latest_commit_file = max(
        Path(store.root).glob(f"_progress/{job_name}/commits/[0-9]*")
    )
    latest_commit_file.with_name(f".{latest_commit_file.name}.crc").unlink(
        missing_ok=True
    )
    latest_commit_file.unlink()


@contextmanager
def unreadable(store, *patterns):
    """Temporarily corrupt the matching Parquet files so that a batch fails if it reads them."""
    files = [
        file
        for pattern in patterns
        for file in Path(store.root).glob(f"{pattern}/*.parquet")
    ]
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (commits.count_daily_commits, commits.DAILY_COMMIT_COUNTS),
        (commits.build_sessions, commits.COMMIT_SESSIONS),
    ],
)
def test_batch_does_not_read_unaffected_partitions(store, deliver, job, table):
    deliver(
        job,
        commit("a", by=account(1)),
        commit("b", when="2024-03-09 10:00", by=account(1)),
    )
    with unreadable(store, f"{table.name}/*/day=2024-03-01"):
        deliver(job, commit("c", when="2024-03-09 10:05", by=account(1)))
    assert tuples(store.read(table), "day", "commits") == [
        (date(2024, 3, 1), 1),
        (date(2024, 3, 9), 2),
    ]


def test_batches_leave_no_intermediate_tables(store, deliver, stored_steps):
    deliver(commits.load_commits, commit("a", by=account(1)))
    deliver(commits.load_commits, commit("b", by=account(2)))
    assert tuples(store.read("commits"), "sha") == [("a",), ("b",)]
    assert not stored_steps()


def test_leaderboard_updates_idempotently_without_reading_output_table(
    spark, store, deliver
):
    load_documents(
        store,
        make_dataframe(spark, "commit_docs", [commit("a", by=account(1, "ash"))]),
        [USERS],
    )
    deliver(commits.rank_committers, commit("a", by=account(1)))
    simulate_crash_before_checkpoint_commit(store, "rank_committers")
    simulate_crash_before_checkpoint_commit(store, "leaderboard")
    with unreadable(store, f"{commits.LIVE_LEADERBOARD.name}/*"):
        deliver(
            commits.rank_committers,
            commit("b", by=account(1)),
            commit("a", by=account(1)),
        )
    assert tuples(store.read(commits.LIVE_LEADERBOARD)) == [("ash", "acme/api", 2)]


@pytest.mark.parametrize(
    ("job", "table", "column", "expected"),
    [
        (issues.count_open_issues, issues.ISSUE_COUNTS, "closed_issues", [1]),
        (
            issues.emit_transitions,
            issues.ISSUE_TRANSITIONS,
            "from_state",
            [None, None, "open"],
        ),
        (
            issues.maintain_snapshots.configured(
                dates=DateRange.ending(date(2024, 3, 5), 0)
            ),
            issues.LIVE_DAILY_ISSUES,
            "state",
            ["closed", "open"],
        ),
    ],
)
def test_issue_batch_does_not_read_output_tables(
    store, deliver, job, table, column, expected
):
    deliver(job, make_issue(1, "2024-03-01"), make_issue(2, "2024-03-01"))
    with unreadable(store, f"{table.name}/*", f"{issues.COUNTED_ISSUES.name}/*"):
        deliver(job, make_issue(1, "2024-03-04", "closed"))
        deliver(job, make_issue(1, "2024-03-02", fetched="2024-03-05"))
    assert [value for (value,) in tuples(store.read(table), column)] == expected


def test_multi_day_session_extends_in_both_directions(store, deliver):
    job = commits.build_sessions.configured(gap_minutes=20 * 60)
    for times in (
        ["03-02 12:00", "03-03 06:00", "03-04 01:00", "03-04 20:00"],
        ["03-05 15:00"],
        ["03-01 23:00"],
    ):
        deliver(
            job, *(commit(time, when=f"2024-{time}", by=account(1)) for time in times)
        )
    sessions = tuples(
        store.read(commits.COMMIT_SESSIONS), "session_start", "session_end", "commits"
    )
    assert sessions == [
        (parse_timestamp("2024-03-01 23:00"), parse_timestamp("2024-03-05 15:00"), 6)
    ]


def test_replayed_batch_is_counted_exactly_once(store, deliver):
    job = commits.count_daily_commits
    deliver(job, commit("a"), commit("a", when="2024-03-02", fetched="2024-03-03"))
    deliver(
        job,
        commit("b", fetched="2024-03-05"),
        commit("c", when=None, fetched="2024-03-05"),
    )
    simulate_crash_before_checkpoint_commit(store)
    deliver(job, commit("a", fetched="2025-01-01"), commit("b", fetched="2025-01-01"))
    assert tuples(store.read(commits.DAILY_COMMIT_COUNTS)) == [
        ("acme/api", date(2024, 3, 1), 1, 1)
    ]
    assert tuples(store.read(commits.QUARANTINED_COMMITS), "sha", "reason") == [
        ("b", "late"),
        ("c", "undated"),
    ]


def test_lost_checkpoint_raises_instead_of_skipping_batches(store, deliver):
    with store.transaction() as txn:
        txn.set_note("stream_load_commits", 5)
    with pytest.raises(StreamingQueryException, match="progress was lost"):
        deliver(commits.load_commits, commit("a"))


def test_replayed_batch_is_written_exactly_once(spark, store, deliver):
    deliver(commits.land_commits, commit("a"), commit("a"))
    deliver(commits.land_commits, commit("b"))
    simulate_crash_before_checkpoint_commit(store)
    deliver(commits.land_commits, commit("c", when=None, fetched="2024-03-05"))
    assert tuples(read_feed(spark, store.root), "path") == [
        ("2024/03/01/data.json",)
    ] * 3 + [("undated/data.json",)]


def test_late_commit_merges_two_sessions(store, deliver):
    def make_commits(*times):
        return [
            commit(time, when=f"2024-03-01 {time}", by=account(1)) for time in times
        ]

    deliver(commits.build_sessions, *make_commits("10:00", "11:00", "11:30:01"))
    assert store.read(commits.COMMIT_SESSIONS).count() == 3
    deliver(commits.build_sessions, *make_commits("10:30", "09:45", "10:00"))
    sessions = tuples(store.read(commits.COMMIT_SESSIONS), "session_start", "commits")
    assert sessions == [
        (parse_timestamp("2024-03-01 09:45"), 4),
        (parse_timestamp("2024-03-01 11:30:01"), 1),
    ]


def test_late_record_resolves_failed_daily_validation(store, deliver):
    job = commits.validate_batches
    path = "2024/03/01/data.json"
    deliver(job, {"path": path, "data": '{"sha": 1, "commit": 1, "author": 1}'})
    assert tuples(store.read(commits.BATCH_VALIDATION_RESULTS)) == [
        (path, 1, 0, ["committer", "parents"], False)
    ]
    deliver(
        job,
        {"path": path, "data": '{"parents": null, "committer": 1}'},
        {"path": path, "data": ""},
    )
    assert tuples(store.read(commits.BATCH_VALIDATION_RESULTS)) == [
        (path, 2, 1, [], True)
    ]


def test_issue_transfer_moves_count_and_update_time_to_new_repo(store, deliver):
    job = issues.count_open_issues
    deliver(
        job,
        make_issue(1, "2024-03-01"),
        make_issue(2, "2024-03-05"),
        make_issue(3, "2024-03-05", repo="acme/old"),
    )
    transferred_issues = [
        make_issue(issue_id, "2024-03-09", "closed", repo="acme/new")
        for issue_id in (2, 3)
    ]
    deliver(
        job,
        *transferred_issues,
        make_issue(1, "2024-02-01", "closed", fetched="2024-03-09"),
    )
    assert tuples(store.read(issues.ISSUE_COUNTS)) == [
        ("acme/api", 1, 1, 0, parse_timestamp("2024-03-01")),
        ("acme/new", 2, 0, 2, parse_timestamp("2024-03-09")),
    ]


def test_counts_use_earliest_fetch_of_revision_regardless_of_batch_order(
    store, deliver
):
    deliver(
        issues.count_open_issues,
        make_issue(1, "2024-03-01", "open", fetched="2024-03-09"),
    )
    deliver(
        issues.count_open_issues,
        make_issue(1, "2024-03-01", "closed", fetched="2024-03-02"),
    )
    assert tuples(store.read(issues.ISSUE_COUNTS), "open_issues", "closed_issues") == [
        (0, 1)
    ]


def test_snapshots_cover_new_date_range_when_job_resumes_next_day(store, deliver):
    def make_job(end_day):
        return issues.maintain_snapshots.configured(
            dates=DateRange.ending(date(2024, 3, end_day), 1)
        )

    deliver(make_job(4), make_issue(1, "2024-03-01"), make_issue(2, "2024-03-01"))
    deliver(
        make_job(5), make_issue(2, "2024-03-03 09:00", "closed", fetched="2024-03-05")
    )
    snapshots = tuples(
        store.read(issues.LIVE_DAILY_ISSUES).selectExpr("id", "day(date)", "state")
    )
    assert snapshots[:3] == [("1", 3, "open"), ("1", 4, "open"), ("1", 5, "open")]
    assert snapshots[3:] == [("2", 3, "open"), ("2", 4, "closed"), ("2", 5, "closed")]


def compute_expected_transitions(rows):
    """Compute the expected state transitions by processing rows sequentially in arrival order."""
    latest_by_id, transitions = {}, []
    for row in sorted(rows, key=lambda row: (row["fetched_at"], row["updated_at"])):
        previous = latest_by_id.get(row["id"], {})
        if not previous or row["updated_at"] > previous["updated_at"]:
            latest_by_id[row["id"]] = row
            if row["state"] != previous.get("state"):
                revision = row["id"], row["updated_at"], row["fetched_at"], row["repo"]
                transitions.append((*revision, previous.get("state"), row["state"]))
    return sorted(transitions)


def generate_random_revisions(issue_id, count):
    """Generate synthetic revisions of one issue over a few days, including late arrivals and duplicate fetches."""
    rng, rows = Random(issue_id), []
    for _ in range(count):
        offset_minutes = rng.randrange(count * 2)
        updated_at = parse_timestamp("2024-03-09") + timedelta(minutes=offset_minutes)
        fetched_at = updated_at + timedelta(minutes=rng.choice([0, 1, 5, 300]))
        rows.append(
            make_issue(
                issue_id,
                str(updated_at),
                "open" if offset_minutes % 3 else "closed",
                str(fetched_at),
            )
        )
    return rows


def test_unskewed_issues_use_one_shuffle_and_one_sort(deliver, appended_plans):
    deliver(
        issues.emit_transitions,
        *generate_random_revisions(1, 20),
        *generate_random_revisions(2, 20),
    )
    (plan,) = appended_plans[issues.ISSUE_TRANSITIONS.name]
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_skewed_issue_is_chunked_and_emits_expected_transitions(
    store, deliver, appended_plans
):
    revision_counts = {
        1: 3 * issues.MAX_UNCHUNKED_ROWS,
        2: issues.MAX_UNCHUNKED_ROWS,
        3: 40,
        4: 1,
    }
    rows = [
        row
        for issue_id, count in revision_counts.items()
        for row in generate_random_revisions(issue_id, count)
    ]
    for is_late in (False, True):
        deliver(
            issues.emit_transitions,
            *(
                row
                for row in rows
                if (row["fetched_at"] > parse_timestamp("2024-03-11")) == is_late
            ),
        )
    assert tuples(store.read(issues.ISSUE_TRANSITIONS)) == compute_expected_transitions(
        rows
    )
    assert [
        "_chunk" in plan for plan in appended_plans[issues.ISSUE_TRANSITIONS.name]
    ] == [False, True]


def test_transitions_handle_nulls_duplicates_and_empty_batches(store, deliver):
    initial_rows = [
        make_issue(1, "2024-03-01", None),
        make_issue(2, "2024-03-01", repo=None),
        make_issue(3, "2024-03-01", fetched_at=None),
    ]
    updated_rows = [make_issue(1, "2024-03-02", ""), make_issue(2, "2024-03-02", None)]
    for rows in (initial_rows, [], updated_rows * 2):
        deliver(issues.emit_transitions, *rows)
    assert tuples(
        store.read(issues.ISSUE_TRANSITIONS),
        "id",
        "fetched_at",
        "repo",
        "from_state",
        "to_state",
    ) == [
        (1, parse_timestamp("2024-03-02"), "acme/api", None, ""),
        (2, parse_timestamp("2024-03-01"), None, None, "open"),
        (2, parse_timestamp("2024-03-02"), "acme/api", "open", None),
        (3, None, "acme/api", None, "open"),
    ]


@pytest.mark.parametrize("row", [make_issue(None, "2024-03-01"), make_issue(1, None)])
def test_transitions_reject_null_keys(deliver, row):
    with pytest.raises(StreamingQueryException, match="null in their key"):
        deliver(issues.emit_transitions, row)


def test_only_two_issue_columns_are_converted_to_pandas(deliver, capsys):
    deliver(issues.count_open_issues, make_issue(1, "2024-03-01")).explain()
    plan = capsys.readouterr().out
    (columns,) = re.findall(r"FlatMapGroupsInPandasWithState remember\((.*?)\)", plan)
    assert len(columns.split(", ")) == 2
    assert plan.count("from_json") == 1


def test_counts_handle_special_strings_nulls_and_duplicates(store, deliver):
    # Synthetic repo names that need JSON escaping or could be misparsed as other values.
    repo_names = ["", "null", "1.50", " a ", 'q"\\,]', "\x00\n\u2028", "é😀"]
    initial_ts = "2024-03-10 02:30:00.000001"
    later_ts = "2024-03-10 02:30:00.5"
    open_rows = [
        make_issue(2**63 - 1 - index, initial_ts, repo=name)
        for index, name in enumerate(repo_names)
    ]
    initial_rows = [
        *open_rows,
        make_issue(1, initial_ts, None),
        make_issue(2, initial_ts, repo=None),
        make_issue(3, initial_ts, "Open"),
        make_issue(4, None),
    ]
    closed_rows = [
        {**row, "updated_at": parse_timestamp(later_ts), "state": "closed"}
        for row in open_rows
    ]
    for rows in (
        initial_rows,
        [],
        [
            *closed_rows,
            *open_rows,
            make_issue(1, later_ts),
            make_issue(2, later_ts, "closed"),
        ]
        * 2,
    ):
        deliver(issues.count_open_issues, *rows)
    expected = [
        ("acme/api", 4, 2, 1, parse_timestamp(later_ts)),
        *((name, 1, 0, 1, parse_timestamp(later_ts)) for name in repo_names),
    ]
    assert tuples(store.read(issues.ISSUE_COUNTS)) == sorted(expected)


def test_issue_state_persists_across_arrow_batches(spark, store, deliver):
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        for days in ([1, 2, 7, 3, 4], [5, 6, 8, 6, 5]):
            deliver(
                issues.count_open_issues,
                *(make_issue(1, f"2024-03-0{day}", repo=f"acme/{day}") for day in days),
            )
    assert tuples(store.read(issues.ISSUE_COUNTS)) == [
        ("acme/8", 1, 1, 0, parse_timestamp("2024-03-08"))
    ]
