"""Tests for the idempotency, atomicity and reporting of warehouse jobs.

All documents are synthetic, and some lines are deliberately corrupt.
"""

from datetime import date
from importlib.resources import files
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from forgelens.errors import ChecksFailedError, JobError, NotStoredError
from forgelens.functions.times import DateRange
from forgelens.operators.frames import create_small_df
from forgelens.sources.store import Store, Table
from forgelens.warehouse.deliveries import (
    completed_batches,
    load_batches,
    load_documents,
)
from forgelens.warehouse.loader import load_feed
from forgelens.warehouse.merges import (
    CURRENT_ISSUES,
    REPOSITORIES,
    merge_current_issues,
    merge_repositories,
)
from forgelens.warehouse.models import (
    LEADERBOARD,
    ColumnTest,
    read_leaderboard,
    run_tests,
)
from forgelens.warehouse.queries import load_audit
from forgelens.warehouse.snapshots import (
    count_issue_states,
    repair_daily_snapshots,
    store_daily_snapshots,
)
from forgelens.warehouse.sql_loader import SqlScript, load_with_scripts
from forgelens.warehouse.tables import (
    COMMITS,
    DAILY_ISSUES,
    ISSUES,
    USERS,
    init_warehouse,
)
from forgelens.warehouse.transforms import LOAD_COMMITS, LOAD_ISSUES, LOAD_USERS
from tests.support import (
    account,
    parse_timestamp,
    commit,
    make_dataframe,
    make_issue,
    tuples,
    write_files,
)


def march_date(day: int) -> date:
    return date(2024, 3, day)


@pytest.fixture
def feed(tmp_path):
    return write_files(
        tmp_path / "feed",
        {
            "a.json": [
                {
                    "sha": "c1",
                    "commit": {"author": {"date": "soon"}},
                    "committer": account(1, "new"),
                },
                {"sha": "c1", "repo": "first", "author": account(1, "old")},
                '{"sha": "cut',
                '{"sha": "cut',
            ],
            "b/c.ndjson": [
                {"sha": "c1", "repo": "second"},
                {"author": {"id": 2, "site_admin": "maybe"}},
            ],
            "empty.json": [],
            "skipped.jsonl": [{"sha": "c2"}],
        },
    )


def test_audit_reads_each_table_once_per_run_without_materializing_batches(
    spark, tmp_path, stored_steps, monkeypatch
):
    docs = [
        {"sha": f"c{n}", "author": account(n % 2), "committer": None}
        for n in (1, 2, 3, 3)
    ]
    write_files(tmp_path / "commits", {"a.json": docs, "empty.json": []})
    tables_read, original_read = [], Store.read
    monkeypatch.setattr(
        Store,
        "read",
        lambda self, table: tables_read.append(table) or original_read(self, table),
    )
    assert tuples(load_audit(spark, str(tmp_path))) == [
        (1, "commits", 2, 4, 3, 0),
        (1, "users", 2, 4, 2, 0),
        (2, "commits", 2, 4, 3, 3),
        (2, "users", 2, 4, 2, 2),
        (3, "commits", 2, 4, 0, 3),
        (3, "users", 2, 4, 0, 2),
    ]
    assert (
        tables_read.count(COMMITS),
        tables_read.count(USERS),
        len(stored_steps()),
    ) == (3, 3, 0)


def test_small_feed_is_materialized_for_key_lookup_in_larger_table(
    store, tmp_path, stored_steps
):
    for name, shas, expected_inserted, expected_steps in [
        ("first", "abc", 3, 0),
        ("large", "bcde", 2, 0),
        ("small", "ef", 1, 1),
    ]:
        feed = write_files(tmp_path / name, {"a.json": [{"sha": sha} for sha in shas]})
        report = load_feed(store, feed, [LOAD_COMMITS], commit=True)
        assert (report.targets["commits"].inserted, len(stored_steps())) == (
            expected_inserted,
            expected_steps,
        )
    assert tuples(store.read(COMMITS), "sha") == [(sha,) for sha in "abcdef"]


def test_scripts_read_upstream_outputs_and_commit_atomically(spark, store, feed):
    scripts = [
        SqlScript(
            "sizes", "SELECT length(data) AS size, '{braces}' AS text FROM staging; "
        ),
        SqlScript(
            "totals",
            "WITH s AS (SELECT * FROM sizes) SELECT count(*) AS n FROM s -- a comment",
        ),
    ]
    assert load_with_scripts(store, feed, scripts) == {"sizes": 6, "totals": 1}
    with pytest.raises(AnalysisException):
        load_with_scripts(
            store,
            feed,
            [*scripts, SqlScript("broken", "SELECT nothing FROM staging")],
            commit=True,
        )
    assert store.table_names() == []
    load_with_scripts(store, feed, scripts, commit=True)
    assert tuples(store.read("totals")) == [(6,)]
    assert not spark.catalog.tableExists("staging")


def test_all_scripts_read_same_feed_snapshot(store, feed):
    def generate_scripts():
        yield SqlScript("before", "SELECT data FROM staging")
        Path(feed, "a.json").write_text("changed in the meantime")
        yield SqlScript("after", "SELECT data FROM staging")

    load_with_scripts(store, feed, generate_scripts(), commit=True)
    assert tuples(store.read("after")) == tuples(store.read("before"))


def test_script_for_declared_table_inserts_only_new_keys(store, feed):
    null_columns_sql = ", ".join(f"NULL AS {name}" for name in COMMITS.columns[1:])
    documents_sql = "(SELECT json_documents(data) AS docs FROM staging) LATERAL VIEW explode(docs) AS doc"
    script = SqlScript(
        "commits",
        f"SELECT doc['sha'] AS sha, {null_columns_sql} FROM {documents_sql} WHERE doc['sha'] IS NOT NULL",
    )
    assert [
        load_with_scripts(store, feed, [script], commit=True)["commits"]
        for _ in range(2)
    ] == [1, 0]


def test_keyed_script_loads_incrementally(store, tmp_path):
    parents_script = SqlScript.read(
        files("forgelens.warehouse") / "scripts" / "commit_parents.sql"
    )
    scripts = [
        parents_script,
        SqlScript("edges", "SELECT count(*) AS n FROM commit_parents"),
    ]
    docs = [{"sha": f"c{n}", "parents": [{"sha": f"c{n - 1}"}]} for n in (1, 2, 3)]
    first_feed = write_files(tmp_path / "1", {"a.json": docs[:2]})
    second_feed = write_files(tmp_path / "2", {"a.json": docs[1:]})
    counts_per_run = [
        load_with_scripts(store, feed, scripts, commit=True)
        for feed in (first_feed, second_feed, second_feed)
    ]
    inserted_counts = [counts["commit_parents"] for counts in counts_per_run]
    assert inserted_counts == [2, 1, 0]
    assert tuples(store.read("commit_parents")) == [
        ("c1", "c0"),
        ("c2", "c1"),
        ("c3", "c2"),
    ]
    assert tuples(store.read("edges")) == [(3,)]
    with pytest.raises(JobError, match="columns"):
        load_with_scripts(
            store,
            first_feed,
            [SqlScript("commit_parents", "SELECT 'x' AS sha", key=("sha",))],
            commit=True,
        )


def test_numeric_literals_in_string_fields_are_loaded_verbatim(store, tmp_path):
    line_template = '{"id": 1, "updated_at": "2024-03-01T00:00:00", "title": 1.50, "url": [1e3], "labels": [{"name": 1.10}], %s}'
    feed = write_files(
        tmp_path / "feed",
        {"a.json": [line_template % '"author": {"id": 2, "login": -0}']},
    )
    load_feed(store, feed, [LOAD_ISSUES, LOAD_USERS], commit=True)
    assert tuples(store.read(ISSUES), "title", "url", "labels") == [
        ("1.50", "[1e3]", ["1.10"])
    ]
    assert tuples(store.read(USERS), "login") == [("-0",)]


def test_interrupted_batch_is_rolled_back_in_both_tables(spark, store):
    batches = {
        n: make_dataframe(spark, "commit_docs", [commit(f"c{n}", by=account(n))])
        for n in (1, 2)
    }

    def interrupt_second_batch(batch_id, table):
        if batch_id == 2:
            raise InterruptedError(table.name)

    with pytest.raises(InterruptedError, match="commits"):
        load_batches(store, batches, [COMMITS, USERS], interrupt_second_batch)
    assert (tuples(store.read(COMMITS), "sha"), tuples(store.read(USERS), "id")) == (
        [("c1",)],
        [("1",)],
    )
    assert list(load_batches(Store(spark, store.root), batches, [COMMITS, USERS])) == [
        2
    ]
    assert (
        tuples(completed_batches(store), "batch", "inserted", "stored")
        == [(1, 1, 1)] * 2 + [(2, 1, 2)] * 2
    )
    init_warehouse(store, commit=True)
    assert list(load_batches(store, {1: batches[1]}, [COMMITS])) == [1]


def test_snapshot_repair_removes_duplicates_without_rewriting_other_partitions(
    spark, store
):
    on_time_issues = [
        make_issue(10, "2024-03-01 09:00"),
        make_issue(10, "2024-03-03 12:00", "closed"),
        make_issue(11, "2024-03-03 00:00"),
    ]
    load_documents(store, make_dataframe(spark, "issue_docs", on_time_issues), [ISSUES])
    assert store_daily_snapshots(store, march_date(4)) == {
        march_date(1): 0,
        march_date(2): 1,
        march_date(3): 2,
        march_date(4): 2,
    }

    load_documents(
        store,
        make_dataframe(
            spark, "issue_docs", [make_issue(11, "2024-03-03 15:00", "closed")]
        ),
        [ISSUES],
    )
    assert store_daily_snapshots(store, march_date(4)) == {
        march_date(1): 0,
        march_date(2): 0,
        march_date(3): 0,
        march_date(4): 1,
    }
    assert tuples(count_issue_states(store.read(DAILY_ISSUES)))[-1] == (
        march_date(4),
        "acme/api",
        0,
        2,
    )

    unaffected_files = {
        file
        for file in store.read(DAILY_ISSUES).inputFiles()
        if f"date={march_date(4)}" not in file
    }
    corrections_df = repair_daily_snapshots(store, DateRange.ending(march_date(4)))
    assert tuples(corrections_df, "id", "date", "action", "old_state") == [
        ("11", march_date(4), "replace", "open")
    ]
    assert store.read(DAILY_ISSUES).count() == 5
    assert unaffected_files < set(store.read(DAILY_ISSUES).inputFiles())
    assert repair_daily_snapshots(store, DateRange.ending(march_date(4))).count() == 0


def test_merge_ignores_replayed_batches_and_stale_revisions(spark, store):
    newer_df = make_dataframe(
        spark, "issue_docs", [make_issue(1, "2024-03-02", "closed")]
    )
    older_df = make_dataframe(
        spark, "issue_docs", [make_issue(1, "2024-03-01", fetched="2024-03-09")]
    )
    assert [
        merge_current_issues(store, df, batch_id)
        for batch_id, df in enumerate([newer_df, older_df, newer_df], start=1)
    ] == [1, 0, 0]
    assert tuples(store.read(CURRENT_ISSUES), "state", "first_batch", "last_batch") == [
        ("closed", 1, 1)
    ]


def test_repository_merge_handles_out_of_order_batches(spark, store):
    for name, day, stars in [
        ("a/new", 3, None),
        ("a/old", 1, 5),
        ("a/new", 2, 6),
        ("a/old", 1, 5),
    ]:
        repo_doc = {
            "id": 1,
            "full_name": name,
            "stargazers_count": stars,
            "fetched_at": parse_timestamp(f"2024-03-0{day}"),
        }
        merge_repositories(store, make_dataframe(spark, "repo_docs", [repo_doc]))
    merged_rows = tuples(
        store.read(REPOSITORIES),
        "full_name",
        "stargazers_count",
        "first_seen",
        "former_names",
    )
    assert merged_rows == [("a/new", None, parse_timestamp("2024-03-01"), ["a/old"])]


def test_leaderboard_is_sorted_and_matches_view(spark, store):
    with pytest.raises(NotStoredError, match="commits"):
        LEADERBOARD.save_as_table(store)
    users = [account(1, "ash"), account(2, "kai"), account(2, "renamed")]
    users += [account(3, "web-flow"), account(4, kind="Bot")]
    docs = [commit(f"c{n}", by=user) for n, user in enumerate([*users, None])]
    load_documents(store, make_dataframe(spark, "commit_docs", docs), [COMMITS, USERS])
    LEADERBOARD.save_as_table(store)
    LEADERBOARD.create_view(store)
    assert read_leaderboard(store).collect() == [
        ("kai", "acme/api", 2),
        ("ash", "acme/api", 1),
    ]
    assert tuples(spark.table("top_committers")) == tuples(read_leaderboard(store))
    load_documents(
        Store(spark, store.root),
        make_dataframe(spark, "commit_docs", [commit("later", by=users[0])]),
        [COMMITS],
    )
    assert tuples(spark.table("top_committers"), "login", "count") == [
        ("ash", 2),
        ("kai", 2),
    ]


def test_column_tests_report_results_and_violations(spark, store):
    with store.transaction() as txn:
        txn.replace(
            Table("m"),
            create_small_df(spark, [(1, None), (1, None), (2, 3)], "a int, b int"),
        )
    results = run_tests(
        store,
        [
            ColumnTest("m", column, test)
            for column in "ab"
            for test in ("unique", "not_null")
        ],
    )
    assert list(results.found.values()) == [1, 0, 0, 1]
    assert tuples(results.violations) == [
        ("m", "a", "unique", "1", 2),
        ("m", "b", "not_null", None, 2),
    ]
    with pytest.raises(ChecksFailedError, match="m.a:unique, m.b:not_null"):
        results.require()
