"""Tests for reading feeds from disk and writing them to the landing zone. All documents are synthetic."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, concat, lit, raise_error
from forgelens.collection.collector import collect
from forgelens.collection.endpoints import COMMIT_FEED
from forgelens.errors import NotStoredError
from forgelens.exploration import queries as exploration
from forgelens.exploration import sql as exploration_sql
from forgelens.exploration.wide_tables import (
    write_combined_documents,
    wide_table_settings,
)
from forgelens.operators.frames import create_small_df
from forgelens.quality import queries as quality
from forgelens.quality import sql as quality_sql
from forgelens.session import materialize, sql_settings
from forgelens.sources.archive import RECORDED_API_URL, RECORDED_WINDOW
from forgelens.sources.feeds import ARCHIVED_FEEDS, land_feed, read_feed, read_landed
from forgelens.sources.pages import RecordedPages
from forgelens.warehouse import queries as warehouse
from forgelens.warehouse import sql as warehouse_sql
from tests.support import (
    assert_matches_sql,
    make_dataframe,
    read_archive,
    tuples,
    write_archive,
    write_files,
)

DATED_LINE_SCHEMA = "day date, data string"


@pytest.fixture(scope="module")
def raw_zone(archive, tmp_path_factory):
    """Rebuild the raw feed files from the archived lines and write an empty archive alongside them."""
    raw_dir = tmp_path_factory.mktemp("raw") / "a zone+1"
    for feed, dataset in ARCHIVED_FEEDS.items():
        files = defaultdict(list)
        for row in sorted(
            read_archive(archive, dataset), key=lambda row: row["line_id"]
        ):
            files[row["path"]] += [] if row["data"] is None else [row["data"]]
        write_files(raw_dir / feed, files)
    return write_archive(raw_dir, changed_files=read_archive(archive, "changed_files"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (exploration.raw_file_inventory, exploration_sql.FILE_INVENTORY),
        (quality.validate_commit_batches, quality_sql.COMMIT_KEY_REPORT),
        (quality.validate_changed_files, quality_sql.CHANGED_FILES_KEY_REPORT),
        (quality.validate_repositories, quality_sql.REPOSITORY_KEY_REPORT),
        (warehouse.load_users, warehouse_sql.LOADED_USERS),
        (warehouse.load_issues, warehouse_sql.LOADED_ISSUES),
        (warehouse.gated_commit_load, warehouse_sql.BATCH_VALIDATION_REPORT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_raw_files_and_archived_lines_give_same_results(
    spark, archive, raw_zone, query, statement
):
    assert_matches_sql(query(spark, raw_zone), archive, statement)


def test_line_ids_increase_across_file_splits(spark, tmp_path):
    files = {"a.json": list(range(2000)), "b.json": list(range(700))}
    with sql_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = read_feed(spark, write_files(tmp_path, files)).dropna()
        actual = [
            (path, int(data))
            for path, _, data in tuples(lines_df, "path", "line_id", "data")
        ]
    assert actual == [
        (path, number) for path, numbers in files.items() for number in numbers
    ]


def test_cast_failures_report_source_line_numbers(spark, tmp_path):
    lines = [
        {
            "id": n,
            "updated_at": "2024-03-01T10:00:00Z",
            "number": n if n % 7 else f"#{n}",
        }
        for n in range(1, 99)
    ]
    write_files(
        tmp_path / "issues", {"a.json": lines, "b.json": lines[:7], "c.json": lines[:7]}
    )
    with sql_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        failures = tuples(
            warehouse.issue_cast_failures(spark, str(tmp_path)), "line_id", "raw_value"
        )
    assert failures == [(n, f"#{n}") for n in [7, 7, *range(7, 99, 7)]]


def test_read_feed_opens_only_requested_files(spark, tmp_path):
    feed_dir = write_files(tmp_path, {"a/data.json": [1], "b/data.json": [2]})
    (input_file,) = read_feed(
        spark, feed_dir, only=["a/data.json", "gone/data.json", "b", ""]
    ).inputFiles()
    assert input_file.endswith("/a/data.json")
    assert read_feed(spark, feed_dir, only=["gone/data.json"]).count() == 0


def test_read_feed_includes_empty_files_only_when_requested(spark, tmp_path):
    feed_dir = write_files(tmp_path, {"a.json": [1], "empty.json": []})
    assert tuples(read_feed(spark, feed_dir), "path", "data") == [("a.json", "1")]
    assert set(tuples(read_feed(spark, feed_dir, empty_files=True), "path")) == {
        ("a.json",),
        ("empty.json",),
    }


def test_read_feed_accepts_single_file(spark, tmp_path):
    write_files(tmp_path, {"data.json": [1], "other.json": [2]})
    assert tuples(
        read_feed(spark, str(tmp_path / "data.json")).dropna(), "path", "data"
    ) == [("data.json", "1")]


def test_collect_preserves_numeric_literals_and_skips_unrelated_pages(spark, store):
    numbers = '"a":12345678901234567.25,"b":1e400,"c":[1.50,-0],"d":"x: 1.50"'
    url = f"{RECORDED_API_URL}/repos/acme/api/commits?since=2024-04-01&until=2024-06-30&per_page=100"
    body = f'[{{{numbers}}},{{{numbers},"repo":0.5}}]'
    pages = [
        {"response_id": 1, "url": url, "body": body},
        {"response_id": 2, "url": "other"},
    ]
    pages_df = materialize(
        make_dataframe(spark, "api_pages", [page | {"status": 200} for page in pages])
    )
    fail_on_read_df = pages_df.withColumn(
        "body", coalesce("body", raise_error(concat("url", lit(" was read"))))
    )
    repo_list_df = make_dataframe(spark, "repo_list", [{"line": "acme/api"}])
    collect(
        COMMIT_FEED,
        repo_list_df,
        RECORDED_WINDOW,
        RecordedPages(RECORDED_API_URL, fail_on_read_df),
        store,
    )
    assert (
        tuples(read_landed(spark, store.root), "data")
        == [(f'{{{numbers},"repo":"acme/api"}}',)] * 2
    )


def test_combined_table_has_one_column_per_case_sensitive_key(spark, store, tmp_path):
    files = {
        "a.json": [{"id": 1, "ID": 2, "path": "own"}],
        "b.json": [{"a.b": [1], "id": "x"}, "[]"],
    }
    assert write_combined_documents(
        store, "all", read_feed(spark, write_files(tmp_path / "f", files)), ["path"]
    ) == ["_path"]
    with wide_table_settings(spark):
        combined_df = store.read("all")
        assert combined_df.columns == ["_path", "ID", "a.b", "id", "path"]
        assert tuples(combined_df) == [
            ("a.json", "2", None, "1", "own"),
            ("b.json", None, "[1]", "x", None),
        ]


def test_missing_feed_raises_error(spark, tmp_path):
    with pytest.raises(NotStoredError):
        read_feed(spark, str(tmp_path / "missing"))


def test_land_feed_overwrites_atomically(spark, store):
    with store.transaction() as txn:
        land_feed(
            txn,
            create_small_df(
                spark, [(date(2024, 3, 1), " a\rb "), (None, "c")], DATED_LINE_SCHEMA
            ),
        )
    expected = [("2024/03/01/data.json", " a\rb "), ("undated/data.json", "c")]
    assert tuples(read_feed(spark, store.root, "json"), "path", "data") == expected

    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("string").alias("data")
    )
    with pytest.raises(PySparkException), store.transaction() as txn:
        land_feed(txn, failing_df)
    assert tuples(read_feed(spark, store.root), "path", "data") == expected

    with store.transaction() as txn:
        land_feed(txn, create_small_df(spark, [], DATED_LINE_SCHEMA))
    assert tuples(read_landed(spark, store.root), "day", "data") == []
