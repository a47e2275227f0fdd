"""Warehouse jobs over the archive. Each builds a new warehouse in the shared scratch directory and queries it."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from forgelens import entities
from forgelens.functions.names import pad_empty_labels
from forgelens.functions.times import LOOKBACK_DAYS, DateRange, moment
from forgelens.operators.frames import create_small_df, union_by_name
from forgelens.quality.required_keys import ValidationSuite
from forgelens.session import run_concurrently
from forgelens.sources.archive import ACTIVITY_RANGE, read_dataset
from forgelens.sources.feeds import (
    LOADED_SUFFIX,
    is_archived,
    locate_feed,
    read_feed,
    with_line_numbers,
)
from forgelens.sources.store import Store, Table
from forgelens.warehouse.deliveries import (
    completed_batches,
    load_batches,
    load_documents,
)
from forgelens.warehouse.loader import load_feed, load_passing_batches
from forgelens.warehouse.merges import (
    CURRENT_ISSUES,
    REPOSITORIES,
    merge_current_issues,
    merge_repositories,
)
from forgelens.warehouse.models import (
    LEADERBOARD,
    LEADERBOARD_TESTS,
    read_leaderboard,
    run_tests,
)
from forgelens.warehouse.snapshots import (
    repair_daily_snapshots,
    state_as_of,
    store_daily_snapshots,
)
from forgelens.warehouse.sql_loader import SqlScript, load_with_scripts
from forgelens.warehouse.tables import (
    COMMITS,
    DAILY_ISSUES,
    ISSUES,
    TABLES,
    USERS,
    init_warehouse,
)
from forgelens.warehouse.transforms import (
    LOAD_COMMITS,
    LOAD_ISSUES,
    LOAD_USERS,
    Transform,
    find_cast_failures,
)

TODAY = ACTIVITY_RANGE.last

# Arrival date boundaries used to split the archive into batches.
BATCH_STARTS = (date(2024, 1, 1), date(2024, 6, 1))


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Rebuild a populated warehouse and report each table's columns and row counts after init and after loading."""
    warehouse = Store.scratch(spark)
    for _ in range(2):
        init_warehouse(warehouse, commit=True)
        initial_dfs = {name: warehouse.read(name) for name in TABLES}
        load_documents(
            warehouse, read_dataset(spark, data_dir, "commit_docs"), [COMMITS, USERS]
        )
        load_documents(warehouse, read_dataset(spark, data_dir, "issue_docs"), [ISSUES])
        store_daily_snapshots(warehouse, today)

    def summarize_table(name: str) -> DataFrame:
        loaded_df = warehouse.read(name)
        combined_df = (
            initial_dfs[name]
            .select(lit(False).alias("loaded"))
            .union(loaded_df.select(lit(True)))
        )
        return combined_df.select(
            lit(name).alias("table_name"),
            lit(loaded_df.columns).alias("column_names"),
            count_if(~col("loaded")).alias("rows_after_init"),
            count_if("loaded").alias("rows_loaded"),
        )

    return union_by_name(map(summarize_table, TABLES))


def load_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw commit files and return the commits table."""
    return _load_table(spark, locate_feed(spark, data_dir, "commits"), LOAD_COMMITS)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts in the raw commit files and return the users table."""
    return _load_table(spark, locate_feed(spark, data_dir, "commits"), LOAD_USERS)


def load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw issue files and return the issue revisions table."""
    return _load_table(spark, locate_feed(spark, data_dir, "issues"), LOAD_ISSUES)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load commits and users three times (dry run, committed run, rerun) and report the counts for each run."""
    warehouse, rows = Store.scratch(spark), []
    for run_id, commit in enumerate([False, True, True], start=1):
        report = load_feed(
            warehouse,
            locate_feed(spark, data_dir, "commits"),
            [LOAD_COMMITS, LOAD_USERS],
            commit,
        )
        for table_name, target_report in report.targets.items():
            stored_count = warehouse.count(TABLES[table_name])
            rows.append(
                (
                    run_id,
                    table_name,
                    report.files,
                    report.staged,
                    target_report.inserted,
                    stored_count,
                )
            )
    schema = "run int, target string, files bigint, staged bigint, inserted bigint, stored bigint"
    return create_small_df(spark, rows, schema)


def load_custom_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's commits and merges with the two example SQL scripts."""
    warehouse = Store.scratch(spark)
    scripts = [
        SqlScript.read(files(__package__) / "scripts" / name)
        for name in ("commit_parents.sql", "repo_merges.sql")
    ]
    load_with_scripts(
        warehouse, locate_feed(spark, data_dir, "commits"), scripts, commit=True
    )
    return warehouse.read("repo_merges")


def accumulate_custom_tables(
    spark: SparkSession,
    data_dir: str,
    first_until: str = "2024/04/01",
    next_from: str = "2024/03/29",
) -> DataFrame:
    """Incrementally load commit graph edges with SQL scripts over two overlapping file ranges, rerunning the second."""
    warehouse = Store.scratch(spark)
    scripts_dir = files(__package__) / "scripts" / "history"
    scripts = [
        SqlScript.read(scripts_dir / name)
        for name in ("commit_parents.sql", "repo_links.sql")
    ]
    lines = read_feed(spark, locate_feed(spark, data_dir, "commits"), LOADED_SUFFIX)
    path = col("path")
    for load_id, path_filter in enumerate(
        [path < first_until, path >= next_from, path >= next_from], start=1
    ):
        load_with_scripts(
            warehouse,
            lines.filter(path_filter),
            scripts,
            commit=True,
            parameters={"load": load_id},
        )
    edges_df = warehouse.read("commit_parents")
    links_df = warehouse.read("repo_links")
    joined_df = edges_df.join(links_df, edges_df["repo"].eqNullSafe(links_df["repo"]))
    return joined_df.select(edges_df["*"], links_df["pairs"].alias("repo_pairs"))


def gated_commit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the daily commit files that pass required-key validation, and report on every file."""
    suite = ValidationSuite.load("commits")
    feed = locate_feed(spark, data_dir, "commits")
    lines = read_feed(spark, feed, empty_files=True).filter(suite.covers(col("path")))
    return load_passing_batches(
        Store.scratch(spark), lines, suite.required_keys, [LOAD_COMMITS]
    )


def issue_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw issue value that a load would reject, with its file, line and field."""
    feed = locate_feed(spark, data_dir, "issues")
    lines = read_feed(spark, feed, LOADED_SUFFIX)
    failures_df = find_cast_failures(lines, LOAD_ISSUES)
    return failures_df if is_archived(feed) else with_line_numbers(failures_df, lines)


def insert_new_commits(
    spark: SparkSession, data_dir: str, filled_until: date = date(2024, 6, 1)
) -> DataFrame:
    """Load a batch that overlaps the existing commits by the lookback window, and return the inserted rows."""
    docs = read_dataset(spark, data_dir, "commit_docs")
    fetched_at = col("fetched_at")
    batches = {
        1: docs.filter(fetched_at < moment(filled_until)),
        2: docs.filter(
            fetched_at >= moment(filled_until - timedelta(days=LOOKBACK_DAYS))
        ),
    }
    return load_batches(Store.scratch(spark), batches, [COMMITS])[2][COMMITS].read()


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, stop_in_batch: int = 2
) -> DataFrame:
    """Simulate a failure between a load's two table writes, restart the load, and report on every batch."""

    def inject_failure(batch_id: int, table: Table) -> None:
        if (batch_id, table) == (stop_in_batch, COMMITS):
            raise InterruptedError

    batches = entities.split_by_arrival_time(
        read_dataset(spark, data_dir, "commit_docs"), BATCH_STARTS
    )
    warehouse = Store.scratch(spark)
    with suppress(InterruptedError):
        load_batches(warehouse, batches, [COMMITS, USERS], on_written=inject_failure)
    reopened_warehouse = Store(spark, warehouse.root)
    load_batches(reopened_warehouse, batches, [COMMITS, USERS])
    return completed_batches(reopened_warehouse)


def daily_issue_snapshots(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Store start-of-day snapshots of each issue for ``today`` and the previous three days."""
    warehouse = _store_with_issues(read_dataset(spark, data_dir, "issue_docs"))
    store_daily_snapshots(warehouse, today)
    return warehouse.read(DAILY_ISSUES)


def daily_issues_backfill(
    spark: SparkSession, data_dir: str, today: date = TODAY, num_days: int = 90
) -> DataFrame:
    """Backfill ``num_days`` of daily snapshots in one run, into a table that already has the most recent dates."""
    warehouse = _store_with_issues(read_dataset(spark, data_dir, "issue_docs"))
    store_daily_snapshots(warehouse, today)
    store_daily_snapshots(warehouse, today, num_days)
    return warehouse.read(DAILY_ISSUES)


def daily_issues_late_revisions(
    spark: SparkSession,
    data_dir: str,
    nights: Sequence[date] = (TODAY, date(2024, 7, 1)),
) -> DataFrame:
    """Run the snapshot job for each date in ``nights`` and flag the rows superseded by late-arriving revisions."""
    docs = read_dataset(spark, data_dir, "issue_docs")
    warehouse = Store.scratch(spark)
    batches = entities.split_by_arrival_time(
        docs, [run_date + timedelta(days=1) for run_date in nights]
    )
    for batch_id, run_date in enumerate(nights, start=1):
        load_documents(warehouse, batches[batch_id], [ISSUES])
        store_daily_snapshots(warehouse, run_date)
    # Each (id, date) window partition has at most one row per nightly run.
    latest_updated_at = F.max("updated_at").over(Window.partitionBy("id", "date"))
    return warehouse.read(DAILY_ISSUES).withColumn(
        "superseded", col("updated_at") < latest_updated_at
    )


def daily_issues_repair(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 5, 1),
    last: date = date(2024, 5, 31),
) -> DataFrame:
    """Store a month's snapshots as known at month end, repair them with late-arriving data, and list the changes."""
    docs = read_dataset(spark, data_dir, "issue_docs")
    on_time_df, late_df = entities.split_by_arrival_time(
        docs, [last + timedelta(days=1)]
    ).values()
    warehouse = _store_with_issues(on_time_df)
    store_daily_snapshots(warehouse, last, (last - first).days)
    load_documents(warehouse, late_df, [ISSUES])
    corrections_df = repair_daily_snapshots(warehouse, DateRange(first, last))
    change_cols = ["action", "old_updated_at", "old_state", "updated_at", "state"]
    return corrections_df.select(col("id").cast("bigint"), "date", *change_cols)


def issues_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 15, 12)
) -> DataFrame:
    """Return each issue's state as of ``cutoff``, deriving its opening revision if that was never observed."""
    detail_cols = ["state", "comments", "created_at"]
    revisions_df = entities.deduplicate_revisions(
        read_dataset(spark, data_dir, "issue_docs"),
        *["repo", "number", "title", *detail_cols, "closed_at"],
        label_names=pad_empty_labels(col("labels.name")),
    )
    return state_as_of(revisions_df, cutoff).select(
        "id",
        "repo",
        "number",
        "title",
        "label_names",
        *detail_cols,
        "updated_at",
        "closed_at",
        "derived",
    )


def upsert_current_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert issue documents batch by batch and return the current issues table."""
    warehouse = Store.scratch(spark)
    for batch_id, docs in entities.split_by_arrival_time(
        read_dataset(spark, data_dir, "issue_docs"), BATCH_STARTS
    ).items():
        merge_current_issues(warehouse, docs, batch_id)
    return warehouse.read(CURRENT_ISSUES)


def upsert_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert repository metadata batch by batch and return the repositories table."""
    warehouse = Store.scratch(spark)
    for docs in entities.split_by_arrival_time(
        read_dataset(spark, data_dir, "repo_docs"), BATCH_STARTS[:1]
    ).values():
        merge_repositories(warehouse, docs)
    return warehouse.read(REPOSITORIES)


def top_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load commits and users, and build the all-time leaderboard of human committers per repository."""
    return read_leaderboard(
        _store_with_leaderboard(read_dataset(spark, data_dir, "commit_docs"))
    )


def top_committers_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the leaderboard's data quality tests and return the violations."""
    results = run_tests(
        _store_with_leaderboard(read_dataset(spark, data_dir, "commit_docs")),
        LEADERBOARD_TESTS,
    )
    return results.violations.selectExpr("test_name", "value AS login", "records")


def _load_table(spark: SparkSession, feed: str, transform: Transform) -> DataFrame:
    warehouse = Store.scratch(spark)
    load_feed(warehouse, feed, [transform], commit=True)
    return warehouse.read(transform.table)


def _store_with_issues(docs: DataFrame) -> Store:
    warehouse = Store.scratch(docs.sparkSession)
    load_documents(warehouse, docs, [ISSUES])
    return warehouse


def _store_with_leaderboard(docs: DataFrame) -> Store:
    warehouse = Store.scratch(docs.sparkSession)
    load_documents(warehouse, docs, [COMMITS, USERS])
    LEADERBOARD.save_as_table(warehouse)
    return warehouse
