"""Refresh pipelines that build the leaderboard and the issue backlog from the host's API pages.

A project directory contains ``raw/commits``, ``raw/issues`` and ``warehouse``. Each stage's output is
committed together with its completion marker. A run restarted with the same ID therefore resumes after
its last completed stage and, in particular, does not fetch the data again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, from_json, substring, when

from forgelens.collection.collector import collect
from forgelens.collection.endpoints import COMMIT_FEED, ISSUE_FEED, Feed
from forgelens.functions.documents import build_string_schema
from forgelens.functions.names import DAILY_FILE_PATTERN
from forgelens.functions.times import LOOKBACK_DAYS, DateRange, TimeWindow
from forgelens.quality.required_keys import ValidationSuite
from forgelens.sources.feeds import read_feed
from forgelens.sources.pages import PageSource
from forgelens.sources.store import Store, Table, Transaction
from forgelens.warehouse.loader import COLLECTION_ORDER, load_feed, load_passing_batches
from forgelens.warehouse.models import LEADERBOARD
from forgelens.warehouse.snapshots import count_issue_states, store_daily_snapshots
from forgelens.warehouse.tables import DAILY_ISSUES
from forgelens.warehouse.transforms import LOAD_COMMITS, LOAD_ISSUES, LOAD_USERS

log = logging.getLogger(__name__)

Stage = Callable[[Transaction], object]

ISSUE_BACKLOG = Table(
    "issue_backlog",
    "date date, repo string, open_issues bigint, closed_issues bigint",
    partition_by="date",
)


@dataclass(frozen=True)
class Refresh:
    """A refresh run for a project directory. ``run_id`` distinguishes a restart from a new run."""

    project_dir: str
    run_id: str
    repo_list: DataFrame
    window: TimeWindow
    source: PageSource

    @property
    def warehouse(self) -> Store:
        """The project's warehouse."""
        return Store(self.repo_list.sparkSession, f"{self.project_dir}/warehouse")

    def leaderboard(self, stop_after: str | None = None) -> list[str]:
        """``land`` commits, validate and ``load`` them, and ``rank`` committers. Return the stages that ran."""
        stages = {
            "land": lambda _: self._land(COMMIT_FEED),
            "load": self._load_commits,
            "rank": LEADERBOARD.save_as_table,
        }
        return self._run("leaderboard", stages, stop_after)

    def issue_backlog(
        self, stop_after: str | None = None, num_days: int = LOOKBACK_DAYS
    ) -> list[str]:
        """``land`` and ``load`` issues, ``snapshot`` the window's last ``num_days`` days, and ``count`` by state."""
        end_date = self.window.end.date()
        stages = {
            "land": lambda _: self._land(ISSUE_FEED),
            "load": self._load_issues,
            "snapshot": lambda txn: store_daily_snapshots(txn, end_date, num_days),
            "count": lambda txn: _update_issue_backlog(
                txn, DateRange.ending(end_date, num_days)
            ),
        }
        return self._run("issue_backlog", stages, stop_after)

    def _run(
        self, pipeline_name: str, stages: Mapping[str, Stage], stop_after: str | None
    ) -> list[str]:
        if stop_after is not None and stop_after not in stages:
            raise ValueError(f"the stages are {', '.join(stages)}, not {stop_after}")
        checkpoint_key = f"refresh_{pipeline_name}"
        already_completed = self.warehouse.note(checkpoint_key, {}).get(self.run_id, [])
        executed = []
        for stage, run_stage in stages.items():
            if stage not in already_completed:
                with self.warehouse.transaction() as txn:
                    run_stage(txn)
                    executed.append(stage)
                    txn.set_note(
                        checkpoint_key, {self.run_id: already_completed + executed}
                    )
            log.info("%s, run %s: %s is done", pipeline_name, self.run_id, stage)
            if stage == stop_after:
                break
        return executed

    def _raw(self, feed: Feed) -> str:
        return f"{self.project_dir}/raw/{feed.name}"

    def _land(self, feed: Feed) -> None:
        # The raw feed is a separate store, so it keeps its own record of which run landed it.
        raw_store = Store(self.repo_list.sparkSession, self._raw(feed))
        if raw_store.note("run_id") != self.run_id:
            with raw_store.transaction() as txn:
                collect(
                    feed, self.repo_list, self.window, self.source, txn, keep_order=True
                )
                txn.set_note("run_id", self.run_id)

    def _load_commits(self, txn: Transaction) -> None:
        # Commits with invalid dates share a directory, but are validated in separate batches by raw date value.
        raw_date = from_json("data", build_string_schema([COMMIT_FEED.dated_by]))[
            "commit"
        ]["committer"]["date"]
        undated_batch_key = concat_ws("#", "path", substring(raw_date, 1, 10))
        batch_key = when(col("path").rlike(DAILY_FILE_PATTERN), col("path")).otherwise(
            undated_batch_key
        )
        lines = read_feed(txn.spark, self._raw(COMMIT_FEED)).withColumn(
            "path", batch_key
        )
        required_keys = ValidationSuite.load("commits").required_keys
        transforms = [LOAD_COMMITS, LOAD_USERS]
        load_passing_batches(
            txn, lines, required_keys, transforms, precedence=COLLECTION_ORDER
        )

    def _load_issues(self, txn: Transaction) -> None:
        load_feed(
            txn,
            self._raw(ISSUE_FEED),
            [LOAD_ISSUES],
            commit=True,
            precedence=COLLECTION_ORDER,
        )


def _update_issue_backlog(txn: Transaction, date_range: DateRange) -> None:
    snapshots = txn.read(DAILY_ISSUES, partitions=date_range.days())
    txn.replace_partitions(ISSUE_BACKLOG, count_issue_states(snapshots))
