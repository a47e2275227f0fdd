"""Streaming jobs over issue documents, whose revisions may be late, duplicated or out of order.

Per-issue state lives in Spark's state store, so a batch does not need to read the output tables.
"""

from __future__ import annotations

import json
from dataclasses import replace

import pandas as pd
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
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from forgelens import entities
from forgelens.functions.documents import STRICT_JSON
from forgelens.functions.times import DateRange, moment, descending_time_key
from forgelens.operators.keys import materialize_filter_keys, first_per_key
from forgelens.operators.ordered import ChunkedWindow
from forgelens.session import materialize, materialize_with_metrics
from forgelens.sources.store import Store, Table, Transaction
from forgelens.streaming.runner import TotalsAggregation, stream_job, write_batches
from forgelens.warehouse.deliveries import load_documents
from forgelens.warehouse.snapshots import build_daily_snapshots
from forgelens.warehouse.tables import DAILY_ISSUES, ISSUES

# Like daily_issues, but a late revision replaces the row that it supersedes.
LIVE_DAILY_ISSUES = Table("live_daily_issues", DAILY_ISSUES.schema, key=("id", "date"))

COUNTED_ISSUES = Table(
    "counted_issues",
    "id bigint, updated_at timestamp_ntz, fetched_at timestamp_ntz, repo string, state string",
    key=("id",),
)
ISSUE_COUNTS = Table(
    "issue_counts",
    "repo string, issues bigint, open_issues bigint, closed_issues bigint, last_update timestamp_ntz",
    key=("repo",),
)
ISSUE_TRANSITIONS = Table(
    "issue_transitions",
    """id bigint, updated_at timestamp_ntz, fetched_at timestamp_ntz, repo string, from_state string,
    to_state string""",
    key=("id", "updated_at"),
)

_REVISION_COLUMNS = ("id", "updated_at", "fetched_at", "repo", "state")
# Issues with more rows than this in a batch are chunked. It is the size of a history chunk: an hour at one row a second.
MAX_UNCHUNKED_ROWS = 3600


@stream_job("issue_docs")
def maintain_snapshots(
    docs: DataFrame, warehouse: Store, dates: DateRange
) -> DataStreamWriter:
    """Append new revisions to the revision log, and maintain one up-to-date snapshot row per issue and date.

    A revision can only be superseded by newer ones, so each batch reads the log from its own oldest revision onward.
    If the job restarts with a different date range, its first batch backfills that range from the full log.
    """

    def process_batch(txn: Transaction, batch: DataFrame, _: int) -> None:
        inserted = load_documents(txn, batch, [ISSUES])[ISSUES]
        date_range = f"{dates.first}/{dates.last}"
        revisions = txn.read(ISSUES)
        if txn.note("live_dates") == date_range:
            if not inserted.rows:
                return
            time_filter = col("updated_at") >= moment(
                inserted.read().agg(F.min("updated_at")).first()[0]
            )
            revisions = txn.read(ISSUES, among=inserted.read().select("id")).where(
                time_filter
            )
        txn.upsert(LIVE_DAILY_ISSUES, build_daily_snapshots(revisions, dates))
        txn.set_note("live_dates", date_range)

    return write_batches(docs, warehouse, "maintain_snapshots", process_batch)


@stream_job("issue_docs", *_REVISION_COLUMNS)
def count_open_issues(docs: DataFrame, warehouse: Store) -> DataStreamWriter:
    """Maintain each issue's latest row and per-repository counts as issues are closed, reopened or transferred."""

    def process_batch(txn: Transaction, batch: DataFrame, _: int) -> DataFrame:
        changes = materialize(_get_issue_changes(batch))
        txn.upsert(COUNTED_ISSUES, changes)
        return _compute_count_deltas(changes)

    aggregation = TotalsAggregation(
        f"{ISSUE_COUNTS.schema}, moved_out timestamp_ntz", _aggregate_count_deltas
    )
    return write_batches(
        _with_previous_state(docs),
        warehouse,
        "count_open_issues",
        process_batch,
        aggregation,
    )


def _with_previous_state(docs: DataFrame) -> DataFrame:
    """Return each batch's rows, flagged as ``new``, plus the latest row from earlier batches for each of its issues.

    An issue's rows are processed in chunks, and only its latest row is kept as state. Spark converts each column to
    pandas per group, which costs far more than the processing, so all fields except the id are packed in a JSON array.
    """

    def update_state(key, chunks, state):
        latest = [state.get[1:]] if state.exists else []
        if latest:
            yield pd.DataFrame(
                {"id": key, "fields": [json.dumps([*latest[0], "false"])]}
            )
        for chunk in chunks:
            rows = [json.loads(fields)[:-1] for _, fields in chunk.to_numpy().tolist()]
            latest = [
                max(
                    sorted(latest + rows, key=lambda row: row[1]),
                    key=lambda row: row[0],
                )
            ]
            yield chunk
        state.update((*key, *latest[0]))

    # Encode timestamps as strings, which preserves their sort order and avoids time zone conversion.
    state_schema = (
        "id bigint, updated_at string, fetched_at string, repo string, state string"
    )
    flagged = docs.select(*_REVISION_COLUMNS, lit(True).alias("new"))
    dtypes = flagged.drop("id").dtypes
    fields_json = to_json(array(*(col(name).cast("string") for name, _ in dtypes)))
    grouped = flagged.select("id", fields_json.alias("fields")).groupBy("id")
    rows = grouped.applyInPandasWithState(
        update_state, "id bigint, fields string", state_schema, "update", "NoTimeout"
    )
    rows = rows.withColumn("fields", from_json("fields", "array<string>", STRICT_JSON))
    return rows.select(
        "id",
        *(
            col("fields")[i].cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(dtypes)
        ),
    )


def _get_issue_changes(batch: DataFrame) -> DataFrame:
    """Return the new rows that become their issue's latest, each with the ``old`` row it replaces, if any."""
    row = struct(
        descending_time_key("updated_at"),
        "fetched_at",
        "new",
        "updated_at",
        "repo",
        "state",
    )
    issues = batch.groupBy("id").agg(
        F.min(row).alias("current"), F.min(when(~col("new"), row)).alias("old")
    )
    return issues.select("id", "current.*", "old").where("new")


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Compute per-repository count deltas: +1 for each changed issue's new row and -1 for its old row."""

    def build_delta(row: Column, sign: int, is_transfer: Column) -> Column:
        fields = [row[name].alias(name) for name in ("repo", "state", "updated_at")]
        return struct(
            *fields,
            lit(sign).alias("step"),
            when(is_transfer, row["updated_at"]).alias("moved_out"),
        )

    increment = build_delta(struct("repo", "state", "updated_at"), 1, lit(False))
    decrement = build_delta(col("old"), -1, col("old.repo") != col("repo"))
    deltas = changes.select(inline(array(increment, decrement))).where(
        isnotnull("repo")
    )
    return deltas.groupBy("repo").agg(
        F.sum("step").alias("issues"),
        *entities.state_counts(col("step")),
        F.max("updated_at").alias("last_update"),
        F.max("moved_out").alias("moved_out"),
    )


def _aggregate_count_deltas(steps: DataFrame, warehouse: Store) -> DataStreamWriter:
    def process_batch(txn: Transaction, batch: DataFrame, _: int) -> None:
        # A running max cannot be retracted. Recompute it only where the issue that set it was transferred out.
        needs_recompute = (col("moved_out") == col("last_update")) & (col("issues") > 0)
        counts, metrics = materialize_with_metrics(
            batch, doubtful=count_if(needs_recompute)
        )
        if metrics["doubtful"]:
            remaining_issues = txn.read(
                COUNTED_ISSUES, among=counts.where(needs_recompute).select("repo")
            )
            latest = remaining_issues.groupBy("repo").agg(
                F.max("updated_at").alias("found")
            )
            counts = counts.join(latest, "repo", "left").withColumn(
                "last_update", coalesce("found", "last_update")
            )
        txn.upsert(
            ISSUE_COUNTS, counts.where("issues > 0"), removed=counts.where("issues = 0")
        )

    totals = steps.groupBy("repo").agg(
        *(
            F.sum(name).alias(name)
            for name in ("issues", "open_issues", "closed_issues")
        ),
        *(F.max(name).alias(name) for name in ("last_update", "moved_out")),
    )
    return write_batches(totals, warehouse, "issue_counts", process_batch)


@stream_job("issue_docs", *_REVISION_COLUMNS)
def emit_transitions(docs: DataFrame, warehouse: Store) -> DataStreamWriter:
    """Append an event when an issue first appears or a newer revision changes its state.

    A revision that arrives after a newer one is ignored, so events never need to be retracted.
    """

    def process_batch(txn: Transaction, batch: DataFrame, _: int) -> None:
        txn.append(ISSUE_TRANSITIONS, _get_batch_transitions(materialize(batch)))

    return write_batches(
        _with_previous_state(docs), warehouse, "emit_transitions", process_batch
    )


def _get_batch_transitions(batch: DataFrame) -> DataFrame:
    """Return a batch's state transitions. Most issues need one shuffle and sort; hot keys are chunked across tasks."""
    history_window = entities.issue_history_window()
    rows = batch.withColumn("age", descending_time_key("updated_at"))
    chunked_window = replace(history_window, order=["age"], chunk=-history_window.chunk)
    unchunked_window = replace(chunked_window, chunk=None)
    hot_keys, hot_key_count = materialize_filter_keys(
        rows.groupBy("id").count().where(col("count") > MAX_UNCHUNKED_ROWS).select("id")
    )
    if not hot_key_count:
        return _detect_transitions(rows.repartition("id"), unchunked_window)
    non_skewed = _detect_transitions(
        rows.join(hot_keys, "id", "left_anti").repartition("id"), unchunked_window
    )
    return non_skewed.union(
        _detect_transitions(rows.join(hot_keys, "id", "left_semi"), chunked_window)
    )


def _detect_transitions(rows: DataFrame, desc_window: ChunkedWindow) -> DataFrame:
    """Detect state transitions in the ``new`` rows. All steps are keyed on ``id`` and ``age`` to share one sort."""
    arrival_order = struct("new", "fetched_at")
    revisions = first_per_key(rows, ["id", "age"], ["new", "fetched_at"])
    # Drop out-of-order revisions, which arrived after a newer one.
    in_order = desc_window.with_running_min(revisions, earliest=arrival_order).where(
        col("earliest") == arrival_order
    )
    candidates = desc_window.with_neighbours(in_order, "state").where("new")
    candidates = candidates.withColumns(
        {"from_state": col("following.state"), "to_state": col("state")}
    )
    return candidates.where(~col("to_state").eqNullSafe(col("from_state"))).select(
        *ISSUE_TRANSITIONS.columns
    )
