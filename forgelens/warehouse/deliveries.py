"""Batch loading of typed documents. Each batch is deduplicated by key, keeping the earliest arrival."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelens import entities
from forgelens.functions.names import pad_empty_labels
from forgelens.operators.frames import create_small_df
from forgelens.session import run_concurrently
from forgelens.sources.store import Store, Table, WriteResult
from forgelens.warehouse.tables import COMMITS, COMPLETED_BATCHES, ISSUES, USERS

log = logging.getLogger(__name__)


def commit_rows(docs: DataFrame) -> DataFrame:
    """Return deduplicated rows for the commits table."""
    return entities.deduplicate_commits(
        docs,
        "node_id",
        author_id="author.id",
        created_at="commit.author.date",
        committer_id="committer.id",
    )


def user_rows(docs: DataFrame) -> DataFrame:
    """Extract distinct accounts from commit documents for the users table."""
    return entities.get_distinct_accounts(
        docs, *(name for name in USERS.columns if name not in USERS.key)
    )


def issue_rows(docs: DataFrame) -> DataFrame:
    """Return deduplicated revisions for the issues table."""
    passthrough_cols = [
        name for name in ISSUES.columns if name not in (*ISSUES.key, "labels")
    ]
    return entities.deduplicate_revisions(
        docs, *passthrough_cols, labels=pad_empty_labels(col("labels.name"))
    )


_ROW_BUILDERS = {COMMITS: commit_rows, USERS: user_rows, ISSUES: issue_rows}


def load_documents(
    warehouse: Store, docs: DataFrame, tables: Sequence[Table]
) -> dict[Table, WriteResult]:
    """Insert rows with new keys into all the tables in a single transaction."""
    with warehouse.transaction() as txn:
        results = run_concurrently(
            txn.spark,
            lambda table: txn.insert_new(table, _ROW_BUILDERS[table](docs)),
            tables,
        )
    results_by_table = dict(zip(tables, results, strict=True))
    log.info(
        "inserted %s",
        {table.name: result.rows for table, result in results_by_table.items()},
    )
    return results_by_table


def load_batches(
    warehouse: Store,
    batches: Mapping[int, DataFrame],
    tables: Sequence[Table],
    on_written: Callable[[int, Table], None] | None = None,
) -> dict[int, dict[Table, WriteResult]]:
    """Load batches in ID order, skipping those already marked complete in the warehouse.

    Each batch's rows and counts are committed atomically across all tables, so an interrupted run
    is safe to restart. ``on_written`` is called with the batch ID and table after each table is written.
    """
    results = {}
    for batch_id, docs in sorted(batches.items()):
        counts = warehouse.note(COMPLETED_BATCHES, {}).get(str(batch_id), {})
        if all(table.name in counts for table in tables):
            log.info("batch %d is already loaded", batch_id)
            continue
        with warehouse.transaction() as txn:
            staged_count, results[batch_id] = docs.count(), {}
            for table in tables:
                results[batch_id] |= load_documents(txn, docs, [table])
                inserted_count, stored_count = (
                    results[batch_id][table].rows,
                    txn.read(table).count(),
                )
                counts[table.name] = {
                    "staged": staged_count,
                    "inserted": inserted_count,
                    "stored": stored_count,
                }
                if on_written:
                    on_written(batch_id, table)
            txn.set_note(
                COMPLETED_BATCHES,
                {**txn.note(COMPLETED_BATCHES, {}), str(batch_id): counts},
            )
        log.info("loaded batch %d: %s", batch_id, counts)
    return results


def completed_batches(warehouse: Store) -> DataFrame:
    """Return counts per completed batch and table: documents ``staged``, rows ``inserted``, total rows ``stored``."""
    rows = [
        (int(batch_id), target, counts["staged"], counts["inserted"], counts["stored"])
        for batch_id, counts_by_target in warehouse.note(COMPLETED_BATCHES, {}).items()
        for target, counts in counts_by_target.items()
    ]
    schema = "batch int, target string, staged bigint, inserted bigint, stored bigint"
    return create_small_df(warehouse.spark, rows, schema)
