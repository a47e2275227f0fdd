"""Load raw JSON lines by staging them once, then inserting rows with new keys into each target table."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from forgelens.functions.documents import parse_documents, build_string_schema
from forgelens.operators.keys import materialize_filter_keys, first_per_key
from forgelens.quality.quarantine import UNREADABLE, quarantine
from forgelens.quality.required_keys import check_batches
from forgelens.session import cached, materialize, run_concurrently
from forgelens.sources.feeds import LOADED_SUFFIX, read_feed
from forgelens.sources.store import Store, Table, filter_new_rows
from forgelens.warehouse.transforms import Transform

log = logging.getLogger(__name__)

VALIDATION_REPORT = Table(
    "gate_report",
    "path string, passed boolean, missing_keys array<string>, records bigint, inserted bigint",
    key=("path",),
)


@dataclass(frozen=True)
class Precedence:
    """Deduplication order: for each key, keep the line with the lowest ``rank``, computed from the JSON ``paths``."""

    paths: Sequence[str]
    rank: Callable[[], Column]


def _collection_rank() -> Column:
    copy, page, position = (
        col("doc.collected")[name].try_cast("bigint")
        for name in ("copy", "page", "position")
    )
    return struct(copy, "doc.repo", page, position)


FILE_ORDER = Precedence([], lambda: struct("path", "line_id"))
# For feeds that were collected with ``keep_order``.
COLLECTION_ORDER = Precedence(
    ["collected.copy", "repo", "collected.page", "collected.position"], _collection_rank
)


@dataclass(frozen=True)
class TargetReport:
    """Load metrics for one table. In a dry run, ``inserted`` counts the rows that would be inserted."""

    inserted: int
    seconds: float


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. ``rejected`` counts the lines that were fully or partially rejected."""

    committed: bool
    files: int
    staged: int
    rejected: int
    targets: dict[str, TargetReport]


class StagedLines:
    """Input lines parsed into candidate rows. Raw text is retained only for rejected lines."""

    def __init__(self, staged: DataFrame):
        self._staged = staged

    def counts(self) -> dict[str, int]:
        """Return the counts of ``files``, ``staged`` lines and ``rejected`` lines."""
        counts_df = self._staged.agg(
            count_distinct("path").alias("files"),
            count_if("is_line").alias("staged"),
            count("data").alias("rejected"),
        )
        return counts_df.first().asDict()

    def winners(self, transform: Transform) -> DataFrame:
        """Return the first valid row for each key, with its source file ``path``."""
        exploded_df = self._staged.select(
            "path",
            "rank",
            posexplode(_candidates_column_name(transform)).alias("source", "offer"),
        )
        valid_df = exploded_df.filter(isnotnull("offer") & isnull("offer.reason"))
        candidates_df = valid_df.select("offer.row.*", "path", "source", "rank")
        return first_per_key(
            candidates_df, transform.table.key, ["source", "rank"]
        ).drop("source", "rank")

    def rejected(self) -> DataFrame:
        """Return one row per rejected line and ``reason``."""
        return self._staged.select(
            "line_id", "path", "data", explode("reasons").alias("reason")
        )


@contextmanager
def stage(
    lines: DataFrame,
    transforms: Sequence[Transform],
    precedence: Precedence = FILE_ORDER,
) -> Iterator[StagedLines]:
    """Parse and cache the lines so that all targets and counts share a single scan."""
    if len({transform.table.name for transform in transforms}) < len(transforms):
        raise ValueError("a load takes one transform per table")
    schema = build_string_schema(
        [
            *precedence.paths,
            *(path for transform in transforms for path in transform.paths),
        ]
    )
    candidate_cols = {
        _candidates_column_name(transform): transform.offers()
        for transform in transforms
    }
    parse_errors = array(when(isnotnull("data") & isnull("doc"), UNREADABLE))
    reasons = array_compact(
        concat(parse_errors, *(col(name)["reason"] for name in candidate_cols))
    )
    staged_df = (
        parse_documents(lines, schema, verbatim=True)
        .withColumns(
            {**candidate_cols, "rank": precedence.rank(), "is_line": isnotnull("data")}
        )
        .withColumn("reasons", reasons)
        .withColumn("data", when(size("reasons") > 0, col("data")))
        .drop("doc", "misfit")
    )
    with cached(staged_df):
        yield StagedLines(staged_df)


def load_feed(
    warehouse: Store,
    location: str,
    transforms: Sequence[Transform],
    commit: bool = False,
    *,
    precedence: Precedence = FILE_ORDER,
) -> LoadReport:
    """Insert a feed's rows with new keys into each transform's table, and quarantine rejected lines.

    All tables are updated in a single transaction. Without ``commit``, this is a dry run that only reports counts.
    """
    lines = read_feed(warehouse.spark, location, LOADED_SUFFIX, empty_files=True)
    store_context = warehouse.transaction() if commit else nullcontext(warehouse)
    with stage(lines, transforms, precedence) as staging, store_context as store:
        counts = staging.counts()

        def load_target(transform: Transform) -> tuple[str, TargetReport]:
            start_time = time.perf_counter()
            table = transform.table
            is_large_batch = counts["staged"] >= store.count(table)
            new_rows_df = filter_new_rows(
                table,
                staging.winners(transform),
                store.read(table),
                large_batch=is_large_batch,
            )
            inserted_count = (
                store.append(table, new_rows_df).rows if commit else new_rows_df.count()
            )
            return table.name, TargetReport(
                inserted_count, round(time.perf_counter() - start_time, 3)
            )

        target_reports = dict(run_concurrently(store.spark, load_target, transforms))
        if commit and counts["rejected"]:
            quarantine(store, staging.rejected())
    report = LoadReport(commit, targets=target_reports, **counts)
    log.info("loaded %s: %s", location, report)
    return report


def load_passing_batches(
    warehouse: Store,
    lines: DataFrame,
    required_keys: Sequence[str],
    transforms: Sequence[Transform],
    *,
    precedence: Precedence = FILE_ORDER,
) -> DataFrame:
    """Load the files that pass required-key validation, and quarantine the rest.

    Returns the stored `VALIDATION_REPORT`, where ``inserted`` counts the rows each file added to the first target.
    """
    validation_df = materialize(check_batches(lines, required_keys))
    reason = concat(lit("batch held: lacks "), array_join("missing_keys", ", "))
    failed_files_df, _ = materialize_filter_keys(
        validation_df.filter(~col("passed")).select("path", reason.alias("reason"))
    )
    valid_df = lines.join(failed_files_df, "path", "left_anti")
    with stage(
        valid_df, transforms, precedence
    ) as staging, warehouse.transaction() as txn:
        primary = transforms[0]
        existing_df = txn.read(primary.table)
        run_concurrently(
            txn.spark,
            lambda target: txn.insert_new(target.table, staging.winners(target)),
            transforms,
        )
        quarantine(
            txn,
            staging.rejected().unionByName(
                lines.filter(isnotnull("data")).join(failed_files_df, "path")
            ),
        )
        inserted_df = filter_new_rows(
            Table(primary.table.name, key=primary.table.key),
            staging.winners(primary),
            existing_df,
        )
        insert_counts_df = inserted_df.groupBy("path").agg(count("*").alias("inserted"))
        report_df = validation_df.join(insert_counts_df, "path", "left").fillna(
            {"inserted": 0}
        )
        write_result = txn.replace(
            VALIDATION_REPORT, report_df, held=count_if(~col("passed"))
        )
    log.info(
        "held back %d of %d batches", write_result.measures["held"], write_result.rows
    )
    return write_result.read()


def _candidates_column_name(transform: Transform) -> str:
    return f"offers_to_{transform.table.name}"
