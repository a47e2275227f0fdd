"""Required-key validation for raw feeds: every required key must appear in at least one record per batch.

A batch is one file. Files are validated separately because a merged schema would hide a day
on which the API omitted a field.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    size,
    sort_array,
)

from forgelens.errors import ChecksFailedError
from forgelens.functions.documents import ALL_MEMBERS, parse_documents
from forgelens.functions.names import DAILY_FILE_PATTERN
from forgelens.operators.frames import create_small_df
from forgelens.sources.archive import LINES_SCHEMA
from forgelens.sources.feeds import read_feed
from forgelens.sources.store import Store, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationSuite:
    """A feed's required keys, checked in each daily file, or only in ``file`` if it is set."""

    name: str
    required_keys: Sequence[str]
    file: str | None = None
    description: str = ""

    @classmethod
    def load(cls, name: str) -> ValidationSuite:
        """Load a built-in suite (``commits``, ``repositories``) or a custom ``.json`` file."""
        suite_path = (
            Path(name)
            if name.endswith(".json")
            else files(__package__) / "suites" / f"{name}.json"
        )
        return cls(
            Path(name).stem, **json.loads(suite_path.read_text(encoding="utf-8"))
        )

    def covers(self, path: Column) -> Column:
        """Return a predicate matching the files that this suite validates."""
        return path == self.file if self.file else path.rlike(DAILY_FILE_PATTERN)


@dataclass(frozen=True)
class ValidationResult:
    """A stored report with one row per batch and required key, plus the number of failed checks."""

    report: DataFrame
    failures: int

    @property
    def passed(self) -> bool:
        """Whether all checks passed. True if there are no batches."""
        return self.failures == 0

    def require(self) -> None:
        """Raise `ChecksFailedError` if any check failed."""
        if not self.passed:
            raise ChecksFailedError(f"{self.failures} required-key checks failed")


def count_keys(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``records``, ``unreadable`` lines and records containing each key (the ``with_key`` map) per ``path``.

    A key counts as present even if its value is null. This is a single aggregation, so it also supports streaming.
    """
    key_count_exprs = [
        expr
        for key in keys
        for expr in (lit(key), count_if(map_contains_key("doc", key)))
    ]
    return (
        parse_documents(lines, ALL_MEMBERS)
        .groupBy("path")
        .agg(
            F.count("doc").alias("records"),
            (F.count("data") - F.count("doc")).alias("unreadable"),
            create_map(*key_count_exprs).alias("with_key"),
        )
    )


def check_batches(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the line counts, sorted ``missing_keys`` and a ``passed`` flag for each ``path``."""
    missing_keys = sort_array(
        map_keys(map_filter("with_key", lambda _, count: count == 0))
    )
    results = count_keys(lines, keys).select(
        "path", "records", "unreadable", missing_keys.alias("missing_keys")
    )
    return results.withColumn("passed", size("missing_keys") == 0)


def validate_feed(
    spark: SparkSession, location: str, suite: ValidationSuite, store: Store
) -> ValidationResult:
    """Validate every batch of the feed in a single scan and overwrite the suite's stored report."""
    lines = read_feed(
        spark, location, suffix=suite.file or "data.json", empty_files=True
    )
    if suite.file:
        # Always add a placeholder row so that a missing file fails the same way as an empty one.
        lines = lines.union(
            create_small_df(spark, [(None, suite.file, None)], LINES_SCHEMA)
        )
    return _run_validation(lines, suite, store, f"{suite.name}_validation")


def validate_files(
    spark: SparkSession,
    location: str,
    suite: ValidationSuite,
    store: Store,
    changed_paths: Iterable[str],
    prefix: str,
) -> ValidationResult:
    """Validate only the batches in ``changed_paths``, without reading other files.

    ``prefix`` is the feed directory as it appears in those paths. Paths that are not batches are skipped.
    """
    lines = read_feed(
        spark,
        location,
        only={path.replace(prefix, "") for path in changed_paths},
        empty_files=True,
    )
    return _run_validation(lines, suite, store, f"{suite.name}_changes_validation")


def _run_validation(
    lines: DataFrame, suite: ValidationSuite, store: Store, report_name: str
) -> ValidationResult:
    checks = (
        count_keys(lines.filter(suite.covers(col("path"))), suite.required_keys)
        .select("path", "records", explode("with_key").alias("column_name", "with_key"))
        .select(
            "path",
            "column_name",
            "records",
            "with_key",
            (col("with_key") > 0).alias("success"),
        )
    )
    with store.transaction() as txn:
        write_result = txn.replace(
            Table(report_name), checks, failures=count_if(~col("success"))
        )
        failures = write_result.measures["failures"]
        txn.set_note(report_name, {"checks": write_result.rows, "failures": failures})
    log.info("%s: %d of %d checks failed", report_name, failures, write_result.rows)
    return ValidationResult(
        write_result.read().withColumn("gate_passed", lit(failures == 0)), failures
    )
