"""Models derived from declared warehouse tables and saved as tables or views, plus their data quality tests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, format_string, lit

from forgelens.entities import SYSTEM_LOGIN, is_human
from forgelens.errors import ChecksFailedError
from forgelens.operators.frames import union_by_name
from forgelens.operators.keys import skew_join
from forgelens.quality.constraints import COLUMN_TESTS
from forgelens.sources.store import Store, Table
from forgelens.warehouse.tables import COMMITS, USERS

log = logging.getLogger(__name__)

VIOLATIONS = Table(
    "test_violations",
    "model string, column_name string, test_name string, value string, records bigint",
)


def count_human_commits(
    commits: DataFrame,
    users: DataFrame,
    per: Sequence[str] = ("repo",),
    excluded_logins: Sequence[str] = (SYSTEM_LOGIN,),
) -> DataFrame:
    """Count commits by human committers, grouped by ``login`` and the ``per`` columns.

    Commits are aggregated before the join with users, so a high-volume committer adds only one row per group.
    """
    counts_df = commits.groupBy(col("committer_id").alias("id"), *per).count()
    human_users_df = users.filter(is_human(excluded_logins)).select("id", "login")
    return (
        skew_join(counts_df, human_users_df, "id")
        .groupBy("login", *per)
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class Model:
    """A derived table. ``build`` receives one DataFrame per table in ``sources``, in order."""

    table: Table
    sources: Sequence[Table]
    build: Callable[..., DataFrame]

    def query(self, warehouse: Store) -> DataFrame:
        """Build the model from the current source tables. Raises if a source table does not exist."""
        return self.build(*(warehouse.read(source.name) for source in self.sources))

    def save_as_table(self, warehouse: Store) -> int:
        """Overwrite the model's table and return its row count."""
        with warehouse.transaction() as txn:
            return txn.replace(self.table, self.query(txn)).rows

    def create_view(self, warehouse: Store) -> None:
        """Register the model as a SQL view in the session without materializing it. The view reflects later loads."""
        warehouse.create_view(self.table.name, lambda: self.query(warehouse))


@dataclass(frozen=True)
class ColumnTest:
    """A test from `COLUMN_TESTS` to run on a column of a materialized model."""

    model: str
    column: str
    test: str

    def __str__(self) -> str:
        return f"{self.model}.{self.column}:{self.test}"


@dataclass(frozen=True)
class ColumnTestResults:
    """The stored violations and the violation count for each test."""

    violations: DataFrame
    found: dict[ColumnTest, int]

    def require(self) -> None:
        """Raise `ChecksFailedError` if any test failed."""
        if failed_tests := [
            str(test) for test, violation_count in self.found.items() if violation_count
        ]:
            raise ChecksFailedError(f"failed tests: {', '.join(failed_tests)}")


LEADERBOARD = Model(
    Table(
        "top_committers",
        "login string, repo string, count bigint",
        key=("login", "repo"),
    ),
    sources=[COMMITS, USERS],
    build=count_human_commits,
)

# The leaderboard has one row per login and repository, so "unique" flags logins active in multiple repositories.
LEADERBOARD_TESTS = (
    ColumnTest("top_committers", "login", "unique"),
    ColumnTest("top_committers", "login", "not_null"),
)


def read_leaderboard(warehouse: Store) -> DataFrame:
    """Read the leaderboard, sorted by descending commit count."""
    return warehouse.read(LEADERBOARD.table).orderBy(desc("count"), "login", "repo")


def run_tests(warehouse: Store, tests: Sequence[ColumnTest]) -> ColumnTestResults:
    """Run the tests on the materialized models and overwrite the violations table with the results."""
    violations_df = union_by_name(
        COLUMN_TESTS[test.test](warehouse.read(test.model), test.column).select(
            lit(test.model).alias("model"),
            lit(test.column).alias("column_name"),
            lit(test.test).alias("test_name"),
            col("value").cast("string"),
            "records",
        )
        for test in tests
    )
    test_id = format_string("%s.%s:%s", "model", "column_name", "test_name")
    with warehouse.transaction() as txn:
        result = txn.replace(
            VIOLATIONS,
            violations_df,
            **{str(test): count_if(test_id == str(test)) for test in tests},
        )
    violation_counts = {test: result.measures[str(test)] for test in tests}
    for test, count in violation_counts.items():
        log.info(
            "%s %s", test, f"failed with {count} violations" if count else "passed"
        )
    return ColumnTestResults(result.read(), violation_counts)
