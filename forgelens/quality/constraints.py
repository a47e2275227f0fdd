"""Column and key constraint checks. Each returns the violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from forgelens.operators.keys import any_null


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` in the column, with its count in ``records``."""
    return _count_by_value(rows.filter(isnotnull(column)), column).filter(
        col("records") > 1
    )


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with a null ``value`` and its count in ``records`` if the column contains nulls."""
    return _count_by_value(rows.filter(isnull(column)), column)


COLUMN_TESTS = {"unique": unique, "not_null": not_null}


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``documents`` and ``files`` counts."""
    key_counts = df.groupBy(*key_cols).agg(
        count("*").alias("documents"), count_distinct("path").alias("files")
    )
    problem = when(any_null(key_cols), "null_key").when(
        col("documents") > 1, "repeated_key"
    )
    return key_counts.select(
        *key_cols, problem.alias("problem"), "documents", "files"
    ).filter(isnotnull("problem"))


def measure_completeness(
    rows: DataFrame, fields: Sequence[str], **group_cols: Column
) -> DataFrame:
    """Compute the null count and null rate per group and ``field`` (a dotted path) in a single scan."""
    null_counts = create_map(
        *(expr for name in fields for expr in (lit(name), count_if(isnull(name))))
    )
    return (
        rows.groupBy(*(expr.alias(name) for name, expr in group_cols.items()))
        .agg(count("*").alias("documents"), null_counts.alias("nulls"))
        .select("*", explode("nulls").alias("field", "null_count"))
        .select(*group_cols, "field", "documents", "null_count")
        .withColumns(
            {
                "null_share": col("null_count") / col("documents"),
                "passed": col("null_count") == 0,
            }
        )
    )


def _count_by_value(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(col(column).alias("value")).agg(count("*").alias("records"))
