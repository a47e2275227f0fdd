"""Conversion of JSON documents to wide tables with one column per distinct top-level key."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from forgelens.functions.documents import parse_members
from forgelens.operators.frames import get_map_keys_and_count, map_to_columns
from forgelens.session import cached, sql_settings
from forgelens.sources.store import Store, Table

_WIDE_TABLE_SETTINGS = {
    # JSON keys that differ only in case are different columns.
    "spark.sql.caseSensitive": "true",
    # Whole-stage codegen over all columns would generate a method too large for the JVM to compile quickly.
    "spark.sql.codegen.wholeStage": "false",
}


def wide_table_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the Spark SQL settings for reading and writing wide tables."""
    return sql_settings(spark, _WIDE_TABLE_SETTINGS)


def write_combined_documents(
    store: Store, table: str, lines: DataFrame, lineage_columns: Sequence[str]
) -> list[str]:
    """Overwrite a table with all documents, one column per key, and return the stored lineage column names.

    The ``lineage_columns`` come first, prefixed with underscores if they collide with a document key.
    Values are stored as strings, so each key maps to one column regardless of its JSON types.
    """
    parsed = (
        parse_members(lines).filter(isnotnull("doc")).select(*lineage_columns, "doc")
    )
    with cached(parsed) as documents, wide_table_settings(
        store.spark
    ), store.transaction() as txn:
        keys, _ = get_map_keys_and_count(documents, "doc")
        names = [make_unique_name(name, keys) for name in lineage_columns]
        txn.replace(
            Table(table),
            documents.select(*lineage_columns, *map_to_columns("doc", keys)).toDF(
                *names, *keys
            ),
        )
    return names


def select_columns_or_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by exact name, filling missing columns with nulls."""
    renamed = df.toDF(*(f"c{index}" for index in range(len(df.columns))))

    def resolve_column(name: str) -> Column:
        return (
            col(f"c{df.columns.index(name)}")
            if name in df.columns
            else lit(None).cast("string")
        )

    return renamed.select(*(resolve_column(name).alias(name) for name in names))


def make_unique_name(name: str, existing_names: Sequence[str]) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing name."""
    return (
        make_unique_name(f"_{name}", existing_names) if name in existing_names else name
    )
