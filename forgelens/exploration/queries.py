"""Exploration of the archive's raw feeds and documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from forgelens.exploration.inventory import file_inventory
from forgelens.exploration.wide_tables import (
    write_combined_documents,
    select_columns_or_null,
    wide_table_settings,
)
from forgelens.operators.frames import flatten, quoted, union_by_name
from forgelens.session import materialize
from forgelens.sources.archive import read_dataset
from forgelens.sources.feeds import (
    ARCHIVED_FEEDS,
    LOADED_SUFFIX,
    locate_feed,
    read_feed,
)
from forgelens.sources.store import Store, Table

IDENTIFYING_KEYS = (
    "sha",
    "id",
    "node_id",
    "url",
    "repo",
    "full_name",
    "state",
    "created_at",
)
SELECTED_FIELDS = {
    "sha": "sha",
    "repo": "repo",
    "author_id": "author.id",
    "committer_date": "commit.committer.date",
    "message": "commit.message",
    "comment_count": "commit.comment_count",
    "verified": "commit.verification.verified",
}


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw file with its size, load eligibility and number of preceding missing days."""
    return file_inventory(_read_all_feeds(spark, data_dir))


def flatten_commit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flattened commit documents with dotted column names, and return them with dots replaced by underscores."""
    with Store.scratch(spark).transaction() as txn:
        written = txn.replace(
            Table("flat_commits"), flatten(read_dataset(spark, data_dir, "commit_docs"))
        )
    flattened = written.read()
    return flattened.toDF(*(name.replace(".", "_") for name in flattened.columns))


def union_feeds_by_name(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = IDENTIFYING_KEYS
) -> DataFrame:
    """Union all feeds by JSON key into one stored table, and return the lineage columns and the given keys."""
    store = Store.scratch(spark)
    lineage_columns = ["feed", "path"]
    stored_lineage_columns = write_combined_documents(
        store,
        "documents",
        _read_all_feeds(spark, data_dir, LOADED_SUFFIX),
        lineage_columns,
    )
    with wide_table_settings(spark):
        combined = store.read("documents")
        projected = select_columns_or_null(
            combined, [*stored_lineage_columns, *keys]
        ).toDF(*lineage_columns, *keys)
        # Columns that differ only in case can be scanned only while case sensitivity is enabled.
        has_case_collision = len({name.lower() for name in combined.columns}) < len(
            combined.columns
        )
        return materialize(projected) if has_case_collision else projected


def _read_all_feeds(spark: SparkSession, data_dir: str, suffix: str = "") -> DataFrame:
    return union_by_name(
        read_feed(
            spark, locate_feed(spark, data_dir, feed), suffix, empty_files=True
        ).withColumn("feed", lit(feed))
        for feed in ARCHIVED_FEEDS
    )
