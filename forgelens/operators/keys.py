"""Deduplication by key and skew-aware joins against tables with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    isnull,
    lit,
    struct,
)

from forgelens.session import materialize_with_metrics

MAX_BROADCAST_KEYS = 200_000


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``. The remaining columns break ties.

    Uses an aggregation, so each task reduces a hot key to one row before the shuffle. All columns are
    shuffled, so select only the required ones first.
    """
    order_cols = [item for item in order if isinstance(item, str)]
    sort_exprs = [
        item if isinstance(item, str) else item.alias(f"_order{i}")
        for i, item in enumerate(order)
    ]
    other_cols = [
        name for name in df.columns if name not in key_cols and name not in order_cols
    ]
    first_rows = df.groupBy(*key_cols).agg(
        F.min(struct(*sort_exprs, *other_cols)).alias("_first")
    )
    return first_rows.select(
        *(name if name in key_cols else f"_first.{name}" for name in df.columns)
    )


def skew_join(
    df: DataFrame,
    aggregated_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that was aggregated by the join key.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, which an
    aggregate on the join key does not. Rebalancing the aggregated side restores that. It also provides
    runtime size statistics, so that side is broadcast only when it is actually small.
    """
    return df.join(aggregated_df.hint("rebalance"), join_key, how)


def materialize_filter_keys(keys_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count a narrow table of keys used to filter much larger rows.

    The returned DataFrame has a broadcast hint only if the count is at most `MAX_BROADCAST_KEYS`.
    """
    materialized, metrics = materialize_with_metrics(keys_df, keys=count("*"))
    return (
        broadcast(materialized)
        if metrics["keys"] <= MAX_BROADCAST_KEYS
        else materialized
    ), metrics["keys"]


def group_by_bucket(df: DataFrame, bucket_col: str) -> GroupedData:
    """Group by zero-based IDs of equal-workload buckets, assigning the buckets to partitions round-robin.

    Hash partitioning would leave some partitions empty and overload others.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn(bucket_col, col(bucket_col).cast("int"))
        .repartitionById(num_partitions, bucket_col)
        .groupBy(bucket_col)
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return array_max(array(lit(False), *(isnull(name) for name in columns)))
