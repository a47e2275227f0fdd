"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from forgelens.analytics.backlog import CLOSE_TIME_PERCENTILES, compute_close_times
from forgelens.functions.names import distinct_names
from forgelens.functions.times import month_of
from forgelens.operators.frames import union_by_name
from forgelens.sources.store import Store, Table

AUTHOR_SKETCHES = Table(
    "author_sketches", "repo string, month date, sketch binary", key=("repo", "month")
)

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error below 1%.
_SKETCH_BITS = 14


def upsert_author_sketches(store: Store, docs: DataFrame) -> int:
    """Merge the documents' authors into the stored HyperLogLog sketch of each repository and month.

    The merge is idempotent, so batches may overlap. Returns the number of sketches written.
    """
    authors = docs.select(
        "repo", month_of("commit.committer.date").alias("month"), "author.id"
    ).dropna()
    sketches = authors.groupBy("repo", "month").agg(
        hll_sketch_agg("id", _SKETCH_BITS).alias("sketch")
    )
    with store.transaction() as txn:
        combined = sketches.union(txn.read(AUTHOR_SKETCHES, among=authors.drop("id")))
        merged = combined.groupBy("repo", "month").agg(
            hll_union_agg("sketch").alias("sketch")
        )
        return txn.upsert(AUTHOR_SKETCHES, merged).rows


def estimate_distinct_authors(store: Store) -> DataFrame:
    """Estimate distinct authors from stored sketches: per repository and month, repository, month and overall."""
    sketches = store.read(AUTHOR_SKETCHES)
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    by_month = sketches.groupBy("month").agg(merged_sketch)
    levels = {
        "repo_month": sketches,
        "repo": sketches.groupBy("repo").agg(merged_sketch),
        "month": by_month,
        "all": by_month.agg(merged_sketch),
    }
    combined = union_by_name(
        df.withColumn("level", lit(level)) for level, df in levels.items()
    )
    return combined.select(
        "level", "repo", "month", hll_sketch_estimate("sketch").alias("authors")
    )


def estimate_close_time_percentiles(
    docs: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate issue close time percentiles in hours per label, within a relative rank error of ``rank_error``."""
    closed_issues = compute_close_times(docs, names=distinct_names(col("labels.name")))
    estimates = percentile_approx(
        "hours", list(CLOSE_TIME_PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        closed_issues.select(explode_outer("names").alias("label"), "hours")
        .groupBy("label")
        .agg(
            count("*").alias("issues"),
            *(
                estimates[i].alias(name)
                for i, name in enumerate(CLOSE_TIME_PERCENTILES)
            ),
        )
    )


def find_frequent_committers(docs: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return committers that account for at least ``min_share`` of the rows with a non-null committer.

    A frequent-items sketch with ``2 / min_share`` counters finds candidates, and a second scan of the column
    counts them. The counts are therefore exact, and no step tracks more accounts than there are counters.
    """
    committers = docs.select(col("committer.id").alias("committer_id")).dropna()
    frequent_items = committers.freqItems(["committer_id"], min_share / 2)
    candidates = frequent_items.select(
        explode(frequent_items.columns[0]).alias("candidate")
    )
    return (
        committers.join(
            broadcast(candidates), col("committer_id") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("committer_id"))
        .agg(count("*").alias("estimate"))
        .withColumn("total_rows", F.sum("estimate").over(Window.partitionBy()))
        .filter(
            isnotnull("committer_id")
            & (col("estimate") >= col("total_rows") * min_share)
        )
    )
