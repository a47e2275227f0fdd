"""Commit overlap between repositories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from forgelens.operators.keys import skew_join
from forgelens.session import materialize


def compute_commit_overlap(docs: DataFrame, tile_size: int = 100) -> DataFrame:
    """Compute the shared commit count, Jaccard index and commit attribution for each overlapping repository pair.

    To avoid generating pairs per commit, a project's shared commits are sorted by descending repository count. A
    fork then covers a contiguous interval, and the commits two repositories share are the overlap of their intervals.
    """
    overlaps = join_overlapping_intervals(
        build_commit_intervals(docs), tile_size
    ).filter(col("a.repo") != col("b.repo"))

    def sum_overlap_if(condition: Column) -> Column:
        return F.sum(when(condition, col("length")).otherwise(0))

    shared_count = sum_overlap_if(~col("a.credit") & ~col("b.credit"))
    return overlaps.groupBy(
        col("a.repo").alias("repo_a"), col("b.repo").alias("repo_b")
    ).agg(
        shared_count.alias("shared"),
        (shared_count / (F.max(col("a.size") + col("b.size")) - shared_count)).alias(
            "jaccard"
        ),
        sum_overlap_if(col("a.credit")).alias("credited_a"),
        sum_overlap_if(col("b.credit")).alias("credited_b"),
    )


def build_commit_intervals(docs: DataFrame) -> DataFrame:
    """Encode each ``repo``'s shared commits as [``start``, ``stop``) intervals in a per-``project`` commit ordering.

    ``credit`` distinguishes attribution intervals from membership intervals. ``size`` is the repo's total commit count.
    """
    repo_commits = materialize(
        docs.groupBy("sha", "repo").agg(F.min("fetched_at").alias("fetched_at"))
    )
    # One representative commit per group is enough to recover the group's repositories.
    group_members = materialize(
        skew_join(
            repo_commits.drop("fetched_at"),
            _group_commits_by_repo_set(repo_commits),
            "sha",
        )
    )

    # The project key is the member repository with the most shared commits, which is stable across a commit history.
    shared_counts = group_members.groupBy("repo").agg(F.sum("shas").alias("sharing"))
    commit_groups = skew_join(group_members, shared_counts, "repo").groupBy(
        "sha", "family", "holders", "credited", "shas"
    )
    commit_groups = commit_groups.agg(
        F.max(struct("sharing", "repo"))["repo"].alias("project")
    )
    project_window = Window.partitionBy("project").orderBy(
        desc("holders"), "family", "credited"
    )
    group_offsets = commit_groups.select(
        "sha", "project", F.sum("shas").over(project_window).alias("stop")
    )

    credit_flags = when(col("repo") == col("credited"), lit([False, True])).otherwise(
        lit([False])
    )
    segments = group_members.join(group_offsets, "sha").withColumn(
        "credit", explode(credit_flags)
    )
    partition_cols = ["project", "repo", "credit"]
    cumulative_gap = col("stop") - F.sum("shas").over(
        Window.partitionBy(*partition_cols).orderBy("stop")
    )
    intervals = segments.withColumn("skipped", cumulative_gap).groupBy(
        *partition_cols, "skipped"
    )
    intervals = intervals.agg(
        F.min(col("stop") - col("shas")).alias("start"), F.max("stop").alias("stop")
    )
    return skew_join(
        intervals.drop("skipped"),
        repo_commits.groupBy("repo").agg(count("*").alias("size")),
        "repo",
    )


def join_overlapping_intervals(intervals: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per overlapping interval pair: sorted repository structs ``a`` and ``b``, and overlap ``length``.

    Intervals are indexed by start, so each overlaps exactly the subsequent ones that start before its stop. It is
    joined only to the tiles (index buckets) covering that range, which distributes a large project across tasks.
    """
    endpoints = intervals.select(
        "*", posexplode(array("stop", "start")).alias("opens", "at")
    )
    sweep_window = Window.partitionBy("project").orderBy(
        "at", "opens", "repo", "credit"
    )
    grouped_endpoints = endpoints.withColumn(
        "opened", F.sum("opens").over(sweep_window)
    ).groupBy(*intervals.columns)
    indexed_intervals = grouped_endpoints.agg(
        F.min("opened").alias("number"), F.max("opened").alias("last")
    )
    interval_struct = struct(
        struct("repo", "size", "credit").alias("owner"),
        "start",
        "stop",
        "number",
        "last",
    )
    indexed_intervals = materialize(
        indexed_intervals.select("project", interval_struct.alias("run"))
    )

    first_tile, last_tile = (
        floor(col(f"run.{name}") / tile_size) for name in ("number", "last")
    )
    earlier_intervals = indexed_intervals.select(
        "project", explode(sequence(first_tile, last_tile)).alias("tile"), "run"
    )
    later_intervals = indexed_intervals.select(
        "project", first_tile.alias("tile"), col("run").alias("other")
    )
    # Tiles are small in bytes but have a high join fan-out, so AQE must not coalesce these partitions.
    tiles = later_intervals.repartition(
        intervals.sparkSession.sparkContext.defaultParallelism, "project", "tile"
    )
    return (
        tiles.join(earlier_intervals, ["project", "tile"])
        .filter(col("other.number").between(col("run.number") + 1, col("run.last")))
        .select(
            least("run.owner", "other.owner").alias("a"),
            greatest("run.owner", "other.owner").alias("b"),
            (least("run.stop", "other.stop") - col("other.start")).alias("length"),
        )
    )


def _group_commits_by_repo_set(repo_commits: DataFrame) -> DataFrame:
    """Group shared commits by repo set and ``credited`` repo, with a count (``shas``) and a representative ``sha``."""
    # An order-independent 192-bit hash identifies the repository set without collecting it into a single row.
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), "repo")) for seed in range(3)))
    return (
        repo_commits.groupBy("sha")
        .agg(
            fingerprint.alias("family"),
            count("*").alias("holders"),
            F.min(struct("fetched_at", "repo"))["repo"].alias("credited"),
        )
        .filter(col("holders") > 1)
        .groupBy("family", "holders", "credited")
        .agg(count("*").alias("shas"), F.min("sha").alias("sha"))
    )
