"""Per-repository commit graph analysis: missing parents, first-parent chains and reachability from the head."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from forgelens import entities
from forgelens.functions.names import distinct_names
from forgelens.operators.chains import BLOCK_SIZE, find_chain_ends, number_nodes
from forgelens.operators.reachability import mark_reachable
from forgelens.session import materialize


def find_missing_parents(docs: DataFrame) -> DataFrame:
    """Find referenced parent commits missing from each repository, flagging those found in another repository."""
    commits = entities.deduplicate_repository_commits(
        docs,
        parents=distinct_names(col("parents.sha")),
        committed_at="commit.committer.date",
    )
    # Prepend each commit's own SHA at position 0, so one aggregation finds SHAs that only appear as parents.
    missing_parents = (
        commits.select(
            "*",
            posexplode(array_prepend("parents", col("sha"))).alias(
                "position", "parent_sha"
            ),
        )
        .groupBy("repo", "parent_sha")
        .agg(
            F.min("position").alias("position"),
            count("*").alias("children"),
            F.min("committed_at").alias("first_needed"),
        )
        .filter(col("position") > 0)
    )
    # Both join sides are aggregated: each SHA has one row here and at most one per repository in missing_parents.
    known_shas = (
        docs.select(col("sha").alias("parent_sha"))
        .distinct()
        .withColumn("known", lit(True))
    )
    return missing_parents.join(known_shas, "parent_sha", "left").select(
        "repo",
        "parent_sha",
        "children",
        "first_needed",
        isnotnull("known").alias("found_elsewhere"),
    )


def first_parent_depths(docs: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute each commit's ``depth`` from the ``root_sha`` of its first-parent chain, or null for a cycle.

    A chain is ``truncated`` if its root references a first parent that is missing from the repository.
    """
    commits = _numbered_commits(docs, parent=get("parents.sha", 0))
    commits_with_parent = commits.join(
        commits.selectExpr("repo", "sha AS parent", "node AS next"),
        ["repo", "parent"],
        "left",
    )
    root_struct = when(
        isnull("next"), struct("sha", isnotnull("parent").alias("truncated"))
    )
    nodes = commits_with_parent.select(
        "repo", "sha", "node", "next", root_struct.alias("root")
    )
    return find_chain_ends(nodes, "root", block_size).selectExpr(
        "repo", "sha", "`end`.sha AS root_sha", "distance AS depth", "`end`.truncated"
    )


def reachability_from_head(docs: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute each commit's reachability ``status`` from its repository's latest commit, ``head_sha``.

    The status is ``mainline`` if reachable via first parents, ``merged`` if otherwise reachable, or ``unreached``.
    """
    commits = _numbered_commits(docs, parents=col("parents.sha"))
    adjacency = (
        commits.select(
            "repo", "node", posexplode_outer("parents").alias("position", "sha")
        )
        .join(
            commits.selectExpr("repo", "sha", "node AS parent"), ["repo", "sha"], "left"
        )
        .groupBy("node")
        .agg(
            F.max(when(col("position") == 0, col("parent"))).alias("first_parent"),
            collect_list("parent").alias("all_parents"),
        )
    )
    heads = commits.groupBy("repo").agg(
        F.max("node").alias("head"), max_by("sha", "node").alias("head_sha")
    )
    heads = materialize(heads)
    # Traverse using numeric node IDs only; repository names and SHAs are joined back at the end.
    graph = materialize(
        adjacency.join(heads.select("head"), col("node") == col("head"), "left")
    )
    graph = mark_reachable(
        graph, "mainline", array("first_parent"), isnotnull("head"), block_size
    )
    graph = mark_reachable(
        graph, "reached", col("all_parents"), col("mainline"), block_size
    )
    status = (
        when(col("mainline"), "mainline")
        .when(col("reached"), "merged")
        .otherwise("unreached")
    )
    return (
        commits.join(graph, "node")
        .join(heads, "repo")
        .select("repo", "sha", "head_sha", status.alias("status"))
    )


def _numbered_commits(docs: DataFrame, **columns: Column) -> DataFrame:
    """Assign node IDs in time order, splitting a repository across blocks but keeping most commits near their parents."""
    commits = entities.deduplicate_repository_commits(
        docs, committed_at="commit.committer.date", **columns
    )
    return number_nodes(
        commits.select("repo", "committed_at", "sha", *columns),
        ["repo", "committed_at", "sha"],
    )
