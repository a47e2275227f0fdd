"""Reachability from a set of start nodes in a directed graph, over paths of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit
from pyspark.sql.types import StructType

from forgelens.operators import kernels
from forgelens.operators.chains import BLOCK_SIZE, block_start, follow_links
from forgelens.operators.frames import union_by_name
from forgelens.session import materialize, materialize_with_metrics


def mark_reachable(
    nodes: DataFrame,
    output_col: str,
    links: Column,
    is_start: Column,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a boolean column ``output_col`` that is true for start nodes and all nodes reachable from them.

    ``nodes`` must be numbered by `number_nodes` and materialized. ``links`` is an array of node IDs or nulls.

    Each pass flood-fills all blocks in parallel. To avoid one pass per block on a long history, it records a
    shortcut from each of a block's entry nodes to one exit node, and the next pass starts from all nodes
    reachable through these shortcuts. Resolved nodes are excluded from later passes.
    """
    block_id = block_start(col("node"), block_size)

    def find_cross_block_targets(sources: DataFrame) -> DataFrame:
        edges = sources.select(block_id.alias("block"), explode("_links").alias("node"))
        return (
            edges.filter(block_start(col("node"), block_size) != col("block"))
            .select("node")
            .distinct()
        )

    graph = nodes.withColumns({"_links": links, "_reached": is_start})
    pending = _flag_members(
        graph, materialize(find_cross_block_targets(graph)), "_entry"
    )
    resolved = []
    while True:
        schema = StructType(
            [*pending.schema, *StructType.fromDDL("_waiting boolean, _exit long")]
        )
        propagated = pending.groupBy(block_id.alias("_block")).applyInArrow(
            kernels.flood_block, schema
        )
        propagated, metrics = materialize_with_metrics(
            propagated, waiting=count_if("_waiting")
        )
        unresolved = propagated.filter("_waiting")
        if not metrics["waiting"]:
            break
        shortcuts = materialize(
            unresolved.filter("_entry").select("node", col("_exit").alias("next"))
        )
        reached_entries = find_cross_block_targets(propagated.filter("_reached")).join(
            shortcuts, "node", "left_semi"
        )
        reached_entries, metrics = materialize_with_metrics(
            reached_entries, nodes=count("*")
        )
        if not metrics["nodes"]:
            break
        resolved.append(propagated.filter(~col("_waiting")))
        start_nodes = follow_links(shortcuts, reached_entries).select("node")
        pending = _flag_members(
            unresolved.drop("_reached", "_waiting", "_exit"), start_nodes, "_reached"
        )
    return union_by_name([*resolved, propagated]).select(
        *nodes.columns, col("_reached").alias(output_col)
    )


def _flag_members(nodes: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    flagged = nodes.join(members.withColumn(flag_col, lit(True)), "node", "left")
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())
