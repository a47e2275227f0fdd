"""Traversal of linked chains of any length in a logarithmic number of passes.

A chain is a path in a graph where every ``node`` has at most one ``next``. Chains may merge or contain cycles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from forgelens.operators import kernels
from forgelens.session import materialize, materialize_with_metrics, sql_settings

BLOCK_SIZE = 2**16

_DOUBLINGS_PER_PASS = 3
_HOPS_PER_PASS = 2**_DOUBLINGS_PER_PASS


def number_nodes(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Assign each row an integer ``node`` ID that increases with ``order``, which must be unique.

    Graph operators process blocks of consecutive nodes first. Any ordering gives the same results, but
    keeping linked rows close together minimizes cross-block links and the work needed to resolve them.
    """
    # Blocks never span partitions, so prefer fewer, larger partitions.
    with sql_settings(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m"},
    ):
        return materialize(
            df.orderBy(*order).withColumn("node", monotonically_increasing_id())
        )


def block_start(node: Column, block_size: int) -> Column:
    """Return the first node ID of the block that contains ``node``."""
    return node - node % block_size


def follow_links(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each node reachable from ``start_nodes`` once, with its minimum hop count as ``step``.

    ``start_nodes`` has a ``node`` column. Any other columns identify separate traversals and are preserved.
    ``links`` is read several times, so it should be materialized. Each pass multiplies the distance covered.
    """
    traversal_keys = [name for name in start_nodes.columns if name != "node"]
    visited = start_nodes.withColumn("step", lit(0).cast("bigint"))
    jumps = links.select("node", "next").dropna()
    stride = 1
    while True:
        reached = (
            _advance_hops(visited, jumps, stride)
            .groupBy(*traversal_keys, "node")
            .agg(F.min("step").alias("step"))
        )
        visited, metrics = materialize_with_metrics(reached, furthest=F.max("step"))
        stride *= _HOPS_PER_PASS
        if (metrics["furthest"] or 0) < stride - 1:
            return visited
        jumps = _compose_jumps(jumps)


def _advance_hops(visited: DataFrame, jumps: DataFrame, stride: int) -> DataFrame:
    """Return the visited nodes plus those reachable in fewer than `_HOPS_PER_PASS` jumps.

    The first join drops nodes with no outgoing jump. A row that later reaches the end of its chain keeps
    its current node, because null join keys would all be shuffled to one task.
    """
    paths = visited.withColumn("_trail", array())
    for hop in range(1, _HOPS_PER_PASS):
        updates = {
            "_trail": concat("_trail", array("next")),
            "node": coalesce("next", "node"),
        }
        paths = (
            paths.join(jumps, "node", "inner" if hop == 1 else "left")
            .withColumns(updates)
            .drop("next")
        )
    path_nodes = paths.drop("node").select(
        "*", posexplode("_trail").alias("_index", "node")
    )
    step = col("step") + (col("_index").cast("bigint") + 1) * stride
    return visited.union(
        path_nodes.filter(isnotnull("node"))
        .withColumn("step", step)
        .select(*visited.columns)
    )


def _compose_jumps(jumps: DataFrame) -> DataFrame:
    """Return jumps `_HOPS_PER_PASS` times as long, dropping those that would pass the end of their chain."""
    for _ in range(_DOUBLINGS_PER_PASS):
        doubled = jumps.join(jumps.toDF("next", "_beyond"), "next")
        jumps = materialize(doubled.select("node", col("_beyond").alias("next")))
    return jumps


def find_chain_ends(
    nodes: DataFrame, label_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``end``, the label of the last node in each node's chain, and the ``distance`` to it.

    Both are null if the chain enters a cycle. ``node`` and ``next`` hold IDs from `number_nodes`.
    Chains are first traversed within each block. Pointer jumping then runs only over the entry nodes,
    where a chain crosses into another block.
    """
    new_fields = [
        StructField("end", nodes.schema[label_col].dataType),
        *StructType.fromDDL("distance long, exit long"),
    ]
    by_block = nodes.groupBy(block_start(col("node"), block_size).alias("_block"))
    traced = by_block.applyInArrow(
        kernels.make_chain_tracer(label_col), StructType([*nodes.schema, *new_fields])
    )
    exits_block = col("exit").isNotNull()
    traced, metrics = materialize_with_metrics(traced, unfinished=count_if(exits_block))
    if metrics["unfinished"]:
        entry_ids = traced.select(col("exit").alias("node")).dropna().distinct()
        entry_nodes = traced.select("node", "end", "distance", "exit").join(
            entry_ids, "node", "left_semi"
        )
        traced = _apply_jump(traced, _jump_to_ends(entry_nodes))
    return traced.withColumn("distance", when(~exits_block, col("distance"))).drop(
        "exit"
    )


def _jump_to_ends(entry_nodes: DataFrame) -> DataFrame:
    """Apply pointer jumping until every chain is resolved or only cyclic chains remain."""
    previous_unfinished = None
    while True:
        entry_nodes, metrics = materialize_with_metrics(
            entry_nodes, unfinished=count("exit")
        )
        if metrics["unfinished"] in (0, previous_unfinished):
            return entry_nodes
        previous_unfinished = metrics["unfinished"]
        entry_nodes = _apply_jump(entry_nodes, entry_nodes)


def _apply_jump(df: DataFrame, entry_nodes: DataFrame) -> DataFrame:
    """Advance each unresolved row using the ``end``, ``distance`` and ``exit`` of its exit node."""
    lookup = entry_nodes.select(
        col("node").alias("exit"), struct("end", "distance", "exit").alias("_onward")
    )
    extended = df.join(lookup, "exit").withColumns(
        {
            "end": col("_onward.end"),
            "distance": col("distance") + col("_onward.distance"),
            "exit": col("_onward.exit"),
        }
    )
    return df.filter(col("exit").isNull()).unionByName(extended.drop("_onward"))
