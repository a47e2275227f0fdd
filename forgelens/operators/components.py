"""Connected components of an undirected graph, computed by iterative contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    xxhash64,
)

from forgelens.operators import kernels
from forgelens.operators.keys import skew_join
from forgelens.session import materialize, materialize_with_metrics


def connected_components(
    edges: DataFrame, block_size: int = 2**19, edge_count: int | None = None
) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``component``, identified by one of its nodes.

    In each pass, tasks contract the nodes connected within a block of edges into one root. A node assigned
    different roots in different blocks links those roots, and these links are the next pass's edges.
    Roots are chosen by a hash that is reseeded every pass, so even a long path shrinks by a constant factor.
    Pass ``edge_count``, if known, to keep the blocks full; underfilled blocks require more passes.
    """
    levels = []
    num_partitions = None if edge_count is None else 2 * edge_count // block_size + 1
    while True:
        roots = materialize(
            _find_local_roots(edges, len(levels), block_size, num_partitions)
        )
        merged = roots.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("other")
        )
        merged, metrics = materialize_with_metrics(
            merged, torn=count_if(col("component") != col("other"))
        )
        levels.append(merged.drop("other"))
        if not metrics["torn"]:
            break
        root_links = roots.join(merged, "node").filter(col("root") != col("component"))
        edges = root_links.select(
            col("root").alias("a"), col("component").alias("b")
        ).distinct()

    components = levels.pop()
    while levels:
        resolved = skew_join(
            levels.pop(), components.toDF("component", "final"), "component", "left"
        )
        components = materialize(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _find_local_roots(
    edges: DataFrame, seed: int, block_size: int, num_partitions: int | None
) -> DataFrame:
    """Partition edges by node, splitting high-degree nodes across partitions, and contract each block."""
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    symmetric_edges = edges.select(inline(array(struct("a", "b"), reversed_edge)))
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    grouped = symmetric_edges.hint("rebalance", "a")
    grouped = (
        (grouped.coalesce(num_partitions) if num_partitions else grouped)
        .sortWithinPartitions("a", "b")
        .withColumns(ranks)
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return grouped.mapInArrow(
        kernels.make_edge_contractor(block_size), f"node {node_type}, root {node_type}"
    )
