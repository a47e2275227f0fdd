"""Weighted PageRank with a fixed number of iterations.

The standard algorithm needs a global sum in every iteration, because dangling nodes redistribute their
score uniformly. However, scores are linear in these uniform contributions: the amount added to every node
k iterations ago has since propagated k steps. This implementation therefore propagates one unit of flow
per node, several steps per job, and computes the scores as a weighted sum of the flow after each step.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from forgelens.operators.frames import union_by_name
from forgelens.session import materialize, materialize_with_metrics

_STEPS_PER_JOB = 5


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_slice: int = 50_000,
) -> DataFrame:
    """Compute the ``score`` and ``in_degree`` of each ``node`` from distinct ``(source, target, weight)`` edges.

    Scores start uniform and always sum to 1. Edges of high-degree nodes are salted into slices to avoid skew.
    """
    edges = materialize(edges)
    nodes, metrics = materialize_with_metrics(
        _build_node_stats(edges, edges_per_slice), nodes=count("*")
    )
    transitions = materialize(_build_transitions(edges, nodes, damping))

    flows = nodes.select("node", "slices", lit(1.0).alias(_flow_column_name(0)))
    flow_totals = [metrics["nodes"] or 1]
    flow_batches = [(flows, range(1))]
    for completed_steps in range(0, iterations, _STEPS_PER_JOB):
        steps = range(
            completed_steps + 1, min(completed_steps + _STEPS_PER_JOB, iterations) + 1
        )
        for step in steps:
            flows = _propagate_flow(
                flows, transitions, step, keep=range(steps.start, step)
            )
        flows, metrics = materialize_with_metrics(
            flows,
            **{
                _flow_column_name(step): F.sum(_flow_column_name(step))
                for step in steps
            },
        )
        flow_totals += [metrics[_flow_column_name(step)] or 0.0 for step in steps]
        flow_batches.append((flows, steps))

    # Each iteration's uniform contribution normalizes the scores to sum to 1. The latest iteration comes first.
    coefficients: list[float] = []
    for _ in flow_totals:
        coefficients.insert(
            0,
            (1 - sum(map(operator.mul, coefficients, flow_totals[1:])))
            / flow_totals[0],
        )
    partial_scores = union_by_name(
        df.select(
            "node",
            reduce(
                operator.add,
                (col(_flow_column_name(k)) * coefficients[k] for k in steps),
            ).alias("score"),
        )
        for df, steps in flow_batches
    )
    scores = partial_scores.groupBy("node").agg(F.sum("score").alias("score"))
    return scores.join(nodes.select("node", "in_degree"), "node")


def _flow_column_name(step: int) -> str:
    return f"flow{step}"


def _build_node_stats(edges: DataFrame, edges_per_slice: int) -> DataFrame:
    is_outgoing = col("end") == 0
    return (
        edges.select(
            "weight", posexplode(array("source", "target")).alias("end", "node")
        )
        .groupBy("node")
        .agg(
            count_if(~is_outgoing).alias("in_degree"),
            F.sum(when(is_outgoing, col("weight"))).alias("out_weight"),
            (floor(count_if(is_outgoing) / edges_per_slice) + 1).alias("slices"),
        )
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return the edges with their ``share`` of the source's flow, plus a null-share self-loop for each target."""
    sources = nodes.selectExpr(
        "node AS source", "out_weight", "slices AS source_slices"
    )
    edge_transitions = (
        edges.join(sources, "source")
        .join(nodes.selectExpr("node AS target", "slices AS target_slices"), "target")
        .select(
            "source",
            pmod(xxhash64("target"), "source_slices").alias("slice"),
            "target",
            "target_slices",
            (damping * col("weight") / col("out_weight")).alias("share"),
        )
    )
    return edge_transitions.union(
        nodes.filter("in_degree > 0").select(
            "node", lit(0), "node", "slices", lit(None)
        )
    )


def _propagate_flow(
    flows: DataFrame, transitions: DataFrame, step: int, keep: range
) -> DataFrame:
    """Add the flow column for ``step``. Flows for the steps in ``keep`` are preserved through the self-loops."""
    salted = flows.selectExpr(
        "*", "node AS source", "explode(sequence(0L, slices - 1)) AS slice"
    )
    agg_exprs = [
        f"sum(if(share IS NULL, {_flow_column_name(k)}, 0)) AS {_flow_column_name(k)}"
        for k in keep
    ]
    agg_exprs.append(
        f"sum({_flow_column_name(step - 1)} * coalesce(share, 0)) AS {_flow_column_name(step)}"
    )
    inflows = (
        salted.join(transitions, ["source", "slice"])
        .groupBy("target", "target_slices")
        .agg(*map(expr, agg_exprs))
    )
    return inflows.withColumnsRenamed({"target": "node", "target_slices": "slices"})
