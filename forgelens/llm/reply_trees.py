"""Build conversations from reply trees by scoring every root-to-leaf path and formatting the best ones.

Messages have ``conv_id, message_id, parent_id, role, text, score``; other columns are ignored. A message whose
parent is null or missing is a root, and a null score counts as 0. Duplicate message ids within a tree are resolved by
keeping the highest score. Messages without an id, and those in or descended from a cycle, are dropped. Null is a valid
``conv_id``. The self-joins use pointer doubling and shuffle ids rather than text, and no task holds a whole tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    shiftright,
    struct,
    zeroifnull,
)

from forgelens.llm.chat_template import format_turns
from forgelens.operators.frames import union_by_name
from forgelens.operators.keys import first_per_key
from forgelens.session import materialize, materialize_with_metrics

_NODE_KEY = ["tree", "node"]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat ``conv_id, turn, role, text`` rows to messages, each replying to the previous one.

    All rows are kept, including duplicates. Rows are ordered by turn, then role, then text, with nulls last.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best paths of each tree as training text: ``conv_id, branch, score, formatted, loss_spans``.

    Paths are ranked by mean message score, then by length, then by leaf id; ``branch`` is the rank.
    """
    paths = select_best_paths(messages, branches)
    return format_turns(paths, ["conv_id", "branch", "score"])


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return one row per message on each top-ranked path: ``conv_id, branch, score, turn, role, text``."""
    raw_nodes = messages.filter(isnotnull("message_id")).select(
        struct("conv_id").alias("tree"),
        col("message_id").alias("node"),
        col("parent_id").alias("above"),
        coalesce(col("score").cast("double"), lit(0.0)).alias("points"),
        "role",
        "text",
    )
    nodes = materialize(first_per_key(raw_nodes, _NODE_KEY, [-col("points")]))
    root_paths, ancestor_tables = _compute_root_paths(nodes.drop("role", "text"))

    parents = nodes.select("tree", col("above").alias("node")).distinct()
    leaves = root_paths.join(parents, _NODE_KEY, "left_anti").withColumn(
        "score", col("points") / col("length")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc("score"), desc("length"), "node"
    )
    top_leaves = leaves.withColumn("branch", row_number().over(rank_window)).filter(
        col("branch") <= branches
    )
    leaf_turns = materialize(
        top_leaves.select(
            "tree", "branch", "score", "node", (col("length") - 1).alias("turn")
        )
    )
    return (
        _expand_paths(leaf_turns, ancestor_tables)
        .join(nodes, _NODE_KEY)
        .select("tree.conv_id", "branch", "score", "turn", "role", "text")
    )


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each rooted node's path ``length`` and ``points``, and ancestor tables for distances 1, 2, 4, ...

    Paths that have reached their root are not extended or rewritten, so one deep tree adds little cost for the rest.
    """
    paths = nodes.withColumn("length", lit(1).cast("long"))
    completed = []
    ancestor_tables = []
    previous_pending_count = None
    while True:
        pending = paths.filter(isnotnull("above"))
        ancestor_tables.append(pending.select(*_NODE_KEY, "above"))
        ancestor_paths = union_by_name([*completed, paths]).selectExpr(
            "tree", "node AS above", "struct(above, points, length) AS upper"
        )
        totals = (
            (col(name) + zeroifnull(f"upper.{name}")).alias(name)
            for name in ("points", "length")
        )
        extended = pending.join(ancestor_paths, ["tree", "above"], "left").select(
            *_NODE_KEY, "upper.above", *totals
        )
        completed.append(paths.filter(isnull("above")))
        paths, metrics = materialize_with_metrics(extended, left=count("above"))
        # Every iteration completes at least one path, unless only cycles remain.
        if metrics["left"] in (0, previous_pending_count):
            return (
                union_by_name([*completed, paths.filter(isnull("above"))]),
                ancestor_tables,
            )
        previous_pending_count = metrics["left"]


def _expand_paths(leaf_turns: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf to all nodes on its path by binary lifting, starting at the largest jump within its depth."""
    turn = col("turn")
    path_nodes = leaf_turns.limit(0)
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        path_nodes = path_nodes.union(leaf_turns.filter(shiftright(turn, level) == 1))
        ancestor = struct(col("above").alias("node"), (turn - 2**level).alias("turn"))
        node_and_ancestor = inline(array(struct("node", "turn"), ancestor))
        path_nodes = (
            path_nodes.join(ancestor_table, _NODE_KEY, "left")
            .select("tree", "branch", "score", node_and_ancestor)
            .filter(turn >= 0)
        )
    return path_nodes.union(leaf_turns.filter(turn == 0))
