"""Executor-side kernels for the graph operators. Each processes one block of bounded size at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_chain_tails(
    successors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given each row's successor index (-1 for none), return its chain's tail, the distance and a cycle flag."""
    is_tail = successors < 0
    successors = np.where(is_tail, np.arange(len(successors)), successors)
    distance = (~is_tail).astype(np.int64)
    for _ in range(len(successors).bit_length()):
        distance = distance + distance[successors]
        successors = successors[successors]
    return successors, distance, ~is_tail[successors]


def propagate_seeds(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return, for each node, the index of the first seed that reaches it, or -1 if none does."""
    if not len(seeds):
        return np.full(num_nodes, -1)
    by_source = np.argsort(sources, kind="stable")
    offsets = np.searchsorted(sources[by_source], np.arange(num_nodes + 1)).tolist()
    neighbours = targets[by_source].tolist()
    seed_indices = [-1] * num_nodes
    for index, seed in enumerate(seeds.tolist()):
        stack = [seed]
        while stack:
            node = stack.pop()
            if seed_indices[node] < 0:
                seed_indices[node] = index
                stack += neighbours[offsets[node] : offsets[node + 1]]
    return np.array(seed_indices, np.int64)


def make_chain_tracer(label_col: str) -> Callable[[pa.Table], pa.Table]:
    """Build a kernel that follows ``next`` within a block and adds ``end``, ``distance`` and ``exit``."""

    def trace_chains(block):
        tails, distance, has_cycle = find_chain_tails(
            _find_row_indices(block["next"], block)
        )
        exits = block["next"].take(pa.array(tails, mask=has_cycle))
        exits_block = exits.is_valid().to_numpy()
        return (
            block.append_column(
                "end",
                block[label_col].take(pa.array(tails, mask=has_cycle | exits_block)),
            )
            .append_column("distance", pa.array(distance + exits_block, mask=has_cycle))
            .append_column("exit", exits)
        )

    return trace_chains


def flood_block(block: pa.Table) -> pa.Table:
    """Propagate ``_reached`` along ``_links`` within the block.

    Adds ``_waiting``, which flags unreached nodes that may still be reached from another block, and
    ``_exit``, the nearest reachable node outside the block.
    """
    links = block["_links"].combine_chunks()
    sources = (
        pc.list_parent_indices(links).filter(links.flatten().is_valid()).to_numpy()
    )
    target_ids = links.flatten().drop_null()
    targets = _find_row_indices(target_ids, block)
    is_local = targets >= 0
    local_graph = (len(block), sources[is_local], targets[is_local])
    reached = (
        propagate_seeds(*local_graph, np.flatnonzero(block["_reached"].to_numpy())) >= 0
    )
    unresolved = ~reached & (
        propagate_seeds(
            *local_graph, np.flatnonzero(block["_entry"].to_numpy() & ~reached)
        )
        >= 0
    )

    is_exit_edge = ~is_local & unresolved[sources]
    exit_sources = sources[is_exit_edge]
    exits = target_ids.to_numpy()[is_exit_edge]
    nearest_first = np.argsort(
        np.abs(exits - block["node"].to_numpy()[exit_sources]), kind="stable"
    )
    exit_indices = propagate_seeds(
        len(block), targets[is_local], sources[is_local], exit_sources[nearest_first]
    )
    return (
        block.set_column(
            block.column_names.index("_reached"), "_reached", pa.array(reached)
        )
        .append_column("_waiting", pa.array(unresolved))
        .append_column(
            "_exit",
            pa.array(exits[nearest_first]).take(
                pa.array(exit_indices, mask=exit_indices < 0)
            ),
        )
    )


def make_edge_contractor(block_size: int) -> BatchFunction:
    """Build a kernel that maps each node to the lowest-ranked node connected to it within a block of edges."""

    def contract_edges(batches):
        buffer, num_rows = [], 0
        for chunk in (
            batch.slice(offset, block_size)
            for batch in batches
            for offset in range(0, len(batch), block_size)
        ):
            buffer.append(chunk)
            num_rows += len(chunk)
            if num_rows >= block_size:
                yield _find_local_roots(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield _find_local_roots(pa.Table.from_batches(buffer))

    return contract_edges


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy()
    rank = np.empty(len(nodes), np.int64)
    rank[indices] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    by_rank = np.argsort(rank)
    roots = by_rank[
        propagate_seeds(len(nodes), indices, np.roll(indices, len(edges)), by_rank)
    ]
    return pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])


def _find_row_indices(nodes: pa.Array | pa.ChunkedArray, block: pa.Table) -> np.ndarray:
    """Return each node's row index in the block, or -1 for nulls and nodes in other blocks."""
    return (
        pc.index_in(nodes, value_set=block["node"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
