"""Boosted regression trees for one short series, fitted inside a task.

MLlib spreads one fit over the cluster. A model per repository needs the opposite: very many fits of a
few hundred rows each, side by side.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The functions travel with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = pa.struct(
    {
        "low": pa.list_(pa.float64()),
        "high": pa.list_(pa.float64()),
        "value": pa.float64(),
    }
)


def fit_leaves(
    x: np.ndarray,
    y: np.ndarray,
    trees: int,
    depth: int,
    min_rows: int,
    learning_rate: float,
) -> list[dict]:
    """The leaves of all trees. A prediction is the mean of ``y`` plus the ``value`` of each leaf it lies in.

    A row lies in a leaf if each of its features is above the leaf's ``low`` and at most its ``high``.
    """
    residual, leaves = y - y.mean(), []
    everywhere = np.full(x.shape[1], np.inf)
    for _ in range(trees):
        for rows, low, high in list(
            _grow_tree(
                x, residual, np.arange(len(y)), -everywhere, everywhere, depth, min_rows
            )
        ):
            value = learning_rate * residual[rows].mean()
            residual[rows] -= value
            leaves.append({"low": low.tolist(), "high": high.tolist(), "value": value})
    return leaves


def _grow_tree(
    x: np.ndarray,
    target: np.ndarray,
    rows: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
    min_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    split = (
        _find_best_split(x[rows], target[rows], min_rows)
        if depth and len(rows) >= 2 * min_rows
        else None
    )
    if split is None:
        yield rows, low, high
        return
    feature, threshold = split
    below = x[rows, feature] <= threshold
    is_feature = np.arange(len(low)) == feature
    yield from _grow_tree(
        x,
        target,
        rows[below],
        low,
        np.where(is_feature, threshold, high),
        depth - 1,
        min_rows,
    )
    yield from _grow_tree(
        x,
        target,
        rows[~below],
        np.where(is_feature, threshold, low),
        high,
        depth - 1,
        min_rows,
    )


def _find_best_split(
    x: np.ndarray, target: np.ndarray, min_rows: int
) -> tuple[int, float] | None:
    """The feature and threshold that lower the squared error most, if any does."""
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, axis=0)
    left = np.arange(1, len(target))[:, None]
    right = len(target) - left
    gain = np.cumsum((target - target.mean())[order], axis=0)[:-1] ** 2 / (left * right)
    gain *= (values[:-1] < values[1:]) & (left >= min_rows) & (right >= min_rows)
    row, feature = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (feature, values[row : row + 2, feature].mean())
        if gain[row, feature] > 0
        else None
    )
