"""Window computations for groups that may be too large for one task.

A standard window shuffles a whole group to one task. Here each group is split into ordered chunks.
Rows are processed within their chunk, and only boundary rows are shuffled to one task to carry values
between chunks. No task processes more than one chunk of a group, or two rows from each of its chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)


@dataclass(frozen=True, eq=False)
class ChunkedWindow:
    """A window partitioned by ``key`` and sorted by ``order``, which must be unique within a group.

    ``chunk`` must be non-null and non-decreasing in the sort order, such as a timestamp truncated to the hour.
    Pass None for groups that are known to be small to avoid the cross-chunk shuffles.
    """

    key: Sequence[str]
    order: Sequence[str | Column]
    chunk: Column | None

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous`` (lag) and ``following`` (lead) structs of the columns, null at group boundaries."""
        value = struct(*columns)
        if self.chunk is None:
            window = self._window()
            return df.withColumns(
                {
                    "previous": lag(value).over(window),
                    "following": lead(value).over(window),
                }
            )
        chunk_window = self._window("_chunk")
        boundary_window = self._window("_lane")
        is_interior = col("previous").isNotNull() & col("following").isNotNull()
        return (
            df.withColumn("_chunk", self.chunk)
            .withColumns(
                {
                    "previous": lag(value).over(chunk_window),
                    "following": lead(value).over(chunk_window),
                }
            )
            .withColumn("_lane", when(is_interior, col("_chunk")))
            .withColumns(
                {
                    "previous": coalesce("previous", lag(value).over(boundary_window)),
                    "following": coalesce(
                        "following", lead(value).over(boundary_window)
                    ),
                }
            )
            .drop("_chunk", "_lane")
        )

    def with_running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's inclusive running sum as ``<name>`` and its group total as ``<name>_overall``."""
        return self._running(
            df, values, F.sum, lambda acc, current: coalesce(acc, lit(0)) + current
        )

    def with_running_min(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's inclusive running minimum as ``<name>`` and its group minimum as ``<name>_overall``."""
        return self._running(df, values, F.min, least)

    def _running(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def build_struct(get_column: Callable[[str], Column]) -> Column:
            return struct(*(get_column(name).alias(name) for name in values))

        def aggregate_over(
            window: WindowSpec, frame_end: int, get_value: Callable[[str], Column]
        ) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return build_struct(lambda name: aggregate(get_value(name)).over(frame))

        if self.chunk is None:
            running, overall = (
                aggregate_over(self._window(), end, values.get)
                for end in (0, Window.unboundedFollowing)
            )
            totals = {f"{name}_overall": overall[name] for name in values}
            return df.withColumns({name: running[name] for name in values} | totals)
        chunk_window = self._window("_chunk")
        boundary_window = self._window("_lane")
        local = col("_local")
        carried = col("_carried")
        # The last row of each chunk holds the chunk's aggregate. Only these rows have a null _lane, so they
        # share one window partition per group, where the aggregate of the preceding chunks is computed.
        cross_chunk_aggs = struct(
            aggregate_over(boundary_window, -1, local.getField).alias("before"),
            aggregate_over(
                boundary_window, Window.unboundedFollowing, local.getField
            ).alias("overall"),
        )
        full_chunk_window = chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            df.withColumn("_chunk", self.chunk)
            .withColumns(
                {
                    "_local": aggregate_over(chunk_window, 0, values.get),
                    "_lane": lead("_chunk").over(chunk_window),
                }
            )
            .withColumn("_carried", cross_chunk_aggs)
            .withColumn("_carried", last(carried).over(full_chunk_window))
            .withColumns(
                {name: combine(carried["before"][name], local[name]) for name in values}
            )
            .withColumns(
                {f"{name}_overall": carried["overall"][name] for name in values}
            )
            .drop("_chunk", "_lane", "_local", "_carried")
        )

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.key, *partition_cols).orderBy(*self.order)


def rank_values(
    df: DataFrame, key_cols: Sequence[str], value_col: str, chunk_width: float
) -> DataFrame:
    """Build a cumulative histogram of each group's values for use with `exact_percentile`.

    Returns one row per group and distinct value, with ``copies`` (its frequency), ``rank`` (the 1-based rank
    of its last occurrence) and ``rank_overall`` (the group's non-null count). Nulls get a row but are not
    ranked. Unlike Spark's ``percentile``, this never holds all of a group's values in one task's memory.
    """
    histogram = df.groupBy(*key_cols, value_col).agg(count("*").alias("copies"))
    window = ChunkedWindow(
        key_cols, [value_col], floor(coalesce(value_col, lit(0)) / chunk_width)
    )
    return window.with_running_sum(
        histogram, rank=when(isnull(value_col), 0).otherwise(col("copies"))
    )


def exact_percentile(value_col: str, fraction: float) -> Column:
    """Return an aggregate expression for the linearly interpolated percentile over `rank_values` output."""
    position = (col("rank_overall") - 1) * fraction

    def get_value_at(index: Column) -> Column:
        contains_index = (col("rank") - col("copies") <= index) & (index < col("rank"))
        return F.max(when(contains_index, col(value_col)))

    low = get_value_at(floor(position))
    high = get_value_at(ceil(position))
    return low + (high - low) * F.max(position - floor(position))
