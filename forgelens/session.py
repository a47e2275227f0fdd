"""Spark session helpers and checkpointing of intermediate results to a shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forgelens.errors import JobError

CHECKPOINT_DIR = "spark.checkpoint.dir"

_CONCURRENT_JOBS = 8
# Checkpoint paths written so far in the innermost `temporary_steps` block.
_CHECKPOINT_PATHS: ContextVar[list[str]] = ContextVar("steps")

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "forgelens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster size and memory are configured through spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording a Python call site for every column expression costs more than planning the query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs that repeat their plans per batch or iteration would keep recompiling with the default of 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_full_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit AQE coalescing of small shuffles, for work dominated by file count or model fitting, not data size."""
    return sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def with_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files once a result is written, instead of waiting for garbage collection."""
    return sql_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise JobError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/forgelens-{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back.

    This truncates lineage and survives executor loss. It also gives Spark accurate size statistics
    for deciding whether to broadcast the result in later joins.
    """
    return _write_checkpoint(rows, _CHECKPOINT_PATHS.get([]))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate checkpoints it created."""
    outer_checkpoint_paths = _CHECKPOINT_PATHS.get([])
    with temporary_steps(spark):
        return _write_checkpoint(compute(), outer_checkpoint_paths)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's `materialize` checkpoints on exit. DataFrames that read them must not be used afterwards."""
    checkpoint_paths: list[str] = []
    token = _CHECKPOINT_PATHS.set(checkpoint_paths)
    try:
        yield
    finally:
        _CHECKPOINT_PATHS.reset(token)
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), checkpoint_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregate metrics during the write."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be collected by the next action on the DataFrame.

    Call this immediately before a write: only a job's final stage avoids double-counting retried tasks.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        observation,
    )


def _write_checkpoint(rows: DataFrame, checkpoint_paths: list[str]) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "step")
    # The write fails if the path exists, so only directories created here are registered for cleanup.
    rows.write.parquet(path)
    checkpoint_paths.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
