"""Shared streaming infrastructure: the file source, exactly-once writes, and non-expiring state.

No job uses a watermark, because duplicates and late rows can arrive months later and must still be handled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from forgelens.errors import JobError
from forgelens.operators.frames import prune_schema
from forgelens.session import sql_settings, temporary_steps
from forgelens.sources.archive import SCHEMAS
from forgelens.sources.files import HadoopFileSystem
from forgelens.sources.store import Store, Transaction

# Use RocksDB because unbounded state outgrows the heap. Session settings override these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over one archive ``dataset``. If ``fields`` is non-empty, only those fields are read."""

    dataset: str
    fields: Sequence[str]
    build: Callable[..., DataStreamWriter]

    @property
    def schema(self) -> StructType:
        """The declared schema of the input stream."""
        full_schema = StructType.fromDDL(SCHEMAS[self.dataset])
        return prune_schema(full_schema, self.fields) if self.fields else full_schema

    def configured(self, **options: Any) -> StreamJob:
        """Return a copy of the job with ``options`` bound as keyword arguments to ``build``."""
        return replace(self, build=partial(self.build, **options))

    def start(
        self,
        input_dir: str,
        store: Store,
        interval: str | None = None,
        num_partitions: int = 0,
    ) -> StreamingQuery:
        """Start or resume the job on the Parquet files that arrive under ``input_dir``.

        The query triggers every ``interval`` if given, or else processes the available data and stops.
        ``num_partitions`` sets the number of state partitions (default: one per core) and is fixed after
        the first run. Each partition adds overhead to every micro-batch.
        """
        spark = store.spark
        stream_df = (
            spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_dir)
        )
        writer = self.build(stream_df, store)
        return _start_query(spark, writer, interval, num_partitions)


@dataclass(frozen=True)
class TotalsAggregation:
    """A downstream aggregation over each batch's delta, run separately because one query cannot chain the two.

    ``build`` aggregates the delta stream, described by ``schema``, and returns its writer. The running totals
    are kept in Spark's state store, so a batch updates only its own keys.
    """

    schema: str
    build: Callable[[DataFrame, Store], DataStreamWriter]


def stream_job(
    dataset: str, *fields: str
) -> Callable[[Callable[..., DataStreamWriter]], StreamJob]:
    """Return a decorator that turns a ``(stream, store) -> DataStreamWriter`` function into a `StreamJob`."""
    return partial(StreamJob, dataset, fields)


def checkpoint_location(store: Store, job_name: str) -> str:
    """Return a job's checkpoint path, under the store root so that offsets and state stay with the output."""
    return f"{store.root}/_progress/{job_name}"


def write_batches(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame, int], Any],
    totals: TotalsAggregation | None = None,
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch exactly once and cleans up its intermediate tables.

    The batch ID is committed with the batch's changes. If the job fails before Spark checkpoints the
    batch, the retry is detected and skipped. With ``totals``, ``process_batch`` must return the
    batch's delta, and the batch completes only after the totals query has processed it.
    """
    delta_dir = checkpoint_location(store, f"{job_name}_additions")
    last_batch_key = f"stream_{job_name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.note(last_batch_key, -1)
        if batch_id < last_batch_id:
            raise JobError(
                f"{store.root} holds batch {last_batch_id} of {job_name}, but the job's progress was lost"
            )
        if batch_id == last_batch_id:
            # Force evaluation: stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with store.transaction() as txn, temporary_steps(store.spark):
                delta_df = process_batch(txn, batch_df, batch_id)
                if totals:
                    _write_batch_once(delta_df, delta_dir, batch_id)
                txn.set_note(last_batch_key, batch_id)
        if totals:
            delta_df = (
                store.spark.readStream.schema(totals.schema)
                .option("recursiveFileLookup", True)
                .parquet(delta_dir)
            )
            _start_query(store.spark, totals.build(delta_df, store)).awaitTermination()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_location(store, job_name)
    )
    return writer.foreachBatch(process_batch_once)


def deduplicate_stream(
    stream_df: DataFrame, key_cols: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Emit one row per key: the first by ``order`` in the first micro-batch that contains the key.

    Uses an aggregation because ``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates
    of a key to one task. The state tracks the first and latest batch timestamps for each key, and a
    key is new when the two are equal.
    """
    value_cols = [
        name for name in stream_df.columns if name not in key_cols and name not in order
    ]
    state_df = (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min(struct("_batch", *order, *value_cols)).alias("_first"),
            F.max("_batch").alias("_latest"),
        )
    )
    new_keys_df = state_df.filter(col("_first._batch") == col("_latest"))
    return new_keys_df.select(
        *(name if name in key_cols else f"_first.{name}" for name in stream_df.columns)
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    interval: str | None = None,
    num_partitions: int = 0,
) -> StreamingQuery:
    settings = {
        key: spark.conf.get(key, None) or default
        for key, default in _STATE_DEFAULTS.items()
    }
    settings["spark.sql.shuffle.partitions"] = (
        num_partitions or spark.sparkContext.defaultParallelism
    )
    with sql_settings(spark, settings):
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()


def _write_batch_once(df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write a batch to ``output_dir`` atomically, skipping it if an earlier attempt already wrote it."""
    fs = HadoopFileSystem(df.sparkSession, output_dir)
    staging_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    if not fs.exists(f"{output_dir}/{batch_id}"):
        df.write.parquet(staging_path)
        if not fs.rename_if_free(staging_path, f"{output_dir}/{batch_id}"):
            raise OSError(f"could not deliver {staging_path}")
