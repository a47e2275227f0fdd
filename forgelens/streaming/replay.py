"""Backfill by replaying an archived dataset through a streaming job in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from forgelens.session import new_scratch_path
from forgelens.sources.archive import dataset_path
from forgelens.sources.files import HadoopFileSystem
from forgelens.sources.store import Store
from forgelens.streaming.runner import StreamJob


def replay(job: StreamJob, store: Store, data_dir: str, num_batches: int = 3) -> None:
    """Replay the job's dataset in roughly equal batches. Rows with the same arrival time share a batch.

    The job stops after each batch and resumes from its checkpoint, as it would in scheduled runs.
    """
    spark = store.spark
    replay_dir = new_scratch_path(spark, "replay")
    source_df = spark.read.schema(job.schema).parquet(
        dataset_path(data_dir, job.dataset)
    )
    _write_in_batches(source_df, f"{replay_dir}/pending", num_batches)
    fs = HadoopFileSystem(spark, replay_dir)
    for batch_id in range(num_batches):
        pending_path = f"{replay_dir}/pending/batch={batch_id}"
        if fs.exists(pending_path):
            if not fs.rename_if_free(pending_path, f"{replay_dir}/inbox/{batch_id}"):
                raise OSError(f"could not deliver {pending_path}")
            job.start(f"{replay_dir}/inbox", store).awaitTermination()


def _write_in_batches(df: DataFrame, output_dir: str, num_batches: int) -> None:
    arrival_field = df.schema["fetched_at" if "fetched_at" in df.columns else "line_id"]
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = df.agg(
        percentile_approx(arrival_field.name, percentiles).cast("array<string>")
    ).first()[0]
    if bounds is None:
        # Write one empty batch so that the job still creates its output.
        df.write.parquet(f"{output_dir}/batch=0")
        return
    above_bound = [
        (col(arrival_field.name) > lit(b).cast(arrival_field.dataType)).cast("int")
        for b in bounds[:-1]
    ]
    df.withColumn("batch", sum(above_bound, lit(0))).write.partitionBy("batch").parquet(
        output_dir
    )
