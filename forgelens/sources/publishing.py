"""Publish plain files to a stable path for tools that do not read the table store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from forgelens.errors import ConcurrentWriteError, JobError
from forgelens.sources.files import HadoopFileSystem
from forgelens.sources.store import Store

_PUBLISHED_MARKER = "_PUBLISHED"


def publish_table(
    warehouse: Store, table: str, destination: str, file_format: str = "parquet"
) -> None:
    """Overwrite the destination directory with the table's current snapshot."""
    df = warehouse.read(table)
    with replacing(warehouse.spark, destination) as staging_dir:
        df.write.format(file_format).save(staging_dir)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block exits without an error.

    The old contents are backed up to a sibling ``_previous`` directory, which readers ignore. Raises `JobError`
    if ``folder`` is non-empty and has no ``_PUBLISHED`` marker.
    """
    folder = str(folder).rstrip("/")
    fs, (parent_dir, sep, name) = HadoopFileSystem(spark, folder), folder.rpartition(
        "/"
    )
    if fs.names(folder) and not fs.exists(f"{folder}/{_PUBLISHED_MARKER}"):
        raise JobError(
            f"{folder} holds other files; name a new folder or one that was published before"
        )
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    staging_dir, backup_dir = (
        f"{parent_dir}{sep}{subdir}/{version}" for subdir in ("_drafts", "_previous")
    )
    yield staging_dir
    fs.write_text(f"{staging_dir}/{_PUBLISHED_MARKER}", "")
    target_available = not fs.exists(folder) or fs.rename_if_free(folder, backup_dir)
    if not (target_available and fs.rename_if_free(staging_dir, folder)):
        raise ConcurrentWriteError(
            f"another job published to {folder} at the same moment"
        )
