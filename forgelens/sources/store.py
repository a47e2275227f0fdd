"""Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old data before the new data is complete, and cannot span multiple tables.
Here every write goes to a new folder, and a small versioned JSON manifest lists the current folders::

    <root>/_versions/000000007.json
    <root>/commits/write=<uuid>/part-*.parquet
    <root>/daily_issues/write=<uuid>/date=2024-06-30/part-*.parquet

A job that fails before committing its manifest leaves no visible changes. Folders are never deleted;
`Store.unused_folders` lists those that a retention policy may expire. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit
from pyspark.sql.types import StructType

from forgelens.errors import ConcurrentWriteError, NotStoredError, NullKeyError
from forgelens.operators.frames import quoted, create_small_df, union_by_name
from forgelens.operators.keys import any_null, first_per_key, skew_join
from forgelens.session import materialize_with_metrics, observe, new_scratch_path
from forgelens.sources.files import (
    HadoopFileSystem,
    repartition_for_write,
    load_folders,
    write_partitioned,
)

_PUBLISH_LOCK = Lock()
# Maps (session, view name) to the store's root and a query that rebuilds the view from its current folders.
_VIEWS: dict[tuple[SparkSession, str], tuple[str, Callable[[], DataFrame]]] = {}
_UPSERT_COLUMNS = "_upsert int, _removed boolean"


@dataclass(frozen=True)
class Table:
    """A table definition. If no schema is given, it is inferred from the rows written."""

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: its row count, the requested metrics, and a function that reads the written rows."""

    rows: int
    measures: dict[str, Any]
    read: Callable[[], DataFrame]


class Store:
    """The tables, file sets and metadata notes under a root folder, as of the latest committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    def table_names(self) -> list[str]:
        """Return the sorted names of the stored tables."""
        return sorted(self._state()["tables"])

    def read(
        self,
        table: Table | str,
        among: DataFrame | None = None,
        partitions: Iterable[object] | None = None,
    ) -> DataFrame:
        """Read a table. A table that has a declared schema but was never written is returned empty.

        ``among`` holds values for a subset of the columns, and is applied to the scan as a semi-join filter.
        ``partitions`` lists the partition values to read; other partitions are pruned without listing their folders.
        """
        table = Table(table) if isinstance(table, str) else table
        metadata = self._state()["tables"].get(table.name)
        if metadata and partitions is not None:
            selected = {f"{metadata['partition_by']}={value}" for value in partitions}
            metadata = {
                **metadata,
                "folders": [
                    f for f in metadata["folders"] if f.partition("/")[2] in selected
                ],
            }
        if metadata:
            return self._scan(table.name, metadata, among)
        if table.schema is None:
            raise NotStoredError(f"there is no table {table.name} in {self.root}")
        return create_small_df(self.spark, [], table.schema)

    def count(self, table: Table) -> int:
        """Return a table's row count from its metadata where possible, falling back to a scan."""
        metadata = self._state()["tables"].get(table.name)
        if not metadata and table.schema:
            return 0
        if (
            metadata
            and not metadata["upserts"]
            and set(metadata["folders"]) == set(metadata.get("rows", {}))
        ):
            return sum(metadata["rows"][folder] for folder in metadata["folders"])
        return self.read(table).count()

    def file_set(self, name: str) -> str | None:
        """Return the current path of a file set, such as a feed or a model, or None if it does not exist."""
        folder = self._state()["file_sets"].get(name)
        return folder and f"{self.root}/{name}/{folder}"

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small JSON metadata value committed with the data, such as a job's progress."""
        return self._state()["notes"].get(name, default)

    def unused_folders(self) -> list[str]:
        """List the folders that the current version does not reference: replaced data and uncommitted writes."""
        state = self._state()
        referenced = {name: {folder} for name, folder in state["file_sets"].items()}
        for name, metadata in state["tables"].items():
            referenced[name] = {
                folder.partition("/")[0] for folder in metadata["folders"]
            }
        return [
            f"{self.root}/{name}/{folder}"
            for name in self._files.names(self.root)
            for folder in self._files.names(f"{self.root}/{name}")
            if folder.startswith("write=") and folder not in referenced.get(name, ())
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the block atomically, unless it raises an exception."""
        base_state = self._state()
        new_state = deepcopy(base_state)
        yield Transaction(self, new_state)
        with _PUBLISH_LOCK:
            self._publish(base_state, new_state)
            self._rebind_views()

    def create_view(self, name: str, query: Callable[[], DataFrame]) -> None:
        """Register a query on this store as a temporary view that is refreshed whenever this process commits."""
        query().createOrReplaceTempView(name)
        _VIEWS[self.spark, name] = self.root, query

    def _rebind_views(self) -> None:
        for (spark, name), (root, query) in list(_VIEWS.items()):
            if (
                root == self.root
                and spark.sparkContext is self.spark.sparkContext
                and spark.catalog.tableExists(name)
            ):
                query().createOrReplaceTempView(name)

    def _publish(self, base_state: dict[str, Any], new_state: dict[str, Any]) -> None:
        """Commit a transaction on top of the latest version, preserving concurrent changes to other tables."""
        latest_state = self._state()
        for section in ("tables", "file_sets", "notes"):
            for name, value in new_state[section].items():
                if value == base_state[section].get(name):
                    continue
                if latest_state[section].get(name) != base_state[section].get(name):
                    raise ConcurrentWriteError(
                        f"another job changed {name} in {self.root} in the meantime"
                    )
                latest_state[section][name] = value
        latest_state["version"] += 1
        temp_path = f"{self.root}/_versions/draft-{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(latest_state))
        if not self._files.rename_if_free(
            temp_path, self._version_file(latest_state["version"])
        ):
            raise ConcurrentWriteError(
                f"another job published to {self.root} at the same moment"
            )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:09d}.json"

    def _state(self) -> dict[str, Any]:
        # Version numbers are contiguous, so an exponential search finds the latest with few existence checks.
        version, stride = 0, 1
        while stride:
            if self._files.exists(self._version_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if not version:
            return {"version": 0, "tables": {}, "file_sets": {}, "notes": {}}
        return json.loads(self._files.read_text(self._version_file(version)))

    def _scan(
        self, name: str, metadata: dict[str, Any], among: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        if not metadata["folders"]:
            return create_small_df(self.spark, [], schema)
        upsert_fields = (
            StructType.fromDDL(_UPSERT_COLUMNS) if metadata["upserts"] else []
        )
        reader = self.spark.read.format("parquet").schema(
            StructType([*schema, *upsert_fields])
        )
        if metadata["partition_by"]:
            reader = reader.option("basePath", f"{self.root}/{name}")
        rows = load_folders(
            self.spark,
            reader,
            [f"{self.root}/{name}/{folder}" for folder in metadata["folders"]],
        )
        resolve_rows = _get_latest_writes if metadata["upserts"] else _filter_by_keys
        return resolve_rows(rows, metadata["key"], among).select(
            *map(quoted, schema.names)
        )


class Transaction(Store):
    """Staged changes to a store, visible only through this object until they are committed."""

    def __init__(self, store: Store, state: dict[str, Any]):
        super().__init__(store.spark, store.root)
        self._draft = state

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Reuse this transaction, so that a job can run as one step of a larger atomic change."""
        yield self

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema, replacing any existing table."""
        self._draft["tables"][table.name] = _new_table_metadata(
            table, StructType.fromDDL(table.schema)
        )

    def append(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Append rows without modifying the existing ones."""
        rows = _cast_to_schema(table, rows)
        metadata = self._draft["tables"].setdefault(
            table.name, _new_table_metadata(table, rows.schema)
        )
        if metadata["upserts"]:
            rows = rows.withColumn("_upsert", lit(metadata["upserts"]))
        return self._write(table.name, metadata, rows, metrics)

    def replace(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        self._draft["tables"].pop(table.name, None)
        return self.append(table, rows, **metrics)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        also: Iterable[object] = (),
        **metrics: Column,
    ) -> WriteResult:
        """Overwrite only the partitions that are present in ``rows`` or listed in ``also``."""
        existing = list(self._draft["tables"].get(table.name, {}).get("folders", []))
        result = self.append(table, rows, **metrics)
        metadata = self._draft["tables"][table.name]
        added = metadata["folders"][len(existing) :]
        replaced = {folder.partition("/")[2] for folder in added} | {
            f"{table.partition_by}={value}" for value in also
        }
        metadata["folders"] = [
            folder for folder in existing if folder.partition("/")[2] not in replaced
        ] + added
        return result

    def insert_new(self, table: Table, rows: DataFrame) -> WriteResult:
        """Insert the rows whose key does not exist yet. Expects one row per key, and never updates existing rows."""
        return self.append(table, filter_new_rows(table, rows, self.read(table)))

    def upsert(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> WriteResult:
        """Delete the ``removed`` keys, then upsert ``rows``, which must be unique by key.

        Upserts are merge-on-read: only the changes are written, and readers resolve the latest write
        per key. Call `compact` periodically to keep reads fast.
        """
        metadata = self._draft["tables"].get(table.name)
        if not metadata or not metadata["folders"]:
            return self.append(table, rows)
        dfs = [_cast_to_schema(table, rows).withColumn("_removed", lit(False))]
        if removed is not None:
            dfs.append(removed.select(*table.key, lit(True).alias("_removed")))
        metadata["upserts"] += 1
        return self._write(
            table.name,
            metadata,
            union_by_name(dfs).withColumn("_upsert", lit(metadata["upserts"])),
        )

    def compact(self, name: str) -> WriteResult:
        """Compact a table's small files into a few large ones."""
        rows = self.read(name)
        metadata = self._draft["tables"][name]
        metadata.update(folders=[], rows={}, upserts=0)
        return self._write(
            name, metadata, rows if metadata["partition_by"] else rows.hint("rebalance")
        )

    def replace_file_set(self, name: str) -> str:
        """Point the named file set at a new folder, and return its path for the caller to write to."""
        self._draft["file_sets"][name] = _new_write_folder()
        return self.file_set(name)

    def set_note(self, name: str, value: Any) -> None:
        """Set a small JSON metadata value to be committed with the data."""
        self._draft["notes"][name] = value

    def _state(self) -> dict[str, Any]:
        return self._draft

    def _write(
        self,
        name: str,
        metadata: dict[str, Any],
        rows: DataFrame,
        metrics: dict[str, Column] | None = None,
    ) -> WriteResult:
        folder = _new_write_folder()
        partition_col = metadata["partition_by"]
        path = f"{self.root}/{name}/{folder}"
        base_metrics = {
            "_rows": F.count("*"),
            "_null_keys": count_if(any_null(metadata["key"])),
        }
        output_df = (
            repartition_for_write(rows, partition_col) if partition_col else rows
        )
        observed_df, observation = observe(output_df, **base_metrics, **(metrics or {}))
        if partition_col:
            write_partitioned(observed_df, path, partition_col, "parquet")
            added = [
                f"{folder}/{part}"
                for part in self._files.names(path)
                if part.startswith(f"{partition_col}=")
            ]
        else:
            observed_df.write.parquet(path)
            added = [folder] if observation.get["_rows"] else []
        metric_values = dict(observation.get)
        if metric_values.pop("_null_keys"):
            raise NullKeyError(
                f"rows for {name} have a null in their key ({', '.join(metadata['key'])})"
            )
        metadata["folders"] += added
        if folder in added:
            metadata.setdefault("rows", {})[folder] = metric_values["_rows"]
        write_metadata = {**metadata, "folders": added}
        return WriteResult(
            metric_values.pop("_rows"),
            metric_values,
            lambda: self._scan(name, write_metadata),
        )


def filter_new_rows(
    table: Table, rows: DataFrame, existing: DataFrame, *, large_batch: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, reading only its key columns.

    A plain anti-join would shuffle every existing key. Instead, the batch is materialized so that Spark knows its
    size, and a semi-join on its keys finds the matches first. Date and timestamp key ranges are also pushed down.
    Set ``large_batch`` when the batch is at least as large as the table, which makes the plain anti-join cheaper.
    """
    rows = _cast_to_schema(table, rows)
    key = list(table.key)
    existing = existing.select(*key)
    if large_batch:
        return rows.join(existing, key, "left_anti").select(*rows.columns)
    if existing.isEmpty():
        return rows
    time_cols = {
        name: dtype
        for name, dtype in existing.dtypes
        if dtype in ("date", "timestamp_ntz")
    }
    ranges = {
        name: array(F.min(name), F.max(name)).cast("array<string>")
        for name in time_cols
    }
    batch, metrics = materialize_with_metrics(rows, _rows=F.count("*"), **ranges)
    for name, dtype in time_cols.items():
        existing = existing.filter(
            col(name).between(*(lit(bound).cast(dtype) for bound in metrics[name]))
        )
    return batch.join(
        existing.join(batch.select(*key), key, "left_semi"), key, "left_anti"
    ).select(*rows.columns)


def _filter_by_keys(
    rows: DataFrame, key: list[str], among: DataFrame | None
) -> DataFrame:
    if among is None:
        return rows
    if set(key) <= set(among.columns):
        return rows.join(among.distinct(), among.columns, "left_semi")
    return skew_join(rows, among.distinct(), among.columns, "left_semi")


def _get_latest_writes(
    writes: DataFrame, key: list[str], among: DataFrame | None
) -> DataFrame:
    """Return the latest write per key, excluding deleted keys. Only keys that can match ``among`` are shuffled."""
    if among is not None and not set(among.columns) <= set(key):
        return _filter_by_keys(
            _get_latest_writes(
                writes, key, _filter_by_keys(writes, key, among).select(*key)
            ),
            key,
            among,
        )
    writes = _filter_by_keys(writes, key, among).fillna(
        {"_upsert": 0, "_removed": False}
    )
    return first_per_key(writes, key, [-col("_upsert"), "_removed"]).filter(
        "NOT _removed"
    )


def _cast_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    if table.schema is None:
        return rows
    schema = StructType.fromDDL(table.schema)
    return rows.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def _new_table_metadata(table: Table, schema: StructType) -> dict[str, Any]:
    return {
        "schema": schema.jsonValue(),
        "key": list(table.key),
        "partition_by": table.partition_by,
        "folders": [],
        "upserts": 0,
    }


def _new_write_folder() -> str:
    return f"write={uuid.uuid4()}"
