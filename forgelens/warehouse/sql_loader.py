"""Load custom tables with user-supplied Spark SQL scripts.

A script is a ``<table>.sql`` file containing one query. It can read ``staging``, whose only column
``data`` holds the feed's lines, and any warehouse table, including changes made by earlier scripts. A script
that declares a key, such as ``-- key: sha, parent_sha``, is insert-only: only rows with new keys are appended,
as is always the case for the four built-in tables. Any other script overwrites its table. ``:name`` is a
placeholder for a load parameter.

Scripts may call ``json_documents(data)``. It returns an array containing one map of a line's top-level fields,
or no elements if the line is not a JSON object. When it is unnested with ``LATERAL VIEW OUTER explode``, as in the
examples in ``scripts/``, each line is parsed once regardless of how many filters use its fields.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing, nullcontext
from dataclasses import dataclass
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from forgelens.errors import JobError
from forgelens.functions.documents import register_sql_functions
from forgelens.operators.frames import quoted
from forgelens.operators.keys import first_per_key
from forgelens.session import cached
from forgelens.sources.feeds import LOADED_SUFFIX, read_feed
from forgelens.sources.store import Store, Table, filter_new_rows
from forgelens.warehouse.tables import TABLES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SqlScript:
    """A query, its target table, and an optional key for insert-only loading."""

    table: str
    query: str
    key: tuple[str, ...] = ()

    @classmethod
    def read(cls, file: Traversable) -> SqlScript:
        """Read a script from a file named after its target table."""
        query = file.read_text(encoding="utf-8")
        key_match = re.search(r"^--\s*key:(.*)$", query, re.MULTILINE)
        return cls(
            file.name.removesuffix(".sql"),
            query,
            tuple(re.findall(r"\w+", key_match[1])) if key_match else (),
        )


class _ViewScope:
    """The relations available to scripts. Temp views get unique names to avoid replacing the session's own views."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._prefix = f"load_{uuid.uuid4().hex}"
        self._views: dict[str, str] = {}

    def bind(self, name: str, df: DataFrame) -> None:
        df.createOrReplaceTempView(
            self._views.setdefault(name, f"{self._prefix}_{len(self._views)}")
        )

    def run(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        ctes = ", ".join(
            f"{quoted(name)} AS (TABLE {view})" for name, view in self._views.items()
        )
        return self._spark.sql(
            f"WITH {ctes} ({query.strip().removesuffix(';')}\n)", parameters
        )

    def close(self) -> None:
        for view in self._views.values():
            self._spark.catalog.dropTempView(view)


def load_with_scripts(
    warehouse: Store,
    feed: str | DataFrame,
    scripts: Iterable[SqlScript],
    commit: bool = False,
    parameters: Mapping[str, object] | None = None,
) -> dict[str, int]:
    """Run the scripts in order over a feed (a path or a DataFrame of lines) and return the written row count per table.

    The feed is read once. If any script fails, no table changes. Without ``commit`` this is a dry run: the scripts
    execute but nothing is written.
    """
    spark = warehouse.spark
    register_sql_functions(spark)
    lines = (
        feed if isinstance(feed, DataFrame) else read_feed(spark, feed, LOADED_SUFFIX)
    )
    transaction = warehouse.transaction() if commit else nullcontext(warehouse)
    row_counts = {}
    with cached(lines.select("data").dropna()) as staging, closing(
        _ViewScope(spark)
    ) as scope, transaction as store:
        tables = {
            name: store.read(TABLES.get(name, name))
            for name in {*TABLES, *store.table_names()}
        }
        for name, df in {**tables, "staging": staging}.items():
            scope.bind(name, df)
        for script in scripts:
            table = TABLES.get(script.table, Table(script.table, key=script.key))
            df, existing = scope.run(script.query, parameters), (
                tables.get(table.name) if table.key else None
            )
            if existing is not None:
                df = filter_new_rows(
                    table, _align_to_stored_schema(existing, df, table.name), existing
                )
            if table.key:
                df = first_per_key(df, table.key, [])
            if commit:
                result = (
                    store.append(table, df) if table.key else store.replace(table, df)
                )
                row_counts[table.name], df = result.rows, result.read()
            else:
                row_counts[table.name] = df.count()
            tables[table.name] = df if existing is None else existing.unionByName(df)
            scope.bind(table.name, tables[table.name])
    log.info("%s %s", "wrote" if commit else "would write", row_counts)
    return row_counts


def _align_to_stored_schema(
    existing: DataFrame, df: DataFrame, table_name: str
) -> DataFrame:
    if sorted(df.columns) != sorted(existing.columns):
        raise JobError(
            f"{table_name} has the columns {existing.columns}, but its script gives {df.columns}"
        )
    return df.select(
        *(
            df[quoted(field.name)].cast(field.dataType).alias(field.name)
            for field in existing.schema
        )
    )
