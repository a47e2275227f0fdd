"""Helpers for creating, unioning and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, explode, lit, map_keys
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame of report rows that can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by its path. Arrays and maps are unchanged."""

    def iter_leaf_columns(
        struct: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in struct:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, path)
            else:
                yield col(".".join(map(quoted, path))).alias(separator.join(path))

    return df.select(*iter_leaf_columns(df.schema, ()))


def prune_schema(schema: StructType, paths: Sequence[str]) -> StructType:
    """Prune a nested schema to the fields at the given dotted paths."""
    selected_fields = []
    for field in schema:
        subpaths = [
            path.partition(".")[2]
            for path in paths
            if path.partition(".")[0] == field.name
        ]
        if subpaths:
            selected_fields.append(
                field
                if "" in subpaths
                else StructField(field.name, prune_schema(field.dataType, subpaths))
            )
    return StructType(selected_fields)


def get_map_keys_and_count(df: DataFrame, column: str) -> tuple[list[str], int]:
    """Return a map column's sorted distinct keys (its column names once expanded) and the row count."""
    keys_and_null = array_append(map_keys(column), lit(None).cast("string"))
    key_counts = dict(
        df.select(explode(keys_and_null).alias("key")).groupBy("key").count().collect()
    )
    row_count = key_counts.pop(None, 0)
    return sorted(key_counts), row_count


def map_to_columns(column: str, keys: Sequence[str]) -> list[Column]:
    """Expand a map column into one column per key, with null for missing keys."""
    return [col(column)[key].alias(key) for key in keys]
