"""Raw feeds: JSON Lines files, read as ``(line_id, path, data)`` rows and landed in daily partitions.

``path`` is relative to the feed root. ``line_id`` is unique and increases with line position within a file.
A row with null ``data`` is a placeholder indicating that a file exists, so that empty files can be detected.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftright,
    substr,
    translate,
    url_decode,
)

from forgelens.errors import NotStoredError
from forgelens.operators.frames import create_small_df
from forgelens.operators.keys import materialize_filter_keys
from forgelens.sources.archive import LINES_SCHEMA, dataset_path
from forgelens.sources.files import (
    HadoopFileSystem,
    repartition_for_write,
    load_folders,
    write_partitioned,
)
from forgelens.sources.store import Store, Transaction

# No leading dot, so .ndjson files also match. .jsonl files do not.
LOADED_SUFFIX = "json"

ARCHIVED_FEEDS = {
    "commits": "commit_lines",
    "issues": "issue_lines",
    "repositories": "repo_lines",
}

_LANDED_FILE_SET = "lines"
_UNDATED_PARTITION = "undated"

# monotonically_increasing_id() stores the row index in these low bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def locate_feed(spark: SparkSession, data_dir: str, feed_name: str) -> str:
    """Return the feed's subdirectory of ``data_dir`` if it exists, otherwise the path of its archive dataset."""
    path = f"{str(data_dir).rstrip('/')}/{feed_name}"
    return (
        path
        if HadoopFileSystem(spark, path).exists(path)
        else dataset_path(data_dir, ARCHIVED_FEEDS[feed_name])
    )


def is_archived(location: str) -> bool:
    """Return whether the feed is a Parquet archive, which already includes line IDs."""
    return location.endswith(".parquet")


def read_feed(
    spark: SparkSession,
    location: str,
    suffix: str = "",
    only: Collection[str] | None = None,
    *,
    empty_files: bool = False,
) -> DataFrame:
    """Read lines from feed files whose path ends in ``suffix``, restricted to the paths in ``only`` if given.

    ``location`` can be a file, a directory (read recursively), a feed landed by this library, or a
    ``.parquet`` archive of lines. The part files of a landed day appear as a single ``YYYY/MM/DD/data.json``.
    Set ``empty_files`` to include empty files in per-file reports, at the cost of an extra row per file in a directory.
    """
    location = str(location).rstrip("/")
    fs = HadoopFileSystem(spark, location)
    if not fs.exists(location):
        raise NotStoredError(f"there is no feed at {location}")
    if is_archived(location):
        lines = spark.read.schema(LINES_SCHEMA).parquet(location)
    elif fs.is_file(location):
        parent_dir, _, file_name = location.rpartition("/")
        lines = _read_files(
            spark, fs, parent_dir or ".", suffix, [file_name], empty_files
        )
    elif _find_landed_path(spark, location):
        lines = _as_daily_files(read_landed(spark, location))
    else:
        lines = _read_files(spark, fs, location, suffix, only, empty_files)
    lines = lines.filter(col("path").endswith(suffix))
    if only is not None:
        lines = lines.filter(col("path").isin(list(only)))
    if "line_id" not in lines.columns:
        # Spark assigns a file's splits in order, so IDs increase within each file. Add them last
        # because a generated ID blocks predicate pushdown.
        lines = lines.withColumn("line_id", monotonically_increasing_id())
    return lines.select("line_id", "path", "data")


def with_line_numbers(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert ``line_id`` in ``df``, derived from file-based ``lines``, to a 1-based line number within each file.

    IDs are consecutive within the file split that a task reads, so only per-split counts are needed.
    """
    partition = shiftright("line_id", _ROW_INDEX_BITS).alias("part")
    splits = (
        lines.dropna()
        .groupBy("path", partition)
        .agg(F.min("line_id").alias("first"), count("*").alias("size"))
    )
    prior_lines = F.sum("size").over(Window.partitionBy("path").orderBy("first")) - col(
        "size"
    )
    offsets, _ = materialize_filter_keys(
        splits.select("path", "part", (prior_lines + 1 - col("first")).alias("shift"))
    )
    joined_df = df.select("*", partition).join(offsets, ["path", "part"])
    return joined_df.withColumn("line_id", col("line_id") + col("shift")).select(
        *df.columns
    )


def read_numbered_feed(
    spark: SparkSession, location: str, suffix: str = ""
) -> DataFrame:
    """Read a feed with deterministic line IDs: per-file line numbers, or the IDs stored in an archive."""
    lines = read_feed(spark, location, suffix)
    return (
        lines.filter(isnotnull("data"))
        if is_archived(str(location))
        else with_line_numbers(lines.dropna(), lines)
    )


def land_feed(txn: Transaction, lines: DataFrame) -> None:
    """Overwrite a feed with the lines in ``data``, partitioned by ``day`` if that column is present."""
    output_dir = txn.replace_file_set(_LANDED_FILE_SET)
    if "day" in lines.columns:
        output_df = lines.select(day_partition_value(col("day")).alias("day"), "data")
        write_partitioned(
            repartition_for_write(output_df, "day"), output_dir, "day", "text"
        )
    else:
        lines.select("data").write.text(output_dir)
    txn.set_note("by_day", "day" in lines.columns)


def day_partition_value(day: Column) -> Column:
    """Return the partition value for a date. Null dates map to a dedicated partition."""
    return coalesce(day.cast("string"), lit(_UNDATED_PARTITION))


def read_landed(spark: SparkSession, location: str) -> DataFrame:
    """Read a landed feed's ``data``, plus ``day`` if it is partitioned by day (null for undated lines)."""
    landed_path = _find_landed_path(spark, location)
    if landed_path is None:
        raise NotStoredError(f"no feed has been landed at {location}")
    reader = spark.read.format("text").option("lineSep", "\n")
    if not Store(spark, location).note("by_day", True):
        return reader.schema("data string").load(landed_path)
    lines = load_folders(spark, reader.schema("data string"), [landed_path])
    # An empty feed has no partition directories, so partition discovery cannot infer the day column.
    day = col("day") if "day" in lines.columns else lit(None)
    return lines.select(day.try_cast("date").alias("day"), "data")


def _find_landed_path(spark: SparkSession, location: str) -> str | None:
    is_streaming_output = HadoopFileSystem(spark, location).exists(
        f"{location}/_spark_metadata"
    )
    return (
        location
        if is_streaming_output
        else Store(spark, location).file_set(_LANDED_FILE_SET)
    )


def _as_daily_files(landed_df: DataFrame) -> DataFrame:
    if "day" not in landed_df.columns:
        return landed_df.withColumn("path", lit("data.json"))
    day_dir = translate(day_partition_value(col("day")), "-", "/")
    return landed_df.withColumn("path", concat(day_dir, lit("/data.json")))


def _read_files(
    spark: SparkSession,
    fs: HadoopFileSystem,
    root: str,
    suffix: str,
    only: Collection[str] | None,
    empty_files: bool,
) -> DataFrame:
    paths = (
        [root]
        if only is None
        else [f"{root}/{p}" for p in set(only) if fs.is_file(f"{root}/{p}")]
    )
    if not paths:
        return create_small_df(spark, [], LINES_SCHEMA)
    reader = spark.read.format("text").options(
        recursiveFileLookup=True, pathGlobFilter="*" + suffix.rpartition("/")[2]
    )
    df = load_folders(spark, reader, paths)
    lines = df.select(
        col("_metadata.file_path").alias("uri"), col("value").alias("data")
    )
    if empty_files:
        # Spark skips empty files when scanning, but still lists them in inputFiles().
        lines = lines.union(
            create_small_df(
                spark,
                [(uri, None) for uri in df.inputFiles()],
                "uri string, data string",
            )
        )
    uri_path = regexp_replace("uri", r"^[^/]*:(//[^/]*)?", "")
    absolute_path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
    prefix = fs.absolute(root).rstrip("/") + "/"
    return lines.select(
        substr(absolute_path, lit(len(prefix) + 1)).alias("path"), "data"
    )
