"""Directory listing and small-file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from forgelens.session import with_full_parallelism, sql_settings

_LISTING_LOCK = Lock()


class HadoopFileSystem:
    """Thin wrapper for Hadoop FileSystem operations that DataFrame readers and writers do not expose."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename a file or directory unless the target exists. Return whether the rename succeeded."""
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        return not self._fs.exists(target_path) and self._fs.rename(
            self._path(source), target_path
        )


def load_folders(
    spark: SparkSession, reader: DataFrameReader, paths: list[str]
) -> DataFrame:
    """Load multiple directories, listing them with one task per core instead of one per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    with _LISTING_LOCK, sql_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    ):
        return reader.load(paths)


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance for a partitioned write, limiting files per partition and splitting skewed values across tasks."""
    return df.hint("rebalance", partition_col)


def write_partitioned(
    df: DataFrame, output_dir: str, partition_col: str, file_format: str
) -> None:
    """Write the output of `repartition_for_write` to a new directory, partitioned by ``partition_col``."""
    with with_full_parallelism(df.sparkSession):
        df.write.partitionBy(partition_col).format(file_format).save(output_dir)
