"""Randomly split a directory of JSON documents into train and test CSV files with exact row counts."""

from __future__ import annotations

import json
import logging
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StringType, StructField, StructType

from forgelens.errors import EmptyInputError, NotStoredError
from forgelens.exploration.wide_tables import wide_table_settings
from forgelens.functions.documents import parse_members
from forgelens.operators.frames import get_map_keys_and_count, map_to_columns
from forgelens.operators.sampling import exact_sample
from forgelens.session import cached, run_concurrently
from forgelens.sources.feeds import LOADED_SUFFIX, read_numbered_feed
from forgelens.sources.files import HadoopFileSystem
from forgelens.sources.publishing import replacing

log = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve whitespace so values round-trip through any CSV reader.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Column names go in a sidecar file because Spark's CSV reader renames columns that differ only in case.
_HEADER_FILE = "_columns.json"


@dataclass(frozen=True)
class SplitReport:
    """Row counts of the train and test sets."""

    train: int
    test: int


def split_feed(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    target: str | None = None,
    train_portion: float = 0.8,
    suffix: str = LOADED_SUFFIX,
    seed: int = 0,
) -> SplitReport:
    """Randomly split a feed's documents, overwriting ``train`` and ``test`` under ``output_dir``.

    The train size is rounded down and the remaining rows go to test. Both sets have one column per top-level
    key, with nested values as JSON. The ``target`` column, if present, is dropped from the test set.
    Rows are assigned by seed, file path and line number, so the split is reproducible on any cluster.
    """
    if not 0 < train_portion < 1:
        raise ValueError(
            f"the train portion must lie between 0 and 1, not be {train_portion}"
        )
    parsed_df = parse_members(read_numbered_feed(spark, feed_dir, suffix)).filter(
        isnotnull("doc")
    )
    with cached(parsed_df.select("path", "line_id", "doc")) as docs_df:
        keys, row_count = get_map_keys_and_count(docs_df, "doc")
        test_keys = [key for key in keys if key != target]
        if not test_keys:
            raise EmptyInputError(
                f"the files of {feed_dir} that end in {suffix} hold nothing to learn from"
            )
        # Use exact arithmetic, since 0.29 * 100 is slightly less than 29 in floating point.
        train_size = math.floor(Fraction(str(train_portion)) * row_count)
        is_train = exact_sample(docs_df, ["path", "line_id"], train_size, seed)
        with replacing(spark, f"{output_dir}/train") as train_dir, replacing(
            spark, f"{output_dir}/test"
        ) as test_dir:
            splits = [
                (docs_df.filter(is_train), keys, train_dir),
                (docs_df.filter(~is_train), test_keys, test_dir),
            ]
            with wide_table_settings(spark):
                run_concurrently(spark, lambda args: _write_split(*args), splits)
    report = SplitReport(train_size, row_count - train_size)
    log.info("split %s: %s", feed_dir, report)
    return report


def read_split(spark: SparkSession, output_dir: str, split_name: str) -> DataFrame:
    """Read the ``train`` or ``test`` set with all columns as strings. Empty values are read as null."""
    split_dir = f"{output_dir}/{split_name}"
    fs = HadoopFileSystem(spark, output_dir)
    if not fs.exists(f"{split_dir}/{_HEADER_FILE}"):
        raise NotStoredError(f"there is no {split_name} set in {output_dir}")
    columns = json.loads(fs.read_text(f"{split_dir}/{_HEADER_FILE}"))
    positional_schema = StructType(
        [StructField(f"c{position}", StringType()) for position in range(len(columns))]
    )
    is_ambiguous = len({column.lower() for column in columns}) < len(columns)
    schema = (
        positional_schema
        if is_ambiguous
        else StructType([StructField(column, StringType()) for column in columns])
    )
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True)
        .schema(schema)
        .csv(split_dir)
        .toDF(*columns)
    )


def _write_split(docs_df: DataFrame, columns: list[str], split_dir: str) -> None:
    # Quote single-column output: an unquoted null would produce a blank line, which readers skip.
    writer = docs_df.select(*map_to_columns("doc", columns)).write.options(
        **_CSV_OPTIONS, quoteAll=len(columns) == 1
    )
    writer.csv(split_dir)
    HadoopFileSystem(docs_df.sparkSession, split_dir).write_text(
        f"{split_dir}/{_HEADER_FILE}", json.dumps(columns)
    )
