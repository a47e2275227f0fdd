"""File inventory and date gap detection for the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    octet_length,
    when,
)

from forgelens.functions.documents import is_json_object
from forgelens.functions.names import batch_date
from forgelens.sources.feeds import LOADED_SUFFIX


def file_inventory(lines: DataFrame) -> DataFrame:
    """Return load eligibility, batch date, number of preceding missing days and size per ``feed`` and ``path``."""
    file_stats = lines.groupBy("feed", "path").agg(
        count("data").alias("line_count"),
        count_if(is_json_object(col("data"))).alias("documents"),
        coalesce(F.sum(octet_length("data") + 1), lit(0)).alias("byte_count"),
    )
    # Each undated file gets its own window partition, so a feed's shared partition has one row per day.
    batch_window = Window.partitionBy(
        "feed", when(isnull("batch_date"), col("path"))
    ).orderBy("batch_date")
    return file_stats.withColumn("batch_date", batch_date(col("path"))).select(
        "feed",
        "path",
        col("path").endswith(LOADED_SUFFIX).alias("loaded"),
        "batch_date",
        (datediff("batch_date", lag("batch_date").over(batch_window)) - 1).alias(
            "missing_days"
        ),
        "line_count",
        "documents",
        "byte_count",
    )
