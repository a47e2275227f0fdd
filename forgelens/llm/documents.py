"""Document selection helpers and the word definition shared by all operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    struct,
    to_json,
    translate,
)

from forgelens.operators.keys import materialize_filter_keys

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Spark holds several off-heap copies of each batch, which is costly at the default size. The setting is not
    restored afterwards because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first. All rows with a null id are kept.

    Duplicates are detected from the id column alone, so no text is shuffled when ids are already unique.
    """
    id_counts = docs.filter(isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids, has_duplicates = materialize_filter_keys(
        id_counts.filter(col("count") > 1).select("doc_id")
    )
    if not has_duplicates:
        return docs
    keyed_docs = docs.select(
        "doc_id", text_or_empty().alias("text"), struct("*").alias("row")
    )
    first_row = min_by("row", struct("text", to_json("row"))).alias("row")
    deduplicated = (
        keyed_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return (
        keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def select_document_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-null ``doc_id``, with a non-null ``text`` and any ``extra_cols``."""
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )
    return deduplicate_by_id(texts.filter(isnotnull("doc_id")))


def keep_by_id(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids_to_keep``. Text is shuffled only if the ids are too many to broadcast."""
    return _filter_by_id(docs, ids_to_keep, "left_semi")


def drop_by_id(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids_to_drop``, preserving the input schema."""
    return _filter_by_id(docs, ids_to_drop, "left_anti")


def _filter_by_id(docs: DataFrame, filter_ids: DataFrame, how: str) -> DataFrame:
    ids, _ = materialize_filter_keys(filter_ids.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
