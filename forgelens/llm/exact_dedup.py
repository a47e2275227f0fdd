"""Exact deduplication in three stages: compare by length, then by prefix hash, then by full-text hash.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space. Null and empty texts
are treated as equal. The first two stages use 20 bytes per document; only the remaining duplicate candidates are
re-read and hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from forgelens.llm.documents import (
    select_document_texts,
    deduplicate_by_id,
    keep_by_id,
    drop_by_id,
)
from forgelens.operators.keys import skew_join
from forgelens.session import materialize

# Single spaces are already normalised, and skipping them avoids one replacement per word.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to a single space, without trimming."""
    return regexp_replace(text, _IRREGULAR_SPACE, " ")


def duplicate_groups(docs: DataFrame, prefix_chars: int = 64) -> DataFrame:
    """Return each document's ``keep_id`` (smallest id in its duplicate group), ``group_size`` and ``kept`` flag."""
    texts = select_document_texts(docs)
    normalised = texts.select("doc_id", normalise_whitespace(col("text")).alias("text"))
    prefix_hash = xxhash64(substring("text", 1, prefix_chars))
    fingerprints = materialize(
        normalised.select(
            "doc_id", octet_length("text").alias("length"), prefix_hash.alias("prefix")
        )
    )

    same_length = materialize(_filter_repeated_keys(fingerprints, ["length"]))
    same_prefix = _filter_repeated_keys(same_length, ["length", "prefix"])
    digest = unhex(sha2(normalise_whitespace(col("text")), 256))
    digests = materialize(
        keep_by_id(texts, same_prefix).select("doc_id", digest.alias("digest"))
    )

    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    docs_with_groups = fingerprints.join(
        skew_join(digests, groups, "digest"), "doc_id", "left"
    )
    keep_id = coalesce("keep_id", "doc_id")
    return docs_with_groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the smallest ``doc_id`` in each group."""
    docs = deduplicate_by_id(docs)
    return drop_by_id(docs, duplicate_groups(docs).filter(~col("kept")))


def _filter_repeated_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep rows whose key occurs more than once. Aggregating first avoids sending a hot key's rows to one task."""
    duplicate_keys = (
        df.groupBy(*key_cols).count().filter(col("count") > 1).select(*key_cols)
    )
    return skew_join(df, duplicate_keys, key_cols, "left_semi")
