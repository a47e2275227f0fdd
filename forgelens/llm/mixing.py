"""Mix sources to target weights using systematic sampling.

For each source, sort the documents, take the cumulative sum of their expected copy counts and shift it by one random
offset. A document is emitted once for each integer in its interval, so its copy count is its expected count rounded
up or down. Sorting by size keeps a source's sampled word count within one document of its target. Offsets and
tie-breakers come from seeded hashes and the sums are exact, so results are deterministic.

Null is treated as a regular source. Sources with no words or no positive weight are not sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forgelens.llm.documents import (
    WORD_PATTERN,
    select_document_texts,
    deduplicate_by_id,
)
from forgelens.operators.keys import skew_join
from forgelens.session import materialize

_COPIES_TYPE = "decimal(20, 12)"


@dataclass(frozen=True)
class MixtureSettings:
    """Sampling settings: target ``volume`` times the corpus word count, with at most ``max_epochs`` per source."""

    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    ranked = _with_running_total(sources, [], [asc_nulls_last("source")], "one")
    weight_index = ((col("total") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def plan_mixture(
    docs: DataFrame, weights: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Compute the number of ``copies`` to sample for each document.

    Each row also has the document's ``source`` and ``size`` in words, and its source's ``source_size`` and ``target``.
    ``weights`` has the columns ``source`` and ``weight``; weights of duplicate sources are summed.
    """
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        select_document_texts(docs, "source").select(
            "doc_id", _source_key(), word_count.alias("size")
        )
    )
    targets = materialize(_allocate_word_targets(doc_sizes, weights, mixture))

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _COPIES_TYPE
    )
    sampling_rates = doc_sizes.join(targets, "key").withColumn(
        "expected", expected_copies
    )
    sort_keys = [col("size"), xxhash64(lit(mixture.seed), "doc_id"), col("doc_id")]
    offset = (pmod(xxhash64(lit(mixture.seed), "key"), lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    interval_end = col("total") + offset
    copies = floor(interval_end) - floor(interval_end - col("expected"))
    return _with_running_total(sampling_rates, ["key"], sort_keys, "expected").select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.cast("long").alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Return the sampled mixture, with one row per document copy, numbered from 1 in ``copy``.

    An existing ``copy`` column is replaced. Rows with a null ``doc_id`` cannot be ordered for sampling and are dropped.
    Rows are always shuffled by id so that each output partition has the mixture's source proportions.
    """
    docs = deduplicate_by_id(docs)
    copy_counts = (
        plan_mixture(docs, weights, mixture)
        .filter(col("copies") > 0)
        .select("doc_id", "copies")
    )
    sampled = (
        docs.drop("copy")
        .select("doc_id", struct("*").alias("row"))
        .join(copy_counts.hint("merge"), "doc_id")
    )
    return sampled.select("row.*", explode(sequence(lit(1), "copies")).alias("copy"))


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _allocate_word_targets(
    doc_sizes: DataFrame, weights: DataFrame, mixture: MixtureSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))
    max_words = col("source_size") * float(mixture.max_epochs)

    words_per_weight = 0.0
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * mixture.volume - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        next_rate = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= words_per_weight:
            break
        words_per_weight = next_rate
    return sources.select(
        "key",
        "source_size",
        least(max_words, col("weight") * words_per_weight).alias("target"),
    )


def _with_running_total(
    df: DataFrame, group_cols: list[str], order: list[Column], value_col: str
) -> DataFrame:
    """Add ``total``, the running sum of ``value_col`` per group, without requiring a group to fit in one task.

    The rows are range-partitioned and materialized so that retries see the same partitions. Each partition's
    running sum is computed independently, then offset by the total of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "range", spark_partition_id()
        )
    )
    range_key = [*group_cols, "range"]
    range_sums = partitioned.groupBy(*range_key).agg(F.sum(value_col).alias("sum"))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("sum").over(preceding_window), lit(0)).cast(
        range_sums.schema["sum"].dataType
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = skew_join(
        partitioned, range_sums.select(*range_key, offset.alias("lift")), range_key
    )
    return with_offsets.select(
        *df.columns,
        (col("lift") + F.sum(value_col).over(running_window)).alias("total"),
    )
