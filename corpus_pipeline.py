"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the session, the previous stage's output, and the table directory. Its result is checkpointed as
Parquet in the shared checkpoint directory and read back by the next stage, so losing an executor recomputes at most
one stage. All stages except the last preserve their input columns, regardless of column names, and empty input
produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelens.llm.decontamination import drop_contaminated
from forgelens.llm.exact_dedup import drop_exact_duplicates
from forgelens.llm.language_id import drop_rejected, train_identifier
from forgelens.llm.mixing import assign_cyclic_weights, mix_sources
from forgelens.llm.near_dedup import SimilaritySettings, drop_near_duplicates
from forgelens.llm.queries import SOURCE_WEIGHTS, read_table
from forgelens.session import materialize_result


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled rows, then drop null, empty and unknown-language texts."""
    return drop_rejected(docs, train_identifier(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id and by text, keeping the smallest id per text. Rows with a null id are retained."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id or no words are retained."""
    return drop_near_duplicates(
        docs, SimilaritySettings(words_per_shingle=5, threshold=0.8)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the benchmark table. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering the copies in ``copy``. Rows with a null id are dropped."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table. A stage's intermediate tables are deleted once its result is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
