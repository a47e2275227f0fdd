"""Report queries that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and ``pages`` (page_id,
url). Reports contain hashes instead of full text, so two runs can be compared without storing the corpus twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from forgelens.llm import chat_template, url_filter
from forgelens.llm.decontamination import contamination_report
from forgelens.llm.documents import select_document_texts
from forgelens.llm.exact_dedup import duplicate_groups, normalise_whitespace
from forgelens.llm.language_id import predict_language, train_identifier
from forgelens.llm.mixing import assign_cyclic_weights, plan_mixture
from forgelens.llm.near_dedup import SimilaritySettings, near_duplicate_groups
from forgelens.llm.personal_data import PII_KINDS, find_personal_data
from forgelens.llm.reply_trees import to_reply_chains, format_reply_trees
from forgelens.llm.substring_dedup import remove_repeated_windows
from forgelens.llm.suffix_dedup import remove_repeated_bytes
from forgelens.sources.archive import dataset_path

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
# Site-specific rules as (host, path, verdict).
SITES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Patterns for gambling, pharmacy spam and adult pages, applied when no site rule matches.
BLOCKED_PATTERNS = [
    "^casino^",
    "^poker^",
    "^free^bets^",
    "^cheap^pills^",
    "^buy^*^viagra^",
    "^porn^",
    "^xxx^",
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(dataset_path(data_dir, table_name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's well-formed PII counts by kind, a hash of those spans, and all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_seed_spans(kind: str) -> Column:
        return (
            size(F.filter(seed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["seed"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_seed_spans, PII_KINDS),
        sha2(serialize_spans(seed_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size(seed_spans)).cast("long").alias("n_discovered"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's retained copy, duplicate group size and normalised text hash."""
    texts = select_document_texts(read_table(spark, data_dir, "documents"))
    digests = texts.select(
        "doc_id", sha2(normalise_whitespace(col("text")), 256).alias("text_sha256")
    )
    return duplicate_groups(texts).join(digests, "doc_id")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component at an 85% similarity threshold on three-word shingle sets."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilaritySettings(3, 0.85)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report each document's removal counts and output hash."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and report each document's removal count and output hash."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages, and how many."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    prediction = predict_language(spark, train_identifier(docs.filter(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
        "found.bits",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mixture 1.5x the corpus size, with under three epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, with the matching site ``rule`` or fallback ``pattern``."""
    sites = _create_literal_df(spark, SITES, "host", "path", "verdict")
    patterns = _create_literal_df(
        spark,
        [(pattern, "block") for pattern in BLOCKED_PATTERNS],
        "pattern",
        "verdict",
    )
    rules = url_filter.compile_site_rules(sites).union(
        url_filter.compile_pattern_rules(patterns)
    )
    site_rule, pattern_rule = (
        when(col("kind") == kind, col("rule"))
        for kind in (url_filter.SITE, url_filter.PATTERN)
    )
    classified = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern_rule.alias("pattern"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text``, and report the turns and loss text parsed from the output."""
    parsed = format_reply_trees(to_reply_chains(turns)).select(
        "conv_id",
        chat_template.parse_turns(col("formatted")).alias("turns"),
        chat_template.extract_loss_text(col("formatted"), col("loss_spans")).alias(
            "loss"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], *column_names: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so reading it needs no Python worker."""
    structs = (
        struct(*(lit(value).alias(name) for value, name in zip(row, column_names)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
