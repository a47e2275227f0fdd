"""Benchmark decontamination: find documents containing an exact or fuzzy match of a passage from a benchmark item.

Texts are normalised to lowercase letters and digits. Passages are sliding windows over an item, so any sufficiently
long substring of the item flags a document. Items are indexed in blocks of bounded size, and the corpus is scanned
once per block without a shuffle. Texts that are null or empty after normalisation never match. Duplicate items and
null ids are searched like any others.

Short items must match exactly and in full. Items under eight characters would cause false positives as substrings, so
they only match whole documents, and a warning reports how many such items there are.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, struct, xxhash64

from forgelens.llm import arrays, qgrams
from forgelens.llm.documents import (
    select_document_texts,
    limit_arrow_batch_size,
    text_or_empty,
)
from forgelens.operators.keys import materialize_filter_keys
from forgelens.session import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_PASSAGES_PER_SEGMENT = 2**10


@dataclass(frozen=True)
class MatchSettings:
    """Settings for fuzzy passage matching.

    A passage is ``passage_length`` characters long, or the whole item if that is shorter. Passages shorter than
    ``min_length`` must match exactly. ``error_rate`` is the fraction of a passage's characters that may be inserted,
    deleted or substituted, and must be below 1/8. Each index block holds about
    ``passages_per_block * passage_length`` characters.
    """

    passage_length: int = 64
    min_length: int = 32
    error_rate: float = 0.1
    passages_per_block: int = 2**14

    def __post_init__(self):
        if (
            not qgrams.Q <= self.min_length <= self.passage_length
            or not 0 <= self.error_rate < 1 / qgrams.Q
        ):
            raise ValueError(
                f"passages need {qgrams.Q} letters or more and fewer than one edit in {qgrams.Q}"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return matching ``doc_id, item_id`` pairs with ``n_passages`` (distinct matches) and the minimum ``edits``."""
    segments = materialize(_segment_benchmark(benchmark, settings))
    passages = materialize(_hash_passages(segments, settings))
    matches = _match_passages(
        docs.select("doc_id", text_or_empty().alias("text")), segments, settings
    )
    best_matches = matches.groupBy("doc_id", "passage").agg(
        F.min("edits").alias("edits")
    )
    by_item = best_matches.join(passages, "passage").groupBy("doc_id", "item_id")
    return by_item.agg(count("*").alias("n_passages"), F.min("edits").alias("edits"))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document with a ``contaminated`` flag and counts of matched items and passages."""
    texts = select_document_texts(docs)
    matches_by_doc = find_benchmark_matches(texts, benchmark, settings).groupBy(
        "doc_id"
    )
    counts = matches_by_doc.agg(
        count("*").alias("n_items"), F.sum("n_passages").alias("n_passages")
    )
    report = (
        texts.select("doc_id")
        .join(counts, "doc_id", "left")
        .fillna(0, ["n_items", "n_passages"])
    )
    return report.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "n_passages"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows that match the benchmark. Each row is checked independently, even if its id is null or duplicated."""
    join_key = struct("doc_id", xxhash64(text_or_empty()).alias("digest"))
    keyed_docs = docs.select(
        join_key.alias("doc_id"),
        text_or_empty().alias("text"),
        struct("*").alias("row"),
    )
    matches = _match_passages(
        keyed_docs.drop("row"),
        materialize(_segment_benchmark(benchmark, settings)),
        settings,
    )
    contaminated_keys, _ = materialize_filter_keys(matches.select("doc_id").distinct())
    return keyed_docs.join(contaminated_keys, "doc_id", "left_anti").select("row.*")


def _segment_benchmark(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Split items into ``item_id, piece`` segments that overlap so that each passage is fully contained in one."""
    stride = min(_PASSAGES_PER_SEGMENT, settings.passages_per_block)
    overlap = settings.passage_length - 1

    def segment_batches(batches):
        for chunk in arrays.chunks(batches):
            items = qgrams.letters(chunk["text"])
            row_indices = []
            segments = []
            for row_idx, (start, length) in enumerate(zip(items.bounds, items.lengths)):
                item = (
                    items.values[start : start + length].tobytes().decode("utf-32-le")
                )
                starts = range(0, max(length - overlap, 1), stride) if length else []
                row_indices += [row_idx] * len(starts)
                segments += [
                    item[offset : offset + stride + overlap] for offset in starts
                ]
            item_ids = chunk["item_id"].take(pa.array(row_indices, pa.int64()))
            yield pa.record_batch(
                {"item_id": item_ids, "piece": pa.array(segments, pa.string())}
            )

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    return items.mapInArrow(
        segment_batches, items.withColumnRenamed("text", "piece").schema
    ).distinct()


def _hash_passages(segments: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and ``passage`` hash."""

    def hash_batches(batches):
        for chunk in arrays.chunks(batches, "piece"):
            hashes = qgrams.passage_hashes(
                qgrams.letters(chunk["piece"]), settings.passage_length
            ).to_lists()
            item_ids = chunk["item_id"].take(hashes.value_parent_indices())
            yield pa.record_batch({"item_id": item_ids, "passage": hashes.flatten()})

    return segments.mapInArrow(
        hash_batches, segments.selectExpr("item_id", "0L AS passage").schema
    ).distinct()


def _match_passages(
    texts: DataFrame, segments: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return matches as ``doc_id, passage, edits`` rows. Only one block's index is held in memory at a time."""
    limit_arrow_batch_size(texts.sparkSession)
    metric_exprs = {
        "letters": F.sum(F.length("piece")),
        "tiny": count_if(F.length("piece") < qgrams.Q),
    }
    unique_segments, metrics = materialize_with_metrics(
        segments.select("piece").distinct(), **metric_exprs
    )
    if metrics["tiny"]:
        log.warning(
            "%d distinct items under %d letters match only whole documents",
            metrics["tiny"],
            qgrams.Q,
        )
    num_blocks = -(
        -(metrics["letters"] or 0)
        // (settings.passages_per_block * settings.passage_length)
    )
    match_dfs = [texts.selectExpr("doc_id", "0L AS passage", "0L AS edits").limit(0)]
    for block_id in range(num_blocks):
        block = unique_segments.filter(
            pmod(xxhash64("piece"), lit(num_blocks)) == block_id
        ).toArrow()["piece"]
        if len(block):
            letters = qgrams.letters(block)
            index = qgrams.PassageIndex(
                letters,
                settings.error_rate,
                settings.passage_length,
                settings.min_length,
            )
            index_bc = texts.sparkSession.sparkContext.broadcast(index)
            match_dfs.append(
                materialize(
                    texts.mapInArrow(
                        partial(_search_batches, shared=index_bc), match_dfs[0].schema
                    )
                )
            )
            index_bc.destroy()
    return reduce(lambda acc, df: acc.union(df), match_dfs)


def _search_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    index = shared.value
    for chunk in arrays.chunks(batches):
        row, passage, edits = index.search(qgrams.letters(chunk["text"])).T
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row),
                "passage": index.hashes[passage],
                "edits": edits,
            }
        )
