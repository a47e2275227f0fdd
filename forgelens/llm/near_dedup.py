"""Near-duplicate detection using HyperMinHash.

Each document is represented by its set of word shingles, after ASCII lowercasing. Two documents share an edge if the
exact Jaccard similarity of their sets meets the threshold, and the connected components are the duplicate groups.
A document with no words has an empty set and matches nothing.

1. Deduplicate identical shingle sets, so any number of copies costs the same as one document.
2. Bucket the remaining documents by LSH band. Buckets with the same minimum id (the pivot) are merged into one
   candidate group, so documents that share twenty bands are compared once instead of twenty times.
3. Split candidate groups into blocks of bounded size. Within a block, estimate the similarity of unconnected
   documents from their sketches, verify it on the full sets, and emit only edges that merge two components.
4. In groups with multiple blocks, compare documents outside the largest component with all other members, block by
   block. This covers every candidate pair while keeping the work linear for a very large near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forgelens.llm import arrays, hyperminhash
from forgelens.llm.arrays import RaggedArray
from forgelens.llm.documents import (
    select_document_texts,
    deduplicate_by_id,
    keep_by_id,
    limit_arrow_batch_size,
    drop_by_id,
)
from forgelens.operators.components import connected_components
from forgelens.operators.keys import skew_join
from forgelens.session import (
    with_shuffle_cleanup,
    materialize,
    materialize_with_metrics,
    with_full_parallelism,
)

# A document's weight in a block grows by one per this many shingles, which also bounds the block's size in bytes.
_SHINGLES_PER_WEIGHT_UNIT = 1024
# Skip exact verification when the estimate is more than this many standard errors below the threshold.
_ESTIMATE_TOLERANCE = 6
# A tile is a pair of blocks from one candidate group; a block may be paired with itself.
_TILE_KEY = ("pivot", "left", "right")


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria. ``max_miss`` is the probability that a pair exactly at the threshold shares no LSH band."""

    words_per_shingle: int = 5
    threshold: float = 0.8
    max_miss: float = 1e-5

    def reached(self, shared: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold using integer arithmetic, so that a pair exactly at the threshold matches."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return shared * ratio.denominator >= union * ratio.numerator


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_size: int = 1024,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept`` flag."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_document_texts(docs)
    with with_shuffle_cleanup(docs.sparkSession):
        schema = (
            "doc_id long, n_shingles long, digest long, check long, bands array<long>"
        )
        signatures = materialize(
            texts.mapInArrow(
                partial(_compute_signatures, similarity=similarity), schema
            )
        )
        canonical_ids = materialize(_group_identical_sets(signatures))
        unique_signatures = drop_by_id(
            signatures, canonical_ids.filter(col("doc_id") != col("twin"))
        )
        components = _find_duplicate_components(
            materialize(_build_candidate_groups(unique_signatures)),
            texts,
            similarity,
            block_size,
        )

    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    component_labels = skew_join(components, min_ids, "component").select(
        col("node").alias("twin"), "smallest"
    )
    component_id = coalesce("smallest", "twin")
    return canonical_ids.join(component_labels, "twin", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Drop near duplicates, keeping the document with the minimum id in each component."""
    docs = deduplicate_by_id(docs)
    return drop_by_id(
        docs, near_duplicate_groups(docs, similarity).filter(~col("kept"))
    )


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Assign each document a canonical id, ``twin``: the minimum id with the same set, or its own for an empty set."""
    join_key = ["n_shingles", "digest", "check"]
    canonical_ids = (
        signatures.filter(col("n_shingles") > 0)
        .groupBy(*join_key)
        .agg(F.min("doc_id").alias("twin"))
    )
    joined = skew_join(signatures, canonical_ids, join_key, "left")
    return joined.select(
        "doc_id", "n_shingles", coalesce("twin", "doc_id").alias("twin")
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return ``pivot, doc_id, weight`` rows such that any two documents sharing a band also share a pivot."""
    weight = (1 + col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT).alias("weight")
    bands = signatures.select("doc_id", weight, explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    shared_buckets = buckets.filter(col("size") > 1).drop("size")
    return (
        skew_join(bands, shared_buckets, "band")
        .select("pivot", "doc_id", "weight")
        .distinct()
    )


def _find_duplicate_components(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    block_size: int,
) -> DataFrame:
    def find_edges(tiles: DataFrame) -> tuple[DataFrame, int]:
        """Return the edges found in the tiles and their count.

        Most tiles are tiny, so they are grouped into batches of about one block. Texts are shuffled instead of
        shingle sets because they are half the size.
        """
        tiles, metrics = materialize_with_metrics(tiles, weight=F.sum("weight"))
        num_batches = (
            int(metrics["weight"] or 0) // block_size
            + texts.sparkSession.sparkContext.defaultParallelism
        )
        tile_texts = keep_by_id(texts, tiles.select("doc_id").distinct()).join(
            tiles, "doc_id"
        )
        batches = tile_texts.withColumn(
            "pack", pmod(xxhash64(*_TILE_KEY), lit(num_batches))
        ).groupBy("pack")
        with with_full_parallelism(texts.sparkSession):
            edges = batches.applyInArrow(
                lambda batch: _find_batch_edges(batch, similarity), "a long, b long"
            )
            edges, metrics = materialize_with_metrics(edges, links=count("*"))
        return edges, metrics["links"]

    block_counts = candidates.groupBy("pivot").agg(
        _block_count(lit(True), block_size).alias("blocks")
    )
    block_counts, metrics = materialize_with_metrics(
        block_counts, split=count_if(col("blocks") > 1)
    )
    candidates = candidates.join(block_counts, "pivot")
    edges, edge_count = find_edges(_build_intra_block_tiles(candidates))
    components = connected_components(edges, edge_count=edge_count)
    if not metrics["split"]:
        return components
    cross_edges, cross_count = find_edges(
        _build_cross_block_tiles(
            candidates.filter(col("blocks") > 1), components, block_size
        )
    )
    return (
        connected_components(
            edges.union(cross_edges), edge_count=edge_count + cross_count
        )
        if cross_count
        else components
    )


def _block_count(condition: Column, block_size: int) -> Column:
    return ceil(F.sum(when(condition, col("weight")).otherwise(0.0)) / block_size)


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), col(block_count_col))


def _build_intra_block_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to every block of its group to connect a cluster's blocks."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block = explode(
        when(col("doc_id") == col("pivot"), all_blocks).otherwise(
            array(_assign_block("blocks"))
        )
    )
    assigned = candidates.select(
        "pivot", "doc_id", "weight", col("doc_id").alias("label"), block.alias("block")
    )
    return assigned.withColumns({"left": col("block"), "right": col("block")})


def _build_cross_block_tiles(
    candidates: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles that pair documents outside their group's largest component with all members of the group."""
    labelled = candidates.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    label = coalesce("component", "doc_id").alias("label")
    labelled = materialize(labelled.select("pivot", "doc_id", "weight", label))
    component_sizes = labelled.groupBy("pivot", "label").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    outside_largest = col("label") != col("largest")
    with_largest = skew_join(labelled, largest_components, "pivot")
    block_counts = with_largest.groupBy("pivot", "largest").agg(
        _block_count(outside_largest, block_size).alias("strays"),
        _block_count(~outside_largest, block_size).alias("others"),
    )
    block = when(outside_largest, _assign_block("strays")).otherwise(
        col("strays") + _assign_block("others")
    )
    partner_blocks = sequence(
        lit(0), col("strays") + when(outside_largest, col("others")).otherwise(0) - 1
    )
    with_block_counts = skew_join(
        labelled, block_counts.filter(col("strays") > 0), "pivot"
    )
    paired = with_block_counts.select(
        *labelled.columns,
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    return paired.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )


def _shingle_chunk(
    chunk: pa.RecordBatch | pa.Table, similarity: SimilaritySettings
) -> RaggedArray:
    return hyperminhash.shingle_sets(
        arrays.bytes_of(pc.ascii_lower(chunk["text"])), similarity.words_per_shingle
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Compute each set's 128-bit fingerprint and LSH bands. Sets too small to match a different set get no bands."""
    band_width = hyperminhash.registers_per_band(
        similarity.threshold, similarity.max_miss
    )
    for chunk in arrays.chunks(batches):
        shingles = _shingle_chunk(chunk, similarity)
        prefix_sums = (
            np.cumsum(np.insert(hashes, 0, 0))
            for hashes in (shingles.values, arrays.mix64(shingles.values))
        )
        digest, checksum = (
            np.diff(sums[shingles.bounds]).view(np.int64) for sums in prefix_sums
        )
        needs_bands = (shingles.lengths > 0) & similarity.reached(
            shingles.lengths, shingles.lengths + 1
        )
        band_keys = hyperminhash.band_keys(
            hyperminhash.build_sketches(shingles)[needs_bands], band_width
        )
        bands = RaggedArray(
            band_keys.ravel(),
            arrays.lengths_to_offsets(needs_bands * band_keys.shape[1]),
        ).to_lists()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingles.lengths,
                "digest": digest,
                "check": checksum,
                "bands": bands,
            }
        )


def _find_batch_edges(batch: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    batch = batch.sort_by([(name, "ascending") for name in _TILE_KEY])
    doc_ids, labels, blocks, *tile_keys = (
        batch[name].to_numpy() for name in ("doc_id", "label", "block", *_TILE_KEY)
    )
    in_left = blocks == tile_keys[1]
    in_right = blocks == tile_keys[2]
    tile_bounds = np.array(
        [0, *np.flatnonzero(np.diff(tile_keys).any(axis=0)) + 1, len(batch)]
    )
    tile_bytes = np.diff(
        arrays.lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            tile_bounds
        ]
    )
    edges = []
    for chunk in arrays.slice_by_weight(tile_bytes, arrays.CHUNK_BYTES):
        first_row = tile_bounds[chunk.start]
        shingles = _shingle_chunk(
            batch[first_row : tile_bounds[chunk.stop]], similarity
        )
        registers = hyperminhash.build_sketches(shingles)
        for start, stop in pairwise(tile_bounds[chunk.start : chunk.stop + 1]):
            rows = slice(start, stop)
            chunk_rows = slice(start - first_row, stop - first_row)
            tile_edges = _find_tile_edges(
                shingles.part(chunk_rows),
                registers[chunk_rows],
                labels[rows],
                in_left[rows],
                in_right[rows],
                similarity,
            )
            edges += [(doc_ids[start + a], doc_ids[start + b]) for a, b in tile_edges]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _find_tile_edges(
    shingles: RaggedArray,
    registers: np.ndarray,
    labels: np.ndarray,
    in_left: np.ndarray,
    in_right: np.ndarray,
    similarity: SimilaritySettings,
) -> Iterator[tuple[int, int]]:
    """Yield edges from a tile's left rows to its right rows, each of which merges two separate components."""
    codes, unique_shingles = arrays.factorize(shingles.values)
    starts = shingles.bounds
    sizes = shingles.lengths
    components = labels.copy()
    is_pending = in_right.copy()
    last_seen_row = np.full(len(unique_shingles), -1, np.int32)
    tolerance = _ESTIMATE_TOLERANCE * np.sqrt(
        similarity.threshold * (1 - similarity.threshold)
    )
    for row in np.flatnonzero(in_left):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (components != components[row]))
        if not len(candidates):
            continue
        estimates, bucket_counts = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimates >= similarity.threshold - tolerance / np.sqrt(bucket_counts)
        ]
        last_seen_row[codes[starts[row] : starts[row] + sizes[row]]] = row
        cumulative_hits = arrays.lengths_to_offsets(
            last_seen_row[
                codes[arrays.expand_ranges(starts[candidates], sizes[candidates])]
            ]
            == row
        )
        intersection_sizes = np.diff(
            cumulative_hits[arrays.lengths_to_offsets(sizes[candidates])]
        )
        matches = candidates[
            similarity.reached(
                intersection_sizes, sizes[row] + sizes[candidates] - intersection_sizes
            )
        ]
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            yield from ((row, matched_row) for matched_row in matches[first_indices])
            components[np.isin(components, matched_components)] = components[row]
