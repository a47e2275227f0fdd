"""Deduplicate byte substrings using a suffix array built by prefix-free parsing.

A substring repeats if its suffix ties with an adjacent one in sorted order, meaning they share a prefix of the minimum
length. Only ties matter, so suffixes are partitioned by first complete phrase and sorted only where a tie is possible:

1. Parse the corpus, then compare its phrases and the parse spans around them. A phrase that occurs once has no
   ties. Identical spans tie at every position and are represented by their first occurrence, so the remaining
   work scales with the amount of distinct content rather than the number of copies.
2. Group the remaining occurrences by phrase. Combining the sorted dictionary suffixes with a sort of the bytes after
   each phrase boundary gives that partition of the suffix array, whose ties yield each repeat's exact byte range.

If a phrase has more distinct contexts than one task should sort, such as at the edge of boilerplate text, it is treated
as a hot key: its suffixes are compared by fingerprint across tasks instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forgelens.llm import arrays, prefix_free
from forgelens.llm.arrays import RUNS_SCHEMA
from forgelens.llm.documents import (
    select_document_texts,
    keep_by_id,
    limit_arrow_batch_size,
)
from forgelens.llm.repeats import build_fingerprint_records, find_repeated_positions
from forgelens.operators.keys import materialize_filter_keys
from forgelens.session import (
    with_shuffle_cleanup,
    materialize,
    materialize_with_metrics,
)

_OCCURRENCE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
    | {
        "tied": pa.bool_(),
        "phrase": pa.int64(),
        "lead": pa.int32(),
        "context": pa.binary(),
    }
)
_START_RUNS_SCHEMA = "doc_id long, start int, stop int"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, occurrences_per_task: int = 4096
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those in the same document. Substrings never cross
    documents and are matched against the original input, so shorter texts are unchanged. Returns each document's
    ``n_bytes``, the maximal ``removed`` runs, and the ``kept`` bytes, which may contain partial UTF-8 characters.
    """
    if min_length < prefix_free.MIN_DEPTH:
        raise ValueError(f"min_length must be at least {prefix_free.MIN_DEPTH}")
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_document_texts(docs)
    with with_shuffle_cleanup(docs.sparkSession):
        occurrences, unsorted_count = _find_shared_occurrences(texts, min_length)
        known_ties = occurrences.where(isnull("context")).select(
            "doc_id", "start", "stop"
        )
        detected_ties = _find_tied_suffixes(
            occurrences.where(isnotnull("context")),
            unsorted_count,
            min_length,
            occurrences_per_task,
        )
        runs = collect_list(struct("start", "stop")).alias("starts")
        repeat_starts = materialize(
            known_ties.union(detected_ties).groupBy("doc_id").agg(runs)
        )
    schema = f"doc_id long, n_bytes long, removed {RUNS_SCHEMA}, kept binary"
    return texts.join(repeat_starts, "doc_id", "left").mapInArrow(
        partial(_remove_bytes, depth=min_length), schema
    )


def _find_shared_occurrences(texts: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Return repeated phrase occurrences and the number to sort. Rows with a null ``context`` are known tied runs."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_positions = 4 * total_bytes // prefix_free.max_trigger_width(depth)
    repeats = materialize(
        find_repeated_positions(
            texts, partial(_fingerprint_parse, depth=depth), estimated_positions
        )
    )
    marked = keep_by_id(texts, repeats).join(repeats, "doc_id")
    occurrences = marked.mapInArrow(
        partial(_extract_occurrences, depth=depth),
        from_arrow_schema(_OCCURRENCE_SCHEMA),
    )
    occurrences, metrics = materialize_with_metrics(
        occurrences, unsorted=count("context")
    )
    return occurrences, metrics["unsorted"]


def _find_tied_suffixes(
    occurrences: DataFrame, occurrence_count: int, depth: int, occurrences_per_task: int
) -> DataFrame:
    """Return the runs of positions whose suffix shares its first ``depth`` bytes with another suffix."""
    hot_phrases, has_hot_phrases = materialize_filter_keys(
        occurrences.groupBy("phrase").count().where(col("count") > occurrences_per_task)
    )
    num_partitions = (
        occurrence_count // occurrences_per_task
        + occurrences.sparkSession.sparkContext.defaultParallelism
    )
    sortable = occurrences.join(hot_phrases, "phrase", "left_anti").withColumn(
        "part", pmod("phrase", lit(num_partitions))
    )
    tied_runs = sortable.groupBy("part").applyInArrow(
        lambda partition: _sort_partition(partition, depth), _START_RUNS_SCHEMA
    )
    if not has_hot_phrases:
        return tied_runs
    estimated_positions = (
        hot_phrases.agg(F.sum("count")).first()[0]
        * prefix_free.max_trigger_width(depth)
        // 2
    )
    hot_occurrences = occurrences.join(hot_phrases, "phrase", "left_semi")
    hot_repeats = find_repeated_positions(
        hot_occurrences,
        partial(_fingerprint_suffixes, depth=depth),
        estimated_positions,
    )
    return tied_runs.union(hot_repeats.select("doc_id", inline("repeated")))


def _fingerprint_parse(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[np.ndarray]:
    """Fingerprint each occurrence's phrase and surrounding parse span. A document's phrases are numbered first."""
    for chunk in arrays.chunks(batches):
        occurrences = prefix_free.parse(arrays.bytes_of(chunk["text"]), depth)
        counts = np.diff(occurrences.bounds)
        phrase_hashes = occurrences.parse[occurrences.phrase]
        doc_id = np.repeat(chunk["doc_id"].to_numpy(), counts)
        yield build_fingerprint_records(
            arrays.mix64(phrase_hashes),
            phrase_hashes,
            doc_id,
            arrays.expand_ranges(0, counts),
        )
        bucket_hash, key = (
            arrays.span_hashes(
                occurrences.parse, occurrences.phrase - 1, occurrences.reach + 1, seed
            )
            for seed in (1, 2)
        )
        yield build_fingerprint_records(
            bucket_hash, key, doc_id, arrays.expand_ranges(counts, counts)
        )


def _extract_occurrences(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        texts = arrays.bytes_of(chunk["text"])
        occurrences = prefix_free.parse(texts, depth)
        counts = np.diff(occurrences.bounds)
        fingerprint_bounds = 2 * occurrences.bounds
        is_repeated = arrays.ranges_to_mask(
            fingerprint_bounds[-1],
            *arrays.flatten_runs(chunk["repeated"], fingerprint_bounds),
        )
        is_later = arrays.ranges_to_mask(
            fingerprint_bounds[-1],
            *arrays.flatten_runs(chunk["later"], fingerprint_bounds),
        )
        phrase_indices = arrays.expand_ranges(fingerprint_bounds[:-1], counts)
        span_indices = arrays.expand_ranges(fingerprint_bounds[:-1] + counts, counts)

        is_tied = is_repeated[span_indices]
        runs = arrays.positions_to_runs(
            arrays.expand_ranges(
                occurrences.start[is_tied],
                (occurrences.stop - occurrences.start)[is_tied],
            ),
            texts.bounds,
        )
        known_ties = _flatten_runs(
            chunk["doc_id"].to_numpy(), np.zeros(len(chunk), np.int32), runs
        )
        yield from pa.concat_tables(
            [_OCCURRENCE_SCHEMA.empty_table(), known_ties], promote_options="default"
        ).to_batches()

        indices_to_sort, text_bytes = (
            np.flatnonzero(is_repeated[phrase_indices] & ~is_later[span_indices]),
            texts.values.tobytes(),
        )
        for batch_slice in arrays.slice_by_weight(
            np.full(len(indices_to_sort), depth), arrays.CHUNK_BYTES
        ):
            indices = indices_to_sort[batch_slice]
            start, stop, doc_indices = (
                occurrences.start[indices],
                occurrences.stop[indices],
                arrays.sequence_indices(occurrences.bounds, indices),
            )
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": start - texts.bounds[doc_indices],
                "stop": stop - texts.bounds[doc_indices],
                "tied": is_tied[indices],
                "phrase": occurrences.parse[occurrences.phrase[indices]].view(np.int64),
                "lead": occurrences.cut[indices] - start,
                "context": [
                    text_bytes[first : last + depth]
                    for first, last in zip(start.tolist(), (stop - 1).tolist())
                ],
            }
            yield pa.record_batch(columns, _OCCURRENCE_SCHEMA)


def _sort_partition(occurrences: pa.Table, depth: int) -> pa.Table:
    """Find tied runs by sorting the suffixes of phrases with multiple occurrences, not all already known to be tied."""
    phrase_codes, _ = arrays.factorize(occurrences["phrase"].to_numpy())
    needs_sort = (np.bincount(phrase_codes) > 1) & (
        np.bincount(phrase_codes, ~occurrences["tied"].to_numpy()) > 0
    )
    occurrences = occurrences.filter(needs_sort[phrase_codes])
    if not len(occurrences):
        return occurrences.select(["doc_id", "start", "stop"])
    contexts = arrays.bytes_of(occurrences["context"])
    suffixes, ties = prefix_free.build_suffix_array(
        contexts, occurrences["lead"].to_numpy(), depth
    )
    runs = arrays.positions_to_runs(
        np.sort(np.concatenate([suffixes[:-1][ties], suffixes[1:][ties]])),
        contexts.bounds,
    )
    return _flatten_runs(
        occurrences["doc_id"].to_numpy(), occurrences["start"].to_numpy(), runs
    )


def _flatten_runs(doc_ids: np.ndarray, offsets: np.ndarray, runs: pa.Array) -> pa.Table:
    row_indices = runs.value_parent_indices().to_numpy()
    start, stop = (
        endpoints.to_numpy() + offsets[row_indices]
        for endpoints in runs.flatten().flatten()
    )
    return pa.table({"doc_id": doc_ids[row_indices], "start": start, "stop": stop})


def _fingerprint_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[np.ndarray]:
    for chunk in arrays.chunks(batches, "context"):
        contexts = arrays.bytes_of(chunk["context"])
        starts, counts = (
            arrays.window_starts(contexts, depth),
            contexts.lengths - depth + 1,
        )
        bucket_hash, key = (
            arrays.span_hashes(contexts.values, starts, starts + depth, seed)
            for seed in (1, 2)
        )
        positions = arrays.expand_ranges(chunk["start"].to_numpy(), counts)
        yield build_fingerprint_records(
            bucket_hash, key, np.repeat(chunk["doc_id"].to_numpy(), counts), positions
        )


def _remove_bytes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        texts = arrays.bytes_of(chunk["text"])
        starts, stops = arrays.flatten_runs(chunk["starts"], texts.bounds)
        is_removed = arrays.ranges_to_mask(len(texts.values), starts, stops - 1 + depth)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": texts.lengths,
                "removed": arrays.positions_to_runs(
                    np.flatnonzero(is_removed), texts.bounds
                ),
                "kept": arrays.select(texts, ~is_removed).to_binary(),
            }
        )
