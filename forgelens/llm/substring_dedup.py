"""Deduplicate word sequences by iteratively doubling the window length.

A word window can repeat only if all shorter windows inside it do. Short windows are therefore compared across the
whole corpus first, and only the repeated ones are extended to twice their length, until the target length is
reached or no candidates remain. Each level reads only the documents that still have candidates. Words are split on
ASCII whitespace without normalisation, and windows never cross document boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, octet_length, size, transform

from forgelens.llm import arrays
from forgelens.llm.arrays import RUNS_SCHEMA, RaggedArray
from forgelens.llm.documents import (
    select_document_texts,
    keep_by_id,
    limit_arrow_batch_size,
)
from forgelens.llm.repeats import build_fingerprint_records, find_repeated_positions
from forgelens.operators.frames import union_by_name
from forgelens.session import with_shuffle_cleanup, materialize_with_metrics

_BYTES_PER_WORD = 6


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, initial_length: int = 4
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller id, which keeps its copy.

    Returns each document's ``n_words``, ``n_removed``, the ``removed`` runs of word positions, and the remaining words
    joined by single spaces as ``text``. Windows are matched against the original input. Repeats confined to one
    document are kept, as are texts shorter than the window.
    """
    texts = select_document_texts(docs)
    with with_shuffle_cleanup(docs.sparkSession):
        *_, (length, repeats) = _iter_repeat_levels(texts, initial_length, window)
    if length == window:
        marked = texts.join(repeats.drop("candidates"), "doc_id", "left")
    else:
        marked = texts.withColumn("later", lit(None).cast(RUNS_SCHEMA))
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {RUNS_SCHEMA}, text binary"
    )
    deduplicated = marked.mapInArrow(partial(_remove_words, window=window), schema)
    return deduplicated.withColumn("text", col("text").cast("string"))


def find_longest_repeats(docs: DataFrame, initial_length: int = 4) -> DataFrame:
    """Estimate the length in ``words`` of each document's longest repeated window, to help choose a window size.

    The length doubles from ``initial_length`` until no candidates remain, so the true length is less than twice the
    estimate. The estimate is 0 if no window of the initial length repeats.
    """
    texts = select_document_texts(docs)
    lengths_by_level = [texts.select("doc_id", lit(0).alias("words"))]
    with with_shuffle_cleanup(docs.sparkSession):
        for length, repeats in _iter_repeat_levels(texts, initial_length):
            lengths_by_level.append(
                repeats.select("doc_id", lit(length).alias("words"))
            )
    return (
        union_by_name(lengths_by_level)
        .groupBy("doc_id")
        .agg(F.max("words").alias("words"))
    )


def _iter_repeat_levels(
    texts: DataFrame, initial_length: int, max_length: float = math.inf
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length that has candidates, with the repeats `find_repeated_positions` finds among them.

    Levels below a finite ``max_length`` are only prefilters, so they compare truncated fingerprints.
    """
    if min(initial_length, max_length) < 1:
        raise ValueError("windows have at least one word")
    limit_arrow_batch_size(texts.sparkSession)
    length = min(initial_length, max_length)
    level_input = texts
    estimated_positions = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    while True:
        exact = max_length in (length, math.inf)
        next_length = min(2 * length, max_length)
        repeats = find_repeated_positions(
            level_input,
            partial(_fingerprint_windows, length=length, exact=exact),
            estimated_positions,
            exact,
        )
        candidate_runs = _shrink_candidate_runs(
            col("repeated"), next_length - length
        ).alias("candidates")
        candidate_count = aggregate(
            "candidates", lit(0), lambda total, run: total + run["stop"] - run["start"]
        )
        level_output = repeats.select(
            "doc_id", candidate_runs, *(["later"] if length == max_length else [])
        )
        repeats, metrics = materialize_with_metrics(
            level_output, windows=F.sum(candidate_count)
        )
        yield length, repeats
        if length == max_length or not metrics["windows"]:
            return
        candidates = repeats.filter(size("candidates") > 0)
        length = next_length
        level_input = keep_by_id(texts, candidates).join(candidates, "doc_id")
        estimated_positions = metrics["windows"]


def _shrink_candidate_runs(runs: Column, extra_words: int) -> Column:
    """Return the runs of start positions where a window extended by ``extra_words`` has only repeated subwindows."""
    eligible_runs = F.filter(runs, lambda run: run["stop"] - run["start"] > extra_words)
    return transform(
        eligible_runs, lambda run: run.withField("stop", run["stop"] - extra_words)
    )


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], length: int, exact: bool
) -> Iterator[np.ndarray]:
    """Fingerprint each document's candidate windows, or all of its windows at the first level."""
    for chunk in arrays.chunks(batches):
        words = arrays.word_hashes(arrays.bytes_of(chunk["text"]))
        if "candidates" in chunk.column_names:
            run_starts, run_stops = arrays.flatten_runs(
                chunk["candidates"], words.bounds
            )
            starts = arrays.expand_ranges(run_starts, run_stops - run_starts)
        else:
            starts = arrays.window_starts(words, length)
        key = arrays.window_hashes(words.values, starts, length)
        bucket_hash = (
            arrays.window_hashes(words.values, starts, length, seed=1) if exact else key
        )
        counts = np.diff(np.searchsorted(starts, words.bounds))
        positions = starts - np.repeat(words.bounds[:-1], counts)
        yield build_fingerprint_records(
            bucket_hash, key, np.repeat(chunk["doc_id"].to_numpy(), counts), positions
        )


def _remove_words(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        texts = arrays.bytes_of(chunk["text"])
        words, stops = arrays.word_spans(texts)
        duplicate_starts = _find_cross_document_windows(
            chunk, texts, words, stops, window
        )
        is_removed = arrays.ranges_to_mask(
            len(stops), duplicate_starts, duplicate_starts + window
        )

        retained_words = arrays.select(words, ~is_removed)
        stops = stops[~is_removed] + 1
        stops[retained_words.bounds[1:][retained_words.lengths > 0] - 1] -= 1
        normalised_bytes = np.where(
            arrays.is_space(texts.values), np.uint8(32), texts.values
        )
        output_bytes = normalised_bytes[
            arrays.ranges_to_mask(len(normalised_bytes), retained_words.values, stops)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.lengths,
                "n_removed": words.lengths - retained_words.lengths,
                "removed": arrays.positions_to_runs(
                    np.flatnonzero(is_removed), words.bounds
                ),
                "text": RaggedArray(
                    output_bytes,
                    arrays.lengths_to_offsets(stops - retained_words.values)[
                        retained_words.bounds
                    ],
                ).to_binary(),
            }
        )


def _find_cross_document_windows(
    chunk: pa.RecordBatch,
    texts: RaggedArray,
    words: RaggedArray,
    stops: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the start positions of ``later`` windows, excluding those that first occur in the same document."""
    is_later = arrays.ranges_to_mask(
        len(stops), *arrays.flatten_runs(chunk["later"], words.bounds)
    )
    in_affected_doc = np.repeat(
        np.diff(arrays.lengths_to_offsets(is_later)[words.bounds]) > 0, words.lengths
    )
    hashes = np.zeros(len(stops), np.uint64)
    hashes[in_affected_doc] = arrays.span_hashes(
        texts.values, words.values[in_affected_doc], stops[in_affected_doc]
    )
    starts = arrays.window_starts(words, window)
    starts = starts[in_affected_doc[starts]]
    doc_window_keys = arrays.window_hashes(
        hashes, starts, window
    ) + arrays.sequence_indices(words.bounds, starts).view(np.uint64)
    key_codes, distinct_keys = arrays.factorize(doc_window_keys)
    is_original = np.zeros(len(distinct_keys), bool)
    is_original[key_codes[~is_later[starts]]] = True
    return starts[~is_original[key_codes]]
