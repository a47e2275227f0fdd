"""Find the positions in a corpus that have duplicate fingerprints.

A corpus has about as many positions as words, so with one Spark row each, row overhead would dominate. Instead,
tasks pack their positions into one binary payload per fingerprint bucket, Spark groups the payloads by bucket, and
the duplicate marks are packed the same way and regrouped by document. Each task deduplicates map-side and shuffles
each fingerprint once, so even a passage found in a third of the corpus does not skew its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forgelens.llm.arrays import RUNS_SCHEMA, factorize, mix64, positions_to_runs
from forgelens.operators.keys import group_by_bucket

POSITIONS_PER_TASK = 2**19

_FINGERPRINT_DTYPE = np.dtype(
    [("route", "<u8"), ("key", "<u8"), ("doc_id", "<i8"), ("position", "<u4")]
)
_DUPLICATE_MARK_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("position", "<u4"), ("later", "?")]
)
_PACKED_SCHEMA = "bucket long, marks boolean, cell binary"

Fingerprinter = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]


def build_fingerprint_records(
    bucket_hash: np.ndarray, key: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Build one record per position. ``bucket_hash`` selects the bucket and ``key`` is compared within it.

    If the two hashes are independent, the false positive rate does not grow with the corpus.
    """
    return _to_structured_array(_FINGERPRINT_DTYPE, bucket_hash, key, doc_id, position)


def find_repeated_positions(
    df: DataFrame,
    fingerprint_fn: Fingerprinter,
    estimated_positions: int,
    exact: bool = True,
) -> DataFrame:
    """Return the runs of ``repeated`` and ``later`` positions for each document that contains a repeat.

    A position is ``later`` if its fingerprint also occurs in a smaller ``doc_id``, or earlier in the same document.
    ``estimated_positions`` only determines the number of buckets. If ``exact`` is false, keys are truncated to 32 bits
    for the shuffle: there are no false negatives, but the false positive rate is about 1 in 10,000.
    """
    num_buckets = (
        estimated_positions // POSITIONS_PER_TASK
        + df.sparkSession.sparkContext.defaultParallelism
    )
    shuffle_dtype = np.dtype(
        [("key", "<u8" if exact else "<u4"), ("doc_id", "<i8"), ("position", "<u4")]
    )

    def deduplicate_and_pack(batches):
        for records in _coalesce_arrays(fingerprint_fn(batches)):
            marks, later_indices = _mark_duplicates(records)
            distinct = np.delete(records, later_indices)
            yield _pack_buckets(
                _to_structured_array(
                    shuffle_dtype, *(distinct[name] for name in shuffle_dtype.names)
                ),
                (distinct["route"] >> 32) % num_buckets,
            )
            yield _pack_buckets(
                marks, mix64(marks["doc_id"].astype(np.uint64)) % num_buckets
            )

    def mark_bucket_duplicates(bucket):
        marks = np.concatenate(
            [
                _unpack_bucket(bucket, _DUPLICATE_MARK_DTYPE),
                _mark_duplicates(_unpack_bucket(bucket, shuffle_dtype))[0],
            ]
        )
        return pa.table(
            _pack_buckets(marks, mix64(marks["doc_id"].astype(np.uint64)) % num_buckets)
        )

    def build_document_runs(bucket):
        marks = _unpack_bucket(bucket, _DUPLICATE_MARK_DTYPE)
        doc_indices, doc_ids = factorize(marks["doc_id"])
        positions = doc_indices << 32 | marks["position"]
        bounds = np.arange(len(doc_ids) + 1) << 32
        repeated_runs, later_runs = (
            positions_to_runs(np.sort(subset), bounds)
            for subset in (positions, positions[marks["later"]])
        )
        return pa.table(
            {"doc_id": doc_ids, "repeated": repeated_runs, "later": later_runs}
        )

    packed_marks = group_by_bucket(
        df.mapInArrow(deduplicate_and_pack, _PACKED_SCHEMA), "bucket"
    ).applyInArrow(mark_bucket_duplicates, _PACKED_SCHEMA)
    return group_by_bucket(packed_marks, "bucket").applyInArrow(
        build_document_runs, f"doc_id long, repeated {RUNS_SCHEMA}, later {RUNS_SCHEMA}"
    )


def _mark_duplicates(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return marks for all records with a duplicate key, and the indices of those after each key's first occurrence."""
    key_codes, _ = factorize(records["key"])
    counts = np.bincount(key_codes)
    duplicate_indices = np.flatnonzero(counts[key_codes] > 1)
    key_codes = key_codes[duplicate_indices]
    doc_id = records["doc_id"][duplicate_indices]
    position = records["position"][duplicate_indices]
    is_first = np.ones(len(duplicate_indices), bool)
    for column in (doc_id, position):
        min_per_key = np.full(len(counts), np.iinfo(column.dtype).max, column.dtype)
        np.minimum.at(min_per_key, key_codes[is_first], column[is_first])
        is_first &= column == min_per_key[key_codes]
    return (
        _to_structured_array(_DUPLICATE_MARK_DTYPE, doc_id, position, ~is_first),
        duplicate_indices[~is_first],
    )


def _coalesce_arrays(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= POSITIONS_PER_TASK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


def _pack_buckets(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack one payload per bucket, in byte planes (all first bytes, then all second bytes, ...) to compress well."""
    by_bucket = np.sort(bucket_ids.astype(np.int64) << 32 | np.arange(len(records)))
    byte_planes = (
        records.take(by_bucket & 0xFFFFFFFF)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .T
    )
    bucket_starts = np.flatnonzero(np.diff(by_bucket >> 32, prepend=-1))
    payloads = [
        byte_planes[:, start:stop].tobytes()
        for start, stop in pairwise([*bucket_starts.tolist(), len(records)])
    ]
    contains_marks = np.full(len(payloads), records.dtype == _DUPLICATE_MARK_DTYPE)
    return pa.record_batch(
        {
            "bucket": by_bucket[bucket_starts] >> 32,
            "marks": contains_marks,
            "cell": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_bucket(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    payloads = (
        bucket["cell"]
        .filter(bucket["marks"].to_numpy() == (dtype == _DUPLICATE_MARK_DTYPE))
        .to_pylist()
    )
    byte_planes = np.hstack(
        [
            np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
            for payload in [b"", *payloads]
        ]
    )
    return byte_planes.T.ravel().view(dtype)
