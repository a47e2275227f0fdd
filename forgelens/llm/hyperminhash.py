"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020).

The leading bits of a shingle's hash select one of 256 buckets. Each register encodes its bucket's minimum hash in 16
bits: 6 for the leading zero count and 10 for the mantissa that follows. A value of 0 marks an empty bucket.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from forgelens.llm import arrays
from forgelens.llm.arrays import RaggedArray

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_REGISTERS = 2**BUCKET_BITS


def shingle_sets(texts: RaggedArray, words_per_shingle: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes. A non-empty text shorter than a shingle counts as one."""
    words = arrays.word_hashes(texts)
    counts = np.maximum(words.lengths - words_per_shingle + 1, words.lengths > 0)
    is_short = (words.lengths > 0) & (words.lengths < words_per_shingle)
    offsets = arrays.lengths_to_offsets(counts)
    short_mask = np.repeat(is_short, counts)
    hashes = np.empty(offsets[-1], np.uint64)
    hashes[short_mask] = arrays.span_hashes(
        words.values, words.bounds[:-1][is_short], words.bounds[1:][is_short]
    )
    starts = arrays.window_starts(words, words_per_shingle)
    hashes[~short_mask] = arrays.window_hashes(words.values, starts, words_per_shingle)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    return arrays.select(RaggedArray(hashes, offsets), _is_run_start(hashes, offsets))


def build_sketches(hash_sets: RaggedArray) -> np.ndarray:
    """Build one row of sketch registers for each sorted set of hashes."""
    minima = arrays.select(
        hash_sets,
        _is_run_start(hash_sets.values >> (64 - BUCKET_BITS), hash_sets.bounds),
    )
    fraction, exponent = np.frexp(((minima.values << BUCKET_BITS) >> 11 | 1) / 2.0**53)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(hash_sets.lengths), NUM_REGISTERS), np.uint16)
    rows = np.repeat(np.arange(len(registers)), minima.lengths)
    registers[rows, minima.values >> (64 - BUCKET_BITS)] = (
        1 - exponent
    ) << MANTISSA_BITS | mantissa
    return registers


def registers_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (NUM_REGISTERS // w) <= max_miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each LSH band of the given sketches, which must be non-empty.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies the first non-empty bucket in its own
    fixed probe sequence. This keeps the register collision probability equal to the Jaccard similarity, even for
    small sets.
    """
    probe_order = np.argsort(
        arrays.mix64(np.arange(NUM_REGISTERS**2, dtype=np.uint64)).reshape(
            NUM_REGISTERS, NUM_REGISTERS
        ),
        axis=0,
    )
    densified = np.arange(NUM_REGISTERS, dtype=np.uint32) << 16 | registers
    row, bucket = np.nonzero(registers == 0)
    for probes in probe_order:
        source_bucket = probes[bucket]
        is_filled = registers[row, source_bucket] != 0
        densified[row[is_filled], bucket[is_filled]] = densified[
            row[is_filled], source_bucket[is_filled]
        ]
        row, bucket = row[~is_filled], bucket[~is_filled]
    num_bands = NUM_REGISTERS // band_width
    keys = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64) << 32, (len(registers), num_bands)
    )
    for offset in range(band_width):
        keys = arrays.mix64(
            keys + densified[:, offset : num_bands * band_width : band_width]
        )
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of ``sketch`` to each other sketch, and the number of buckets used.

    Different minimum hashes can collide in a register, so the expected number of collisions for unrelated sets of
    these sizes is subtracted from the match count.
    """
    used_buckets = np.count_nonzero(other_sketches | sketch, axis=1)
    matches = np.count_nonzero(other_sketches == sketch, axis=1) - (
        NUM_REGISTERS - used_buckets
    )
    load = (size + other_sizes) / NUM_REGISTERS
    balance = size * other_sizes / (size + other_sizes) ** 2
    expected_collisions = (
        NUM_REGISTERS
        / 2**MANTISSA_BITS
        / (2 * np.log(2))
        * balance
        * (1 - np.exp(-load) * (1 + load))
    )
    return (matches - expected_collisions) / used_buckets, used_buckets


def _is_run_start(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return is_start[:-1]
