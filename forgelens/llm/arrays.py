"""Small numpy helpers with which a task works on many texts at once.

Tasks take their rows in chunks of about a megabyte of text, or one document if that is longer, so their memory
does not depend on the size of a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
RUNS_SCHEMA = "array<struct<start: int, stop: int>>"

# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class RaggedArray(NamedTuple):
    """Sequences laid end to end: the ``i``-th is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def part(self, rows: slice) -> RaggedArray:
        bounds = self.bounds[rows.start : rows.stop + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


def bytes_of(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The bytes of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def code_points(
    column: pa.Array, fold: Callable[[str], str], before: str = "", after: str = ""
) -> RaggedArray:
    """The characters of each text between two fixed strings, each replaced by the one that ``fold`` gives."""
    texts = [
        before + raw.decode(errors="replace") + after
        for raw in column.cast(pa.large_binary()).to_pylist()
    ]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    table = np.bincount(points).astype(np.uint32)
    present = np.flatnonzero(table)
    table[present] = [ord(fold(chr(point))) for point in present.tolist()]
    return RaggedArray(table[points], lengths_to_offsets([len(text) for text in texts]))


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where sequences of the given lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The sequence in which each position lies."""
    return np.searchsorted(bounds, positions, "right") - 1


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def select(sequences: RaggedArray, wanted: np.ndarray) -> RaggedArray:
    """The sequences with only the values that a mask selects."""
    positions = np.flatnonzero(wanted)
    return RaggedArray(
        sequences.values[positions], np.searchsorted(positions, sequences.bounds)
    )


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A mask of the positions that lie in any of the ranges."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, stops, np.int32(-1))
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def positions_to_runs(positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each sequence, the maximal runs among sorted positions, counted from its own beginning."""
    breaks = np.ones(len(positions) + 1, bool)
    breaks[1:-1] = np.diff(positions) > 1
    breaks[np.searchsorted(positions, bounds)] = True
    starts = positions[breaks[:-1]]
    stops = positions[breaks[1:]] + 1
    base = bounds[sequence_indices(bounds, starts)]
    runs = pa.StructArray.from_arrays(
        [(ends - base).astype(np.int32) for ends in (starts, stops)], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, bounds).astype(np.int32), runs
    )


def flatten_runs(runs: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of a column of runs, as positions among all sequences. Null holds no run."""
    base = np.repeat(bounds[:-1], pc.list_value_length(runs).fill_null(0).to_numpy())
    starts, stops = runs.flatten().flatten()
    return base + starts.to_numpy(), base + stops.to_numpy()


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into stretches whose weight exceeds the budget by less than one item."""
    stretch = lengths_to_offsets(weights)[:-1] // budget
    cuts = [*np.flatnonzero(np.diff(stretch, prepend=-1)).tolist(), len(weights)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about `CHUNK_BYTES` of one column."""
    for batch in batches:
        yield from (batch[part] for part in chunk_slices(batch[column]))


def chunk_slices(column: pa.Array) -> Iterator[slice]:
    """The stretches of a column that hold about `CHUNK_BYTES` each."""
    return slice_by_weight(pc.binary_length(column).to_numpy(), CHUNK_BYTES)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words: the space, and tab to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """The first byte of every word, text by text, and the byte after its last."""
    solid = ~is_space(texts.values)
    joined = np.zeros(len(solid) + 1, bool)
    joined[1:-1] = solid[1:] & solid[:-1]
    joined[texts.bounds] = False
    starts = np.flatnonzero(solid & ~joined[:-1])
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.bounds)),
        np.flatnonzero(solid & ~joined[1:]) + 1,
    )


def word_hashes(texts: RaggedArray) -> RaggedArray:
    """A hash of every word, text by text."""
    starts, stops = word_spans(texts)
    return RaggedArray(span_hashes(texts.values, starts.values, stops), starts.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each position and the one past the end, the next eight bytes as a number, padded with zeros."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """A 64-bit hash of each ``data[start:stop]``. Different seeds give independent hashes."""
    lanes_at = uint64_windows(data.view(np.uint8))
    starts, lengths = starts * data.itemsize, (stops - starts) * data.itemsize
    hashes = np.empty(len(starts), np.uint64)
    counts = (lengths >> 3) + 1
    for part in slice_by_weight(counts, 2**15):
        lane = expand_ranges(0, counts[part])
        bounds = lengths_to_offsets(counts[part])
        lanes = lanes_at[np.repeat(starts[part], counts[part]) + (lane << 3)]
        end_bit = np.uint64(1) << ((lengths[part] & 7) << 3).view(np.uint64)
        lanes[bounds[1:] - 1] = lanes[bounds[1:] - 1] & (end_bit - 1) | end_bit
        salts = (lane + 1 + (seed << 32)).view(np.uint64) * _GOLDEN
        hashes[part] = mix64(
            np.diff(
                np.cumsum(mix64(lanes + salts))[bounds[1:] - 1], prepend=np.uint64(0)
            )
        )
    return hashes


def window_starts(sequences: RaggedArray, length: int) -> np.ndarray:
    """The positions at which ``length`` values of one sequence begin."""
    return expand_ranges(
        sequences.bounds[:-1], np.maximum(sequences.lengths - length + 1, 0)
    )


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """A hash of each window of hashes: their sum with a pseudo-random odd factor for each place."""
    factors = (
        mix64(
            (np.arange(length, dtype=np.uint64) + np.uint64(1 + (seed << 32))) * _GOLDEN
        )
        | 1
    )
    total = np.zeros(len(starts), np.uint64)
    for place, factor in enumerate(factors):
        total += hashes[place:][starts] * factor
    return mix64(total)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values from 0 as they appear: each value's number, and the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()
