"""Prefix-free parsing (Boucher et al., 2019) and suffix array construction.

A trigger is a byte window whose minimum rolling hash is at either end (a closed syncmer). This depends only on the
window's contents, and the gap between triggers is bounded (Edgar, 2021). A phrase spans from one trigger to the end
of the next. Every text suffix is a phrase suffix followed by a parse suffix. Because phrase suffixes are prefix-free,
text suffixes sort by the phrase suffix's rank among the dictionary's suffixes, then by the parse suffix's rank.
Comparison depth is bounded, so parse suffixes are ranked by sorting their bytes, without a suffix array of the parse.

``depth`` is the number of leading bytes on which suffixes are compared. Triggers are dense enough that the first
``depth`` bytes of any suffix contain a complete phrase, so tied suffixes share their first complete phrase.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forgelens.llm import arrays
from forgelens.llm.arrays import RaggedArray

MIN_DEPTH = 10

_ROLLING_HASH_BYTES = 8


class PhraseOccurrences(NamedTuple):
    """Phrase occurrences, each with the suffixes of at least ``depth`` bytes in which it is the first complete phrase."""

    bounds: np.ndarray  # offsets delimiting each text's occurrences
    start: np.ndarray  # start position of the occurrence's first suffix
    stop: np.ndarray  # one past the start position of its last suffix
    cut: np.ndarray  # start position of the phrase
    phrase: np.ndarray  # index of the phrase in the parse
    reach: np.ndarray  # index of the last phrase in the parse that its suffixes overlap
    parse: np.ndarray  # hashes of all phrases in the texts


def max_trigger_width(depth: int) -> int:
    """Return the largest trigger width that guarantees a complete phrase in every window of ``depth`` bytes."""
    return (depth - _ROLLING_HASH_BYTES + 1) // 3 + _ROLLING_HASH_BYTES


def parse(texts: RaggedArray, depth: int) -> PhraseOccurrences:
    """Split texts into phrases. A text's first and last phrases extend to the text boundary instead of a trigger."""
    trigger_width = max_trigger_width(depth)
    triggers = _find_triggers(texts, trigger_width)
    phrase_starts = np.insert(triggers.values, triggers.bounds[:-1], texts.bounds[:-1])
    phrase_counts = triggers.lengths + 1
    bounds = arrays.lengths_to_offsets(phrase_counts)
    index_in_text = arrays.expand_ranges(0, phrase_counts)
    phrase_ends = np.roll(phrase_starts, -1) + trigger_width
    text_ends = np.repeat(texts.bounds[1:], phrase_counts)
    phrase_ends[bounds[1:] - 1] = texts.bounds[1:]

    starts = np.roll(phrase_starts, 1) + (index_in_text > 1)
    stops = np.minimum(phrase_starts, text_ends - depth) + 1
    indices = np.flatnonzero((index_in_text > 0) & (starts < stops))
    last_indices = np.searchsorted(phrase_ends, stops[indices] - 1 + depth)
    hashes = arrays.span_hashes(texts.values, phrase_starts, phrase_ends)
    return PhraseOccurrences(
        np.searchsorted(indices, bounds),
        starts[indices],
        stops[indices],
        phrase_starts[indices],
        indices,
        last_indices,
        hashes,
    )


def build_suffix_array(
    contexts: RaggedArray, phrase_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of phrase occurrences and a mask of adjacent pairs sharing their first ``depth`` bytes.

    Each context holds all bytes covered by one occurrence's suffixes. ``phrase_offsets`` gives the start of the
    phrase within each context.
    """
    data = contexts.values
    starts = contexts.bounds[:-1]
    trigger_width = max_trigger_width(depth)
    phrase_starts = starts + phrase_offsets

    _, entries, entry_ids = _rank_strings(data, starts, phrase_starts + trigger_width)
    entry_sizes = phrase_offsets[entries] + 1
    phrase_suffixes = arrays.expand_ranges(starts[entries], entry_sizes), np.repeat(
        phrase_starts[entries] + trigger_width, entry_sizes
    )
    _, _, dictionary_rank = _rank_strings(data, *phrase_suffixes)
    parse_suffixes, _, parse_rank = _rank_strings(
        data, phrase_starts, contexts.bounds[1:]
    )
    byte_matrix = parse_suffixes.view(np.uint8).reshape(len(parse_suffixes), -1)
    lcp = (byte_matrix[1:] != byte_matrix[:-1]).argmax(axis=1)

    suffix_counts = contexts.lengths - depth + 1
    primary_rank = dictionary_rank[
        arrays.expand_ranges(
            arrays.lengths_to_offsets(entry_sizes)[entry_ids], suffix_counts
        )
    ]
    secondary_rank = np.repeat(parse_rank, suffix_counts)
    suffixes = arrays.expand_ranges(starts, suffix_counts)
    order = np.argsort(primary_rank * len(parse_suffixes) + secondary_rank)
    primary_rank = primary_rank[order]
    secondary_rank = secondary_rank[order]
    prefix_lengths = (np.repeat(phrase_starts, suffix_counts) - suffixes)[order]

    ties = primary_rank[1:] == primary_rank[:-1]
    unresolved = np.flatnonzero(ties & (secondary_rank[1:] != secondary_rank[:-1]))
    ties[unresolved] = (
        prefix_lengths[unresolved]
        + _range_minima(lcp, secondary_rank[unresolved], secondary_rank[unresolved + 1])
        >= depth
    )
    return suffixes[order], ties


def _find_triggers(texts: RaggedArray, width: int) -> RaggedArray:
    hashes = arrays.mix64(arrays.uint64_windows(texts.values).copy()).astype(np.uint32)
    minima = hashes
    window_size = 1
    target_size = width - _ROLLING_HASH_BYTES + 1
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    positions = np.flatnonzero(
        ((minima == hashes[: len(minima)]) | (minima == hashes[target_size - 1 :]))[
            : len(texts.values)
        ]
    )
    positions = positions[
        positions + width
        <= texts.bounds[arrays.sequence_indices(texts.bounds, positions) + 1]
    ]
    return RaggedArray(positions, np.searchsorted(positions, texts.bounds))


def _rank_strings(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort short strings and return the zero-padded unique values, their first indices and each input's dense rank."""
    max_length = int((stops - starts).max())
    byte_matrix = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    byte_matrix *= (
        np.arange(max_length, dtype=np.int32)
        < (stops - starts).astype(np.int32)[:, None]
    )
    return np.unique(
        byte_matrix.view(f"S{max_length}").ravel(),
        return_index=True,
        return_inverse=True,
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using minima over power-of-two windows. Ranges must be non-empty."""
    minima = np.empty(len(starts), values.dtype)
    window_size = 1
    while len(active_ranges := np.flatnonzero(stops - starts >= window_size)):
        minima[active_ranges] = np.minimum(
            values[starts[active_ranges]], values[stops[active_ranges] - window_size]
        )
        values = np.minimum(values[:-window_size], values[window_size:])
        window_size = 2 * window_size
    return minima
