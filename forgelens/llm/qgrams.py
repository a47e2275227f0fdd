"""Approximate matching of short passages: the q-gram filter of Rasmussen, Stoye and Myers (2006), then alignment.

A passage of ``m`` characters that matches with at most ``k`` edits retains at least ``m + 1 - q (k + 1)`` q-grams, on
at most ``k + 1`` adjacent diagonals. Counting shared q-grams in overlapping diagonal bands therefore finds every
candidate match, and a banded alignment verifies it. Overlapping passages share index entries: each passage counts
only the q-gram hits in a band that fall within its own span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelens.llm import arrays
from forgelens.llm.arrays import RaggedArray

Q = 8

_HITS_AT_ONCE = 2**19
_BANDS_PER_BATCH = 2**12
_SLOTS_PER_GRAM = 16


def letters(texts: pa.Array) -> RaggedArray:
    """Normalize texts to case-folded alphanumerics, so that case, whitespace and punctuation do not count as edits."""
    normalized = arrays.code_points(
        texts,
        lambda character: character.casefold()[0] if character.isalnum() else "\0",
    )
    return arrays.select(normalized, normalized.values != 0)


def passage_hashes(pieces: RaggedArray, passage_length: int) -> RaggedArray:
    """Hash the passage at every offset of each piece. A piece shorter than ``passage_length`` is a single passage."""
    lengths = np.minimum(pieces.lengths, passage_length)
    counts = pieces.lengths - lengths + 1
    starts = arrays.expand_ranges(pieces.bounds[:-1], counts)
    hashes = arrays.span_hashes(
        pieces.values, starts, starts + np.repeat(lengths, counts)
    )
    return RaggedArray(hashes.view(np.int64), arrays.lengths_to_offsets(counts))


class PassageIndex:
    """Inverted index from q-gram hashes to their positions in non-empty pieces of text.

    Every window of ``passage_length`` characters is a passage; if no length is given, each piece is one passage.
    Distinct passages are numbered in order of first occurrence, and ``hashes`` holds their hashes.
    A passage's edit budget is ``error_rate`` times its length, capped so that at least one q-gram stays intact.
    Passages shorter than ``exact_below`` must match exactly, and those shorter than `Q` must equal the entire text.
    """

    def __init__(
        self,
        pieces: RaggedArray,
        error_rate: float,
        passage_length: int | None = None,
        exact_below: int = Q,
    ):
        self.pieces = pieces
        self.span = int(pieces.lengths.max())
        self.lengths = np.minimum(pieces.lengths, passage_length or self.span)
        self.budgets = np.minimum(
            (self.lengths * error_rate + 1e-9).astype(np.int64), self.lengths // Q - 1
        )
        self.budgets[self.lengths < exact_below] = 0
        self.needed = self.lengths + 1 - Q * (self.budgets + 1)
        self.step, self.longest = int(self.budgets.max()) + 1, int(self.lengths.max())

        hashes = passage_hashes(pieces, self.longest)
        unique_indices = np.sort(np.unique(hashes.values, return_index=True)[1])
        offsets = (
            unique_indices
            - hashes.bounds[arrays.sequence_indices(hashes.bounds, unique_indices)]
        )
        self.hashes = hashes.values[unique_indices]
        self.passages = RaggedArray(
            offsets, np.searchsorted(unique_indices, hashes.bounds)
        )

        starts = arrays.window_starts(pieces, Q)
        self.slot_bits = (max(len(starts), 1) * _SLOTS_PER_GRAM).bit_length()
        slots = self._slots(pieces.values)[starts]
        starts = starts[np.argsort(slots)]
        self.piece = arrays.sequence_indices(pieces.bounds, starts).astype(np.int32)
        self.offset = (starts - pieces.bounds[self.piece]).astype(np.int32)
        self.first = np.zeros(2**self.slot_bits + 1, np.int32)
        np.add.at(self.first, slots + 1, np.int32(1))
        self.occupied = self.first[1:] > 0
        np.cumsum(self.first, out=self.first)

    def search(self, texts: RaggedArray) -> np.ndarray:
        """Return ``(text, passage, edits)`` rows for passages that occur in a text within their edit budget."""
        slots = self._slots(texts.values)
        positions = np.flatnonzero(self.occupied[slots])
        slots = slots[positions]
        hit_counts = self.first[slots + 1] - self.first[slots]
        matches = [self._whole_texts(texts)]
        for chunk in arrays.slice_by_weight(hit_counts, _HITS_AT_ONCE):
            # Overlap chunks by the maximum match length so that all q-grams of a match fall in one chunk.
            chunk = slice(
                chunk.start,
                np.searchsorted(
                    positions, positions[chunk.stop - 1] + self.longest + self.step
                ),
            )
            candidates = self._full_bands(
                texts.bounds, positions[chunk], slots[chunk], hit_counts[chunk]
            )
            matches += [self._align(texts, bands) for bands in candidates if len(bands)]
        return np.unique(np.concatenate(matches), axis=0)

    def _whole_texts(self, texts: RaggedArray) -> np.ndarray:
        """Return exact matches for texts that are too short to contain a q-gram."""
        text_ids = np.flatnonzero(texts.lengths < Q)
        hashes = arrays.span_hashes(
            texts.values, texts.bounds[text_ids], texts.bounds[text_ids + 1]
        ).view(np.int64)
        short_passages = self.passages.bounds[:-1][
            (self.lengths < Q) & (self.passages.lengths > 0)
        ]
        match_indices = (
            pc.index_in(hashes, pa.array(self.hashes[short_passages]))
            .fill_null(-1)
            .to_numpy()
        )
        text_ids = text_ids[match_indices >= 0]
        passage_ids = short_passages[match_indices[match_indices >= 0]]
        return np.column_stack([text_ids, passage_ids, np.zeros_like(text_ids)])

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Return the hash table slot of the q-gram at each position. Collisions can only increase hit counts."""
        hashes, window_size = code_points, 1
        while window_size < Q:
            hashes = hashes * np.uint32(0x9E3779B1)
            hashes = (hashes ^ hashes >> 15)[:-window_size] + hashes[window_size:]
            window_size = 2 * window_size
        return (hashes * np.uint32(0x9E3779B1) >> (32 - self.slot_bits)).astype(np.intp)

    def _full_bands(
        self,
        bounds: np.ndarray,
        positions: np.ndarray,
        slots: np.ndarray,
        hit_counts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield batches of ``(text, passage, first diagonal)`` rows for bands, two steps wide, with enough q-gram hits."""
        padding = self.span + 2 * self.step
        bin_bounds = arrays.lengths_to_offsets(
            (np.diff(bounds) + padding) // self.step + 1
        )
        text_ids = arrays.sequence_indices(bounds, positions)
        entries = arrays.expand_ranges(self.first[slots], hit_counts)
        shifted_positions = (
            positions - bounds[text_ids] + self.span + bin_bounds[text_ids] * self.step
        )
        hit_offsets = self.offset[entries]
        keys = (
            self.piece[entries].astype(np.int64) * bin_bounds[-1]
            + (np.repeat(shifted_positions, hit_counts) - hit_offsets) // self.step
        )
        hits = np.sort(keys * self.span + hit_offsets)

        # Prune bands with too few hits for the whole piece, since they cannot have enough for any of its passages.
        keys, band_counts = np.unique(keys, return_counts=True)
        band_counts[:-1] += np.where(np.diff(keys) == 1, band_counts[1:], 0)
        keys = keys[band_counts >= self.needed[keys // bin_bounds[-1]]]
        first_passages = self.passages.bounds[keys // bin_bounds[-1]]
        passage_counts = self.passages.lengths[keys // bin_bounds[-1]]
        for chunk in arrays.slice_by_weight(passage_counts, _BANDS_PER_BATCH):
            band_keys = np.repeat(keys[chunk], passage_counts[chunk])
            passage_ids = arrays.expand_ranges(
                first_passages[chunk], passage_counts[chunk]
            )
            (piece_ids, first_bins), passage_offsets = (
                np.divmod(band_keys, bin_bounds[-1]),
                self.passages.values[passage_ids],
            )
            lower_bounds = (
                np.stack([band_keys, band_keys + 1]) * self.span + passage_offsets
            )
            shared_counts = np.searchsorted(
                hits, lower_bounds + self.lengths[piece_ids] - Q, "right"
            ) - np.searchsorted(hits, lower_bounds)
            text_ids = arrays.sequence_indices(bin_bounds, first_bins)
            diagonals = (
                (first_bins - bin_bounds[text_ids]) * self.step
                - self.span
                + passage_offsets
            )
            yield np.column_stack([text_ids, passage_ids, diagonals])[
                shared_counts.sum(axis=0) >= self.needed[piece_ids]
            ]

    def _align(self, texts: RaggedArray, bands: np.ndarray) -> np.ndarray:
        """Verify candidates by semi-global edit distance, within bands widened by one step on each side."""
        text_ids, passage_ids, diagonals = bands.T
        piece_ids = arrays.sequence_indices(self.passages.bounds, passage_ids)
        starts = self.pieces.bounds[piece_ids] + self.passages.values[passage_ids]
        band_offsets = np.arange(4 * self.step, dtype=np.int32)[:, None]
        positions = (
            diagonals - self.step + np.arange(self.longest + len(band_offsets))[:, None]
        )
        in_bounds = (positions >= 0) & (positions < texts.lengths[text_ids])
        region = np.where(
            in_bounds,
            texts.values.take(positions + texts.bounds[text_ids], mode="clip"),
            0,
        )
        costs = np.zeros((len(band_offsets), len(bands)), np.int32)
        edits = np.zeros(len(bands), np.int64)
        lengths = self.lengths[piece_ids]
        for row in range(lengths.max()):
            deletion_costs = costs[1:] + 1
            costs += region[row : row + len(band_offsets)] != self.pieces.values.take(
                starts + row, mode="clip"
            )
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            # Power-of-two run lengths combine to cover any run of insertions within the edit budget.
            for run_length in (
                2**power for power in range((self.step - 1).bit_length())
            ):
                np.minimum(
                    costs[run_length:],
                    costs[:-run_length] + run_length,
                    out=costs[run_length:],
                )
            edits[lengths == row + 1] = costs[:, lengths == row + 1].min(axis=0)
        return np.column_stack([text_ids, passage_ids, edits])[
            edits <= self.budgets[piece_ids]
        ]
