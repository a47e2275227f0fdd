"""Brute-force reference implementations of the operators, computed from a dict of texts keyed by document ID."""

import hashlib
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    def digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(match):
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(reversed(digits(match)))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(m),
        ),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    spans = [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_connected_components(
    texts: dict, shingle_size: int, threshold: str
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the smallest ID in its connected component."""
    shingles, labels = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        tokens = tuple(words((text or "").translate(ASCII_LOWERCASE_TABLE)))
        shingles[doc_id] = (
            set(sliding_windows(tokens, min(shingle_size, len(tokens))))
            if tokens
            else set()
        )
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and labels[a] != labels[b]
            and overlap
            >= Fraction(threshold) * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}


def remove_duplicate_windows(
    texts: dict, length: int
) -> dict[int, tuple[int, int, str]]:
    """Return each document's word count, removed word count and remaining text."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        tokens = tuple(words(texts[doc_id]))
        windows = sliding_windows(tokens, length)
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(length)
        }
        result[doc_id] = (
            len(tokens),
            len(removed),
            " ".join(w for i, w in enumerate(tokens) if i not in removed),
        )
        seen.update(windows)
    return result


def remove_duplicate_byte_spans(
    texts: dict, length: int
) -> dict[int, tuple[int, int, bytes]]:
    """Return each document's byte count, removed span count and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        window for data in encoded.values() for window in sliding_windows(data, length)
    )
    result = {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            remaining,
        )
    return result


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (text_char != passage_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)
