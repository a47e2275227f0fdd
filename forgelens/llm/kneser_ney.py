"""Interpolated Kneser-Ney character n-gram models, fitted with Spark and stored as sorted arrays of hashes.

Text is normalised by lowercasing letters and collapsing each run of other characters to a single space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    left,
    lit,
    right,
    substr,
    xxhash64,
)

from forgelens.llm import arrays
from forgelens.llm.arrays import RaggedArray
from forgelens.operators.keys import skew_join
from forgelens.session import materialize

DISCOUNT = 0.75
# The lowest order backs off to a uniform distribution over this many characters, regardless of language.
ALPHABET_SIZE = 2**16

_SPACE = ord(" ")


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities (``shares``) and per-history backoff weights (``leftovers``).

    ``P(c | h) = share(hc) + leftover(h) * P(c | h[1:])``, with a backoff weight of 1 for an unseen history ``h``.
    """

    gram_keys: np.ndarray
    shares: np.ndarray
    history_keys: np.ndarray
    leftovers: np.ndarray


def compute_surprisal(models: list[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return each model's surprisal, in bits, for the last code point of each row given the preceding ones."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for start in reversed(range(ngrams.shape[1])):
        gram_keys, gram_idx = np.unique(
            _hash_ngrams(ngrams[:, start:]), return_inverse=True
        )
        history_keys, history_idx = np.unique(
            _hash_ngrams(ngrams[:, start:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= _lookup_or_default(
                model.history_keys, model.leftovers, history_keys, 1.0
            )[history_idx]
            model_probs += _lookup_or_default(
                model.gram_keys, model.shares, gram_keys, 0.0
            )[gram_idx]
    return -np.log2(probs)


def extract_character_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct n-grams as rows of code points and, per text, the index of the one ending at each symbol."""
    points = arrays.code_points(
        texts, _normalise_character, before=" " * (order - 1), after=" "
    )
    keep_mask = points.values != _SPACE
    keep_mask[1:] |= points.values[:-1] != _SPACE
    keep_mask[(points.bounds[:-1, None] + np.arange(order - 1)).ravel()] = True
    symbols = arrays.select(points, keep_mask)
    windows = sliding_window_view(np.pad(symbols.values, (0, order)), order)
    starts = arrays.window_starts(symbols, order)
    codes, unique_hashes = arrays.factorize(_hash_ngrams(windows)[starts])
    ngram_starts = np.empty(len(unique_hashes), np.int64)
    ngram_starts[codes] = starts
    return windows[ngram_starts], RaggedArray(
        codes, arrays.lengths_to_offsets(symbols.lengths - order + 1)
    )


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` per ``label``, using map-side aggregation before the shuffle."""
    schema = texts.select(
        "label", col("text").alias("gram"), lit(0).cast("long").alias("count")
    ).schema
    with_label_hash = texts.select("label", "text", xxhash64("label").alias("code"))
    partial_counts = with_label_hash.mapInArrow(
        partial(_count_batch_ngrams, order=order), schema
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def fit_character_models(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Fit one model per string ``label`` from ``label, gram, count`` rows.

    Each model is pruned independently to its ``max_grams`` most frequent n-grams across all orders. The probability
    mass of pruned n-grams is added to the backoff weight of their history, so each distribution still sums
    to one.
    """
    occurrences = F.sum("occurrences").alias("occurrences")
    counts = counts.withColumn("occurrences", col("count"))
    suffix = explode(
        array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    )
    higher_order = (
        counts.select("label", suffix.alias("gram"), "occurrences")
        .groupBy("label", "gram")
        .agg(occurrences)
    )
    by_suffix = higher_order.groupBy("label", substr("gram", lit(2)).alias("gram"))
    continuations = by_suffix.agg(count("*").alias("count"), occurrences)
    ngrams = counts.unionByName(continuations).withColumn(
        "history", left("gram", F.length("gram") - 1)
    )
    ngrams = materialize(ngrams)

    model_sizes = dict(ngrams.groupBy("label").count().collect())
    unpruned_labels = [
        label for label, size in model_sizes.items() if size <= max_grams
    ]
    table = (
        _discounted_probabilities(ngrams.filter(col("label").isin(unpruned_labels)))
        .drop("occurrences")
        .toArrow()
    )
    models = {
        label: _build_model(table.filter(pc.field("label") == label), order)
        for label in unpruned_labels
    }
    for label in model_sizes.keys() - unpruned_labels:
        # A suffix is at least as frequent as its n-gram and sorts first on ties, so pruning preserves lower orders.
        ranked = _discounted_probabilities(
            ngrams.filter(col("label") == label)
        ).orderBy(desc("occurrences"), F.length("gram"), "gram")
        models[label] = _build_model(
            ranked.limit(max_grams).select("gram", "share").toArrow(), order
        )
    return {label: models[label] for label in sorted(models)}


def _discounted_probabilities(ngrams: DataFrame) -> DataFrame:
    history_totals = ngrams.groupBy("label", "history").agg(
        F.sum("count").alias("after_history")
    )
    prob = (col("count") - DISCOUNT) / col("after_history")
    return skew_join(ngrams, history_totals, ["label", "history"]).select(
        "label", "gram", "occurrences", prob.alias("share")
    )


def _build_model(table: pa.Table, order: int) -> CharacterModel:
    padded = "".join(ngram.rjust(order, "\0") for ngram in table["gram"].to_pylist())
    ngrams = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(-1, order)
    probs = table["share"].to_numpy()
    gram_keys, first_idx = np.unique(_hash_ngrams(ngrams), return_index=True)
    history_keys, history_idx = np.unique(
        _hash_ngrams(ngrams[:, :-1]), return_inverse=True
    )
    backoff_weights = np.maximum(
        1 - np.bincount(history_idx, probs), np.finfo(float).eps
    )
    return CharacterModel(gram_keys, probs[first_idx], history_keys, backoff_weights)


def _count_batch_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label_hash in pc.unique(batch["code"]):
            for chunk in arrays.chunks(
                [batch.filter(pc.equal(batch["code"], label_hash))]
            ):
                ngrams, ngram_ids = extract_character_ngrams(chunk["text"], order)
                yield pa.record_batch(
                    {
                        "label": chunk["label"].take(np.zeros(len(ngrams), np.int64)),
                        "gram": pa.array(
                            ngrams.view(f"<U{order}").ravel(), pa.string()
                        ),
                        "count": np.bincount(ngram_ids.values),
                    }
                )


def _normalise_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Left-padding with zeros does not change the hash."""
    keys = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        keys += column
        keys *= np.uint64(0x9E3779B97F4A7C15)
    return keys


def _lookup_or_default(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    idx = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[idx] == query_keys, values[idx], default)
