"""Language identification: predict the language whose character model has the lowest cross-entropy per symbol.

A text is rejected if its cross-entropy exceeds the predicted language's threshold. Thresholds are calibrated on a 10%
holdout of the labelled texts, using models fitted on the rest. Each is the midpoint between the model's median
cross-entropy on its own language and on other languages, raised if needed to meet the target false rejection rate.

Predictions depend only on the text, so null and duplicate ids have no effect. Texts that are null or have no letters
are labelled ``und`` with score 0 and rejected. If no models were trained, all other texts are also ``und``, but are not
rejected. Ties are broken by language code, in code point order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    get,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from forgelens.llm import arrays, kneser_ney
from forgelens.llm.documents import limit_arrow_batch_size, text_or_empty
from forgelens.llm.kneser_ney import CharacterModel
from forgelens.session import materialize, run_concurrently

UNDETERMINED = "und"

_FOLDS = 10
# Short texts give noisy estimates, so smooth each text with this many pseudo-symbols of median cross-entropy.
_PRIOR_SYMBOLS = 20
# Change in bits per symbol that shifts the log-odds of the text being in a known language by one.
_BITS_PER_LOGIT = 0.5


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``max_grams`` caps model size per language; counts still cover all labelled texts."""

    order: int = 4
    max_grams: int = 1_000_000
    false_rejections: float = 0.002


class LanguageIdentifier(NamedTuple):
    """Per-language models with their median bits per symbol (``typical``) and rejection thresholds (``limits``)."""

    order: int
    models: dict[str, CharacterModel]
    typical: np.ndarray
    limits: np.ndarray


def train_identifier(
    labelled: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang``."""
    limit_arrow_batch_size(labelled.sparkSession)
    text = _text_if_has_letters()
    is_holdout = pmod(xxhash64(text), lit(_FOLDS)) == 0
    label = struct(
        col("lang").cast("string").alias("lang"), is_holdout.alias("held_back")
    )
    texts = labelled.where(isnotnull("lang")).select(
        label.alias("label"), text.alias("text")
    )
    counts = materialize(kneser_ney.count_ngrams(texts, settings.order))

    def fit(df: DataFrame) -> dict[str, CharacterModel]:
        lang_counts = df.groupBy(col("label.lang").alias("label"), "gram").agg(
            F.sum("count").alias("count")
        )
        return kneser_ney.fit_character_models(
            lang_counts, settings.order, settings.max_grams
        )

    calibration_models, models = run_concurrently(
        labelled.sparkSession, fit, [counts.where(~col("label.held_back")), counts]
    )
    calibration = (
        _calibrate(texts.where("label.held_back"), calibration_models, settings)
        if calibration_models
        else {}
    )
    medians, thresholds = (
        np.array([calibration.get(lang, (0.0, np.inf)) for lang in models])
        .reshape(-1, 2)
        .T
    )
    return LanguageIdentifier(settings.order, models, medians, thresholds)


def predict_language(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    """Classify the ``text`` column, returning a struct of ``lang``, ``bits`` per symbol, ``rejected`` and ``score``.

    The score ranges from 0 to 1. It is the probability of the predicted language among the known languages,
    multiplied by the probability that the text is in a known language.
    """
    limit_arrow_batch_size(spark)
    identifier_bc = spark.sparkContext.broadcast(identifier)
    schema = "lang string, bits double, rejected boolean, score double"
    return _apply_chunked_udf(
        lambda texts: _classify_texts(texts, identifier_bc.value), schema
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop rows whose text the identifier rejects. Preserves the input schema and does not shuffle."""
    return docs.where(~predict_language(docs.sparkSession, identifier)["rejected"])


def _calibrate(
    texts: DataFrame, models: dict[str, CharacterModel], settings: TrainingSettings
) -> dict[str, tuple[float, float]]:
    """Return each language's median cross-entropy and rejection threshold.

    Languages without holdout texts are omitted and never reject a text.
    """
    models_bc = texts.sparkSession.sparkContext.broadcast(list(models.values()))

    def compute_cross_entropy(chunk: pa.Array) -> pa.Array:
        bits, lengths = _total_bits(chunk, models_bc.value, settings.order)
        per_symbol = (bits / np.maximum(lengths, 1)).T[lengths > 0]
        return arrays.RaggedArray(
            per_symbol.ravel(), arrays.lengths_to_offsets((lengths > 0) * len(bits))
        ).to_lists()

    scored = texts.select(
        "label.lang",
        posexplode(_apply_chunked_udf(compute_cross_entropy, "array<double>")).alias(
            "model", "bits"
        ),
    )
    with_model_lang = scored.withColumn("model", get(lit(list(models)), "model"))
    is_same_lang = col("lang") == col("model")
    summary = with_model_lang.groupBy("model").agg(
        percentile_approx(
            when(is_same_lang, col("bits")), [0.5, 1 - settings.false_rejections]
        ),
        percentile_approx(when(~is_same_lang, col("bits")), 0.5),
    )
    calibration = {}
    for lang, same_lang_quantiles, other_lang_median in summary.collect():
        if same_lang_quantiles:
            median, upper_quantile = same_lang_quantiles
            other_lang_median = (
                np.log2(kneser_ney.ALPHABET_SIZE)
                if other_lang_median is None
                else other_lang_median
            )
            calibration[lang] = median, max(
                (median + other_lang_median) / 2, upper_quantile
            )
    return calibration


def _text_if_has_letters() -> Column:
    return when(text_or_empty().rlike(r"\p{L}"), text_or_empty()).otherwise("")


def _apply_chunked_udf(func: Callable[[pa.Array], pa.Array], schema: str) -> Column:
    def apply(texts):
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in arrays.chunk_slices(texts)]
        )

    return arrow_udf(apply, schema)(_text_if_has_letters())


def _total_bits(
    texts: pa.Array, models: list[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total surprisal in bits as a models-by-texts matrix, and each text's length in symbols."""
    ngrams, ngram_ids = kneser_ney.extract_character_ngrams(texts, order)
    totals = np.zeros((len(models), len(texts)))
    non_empty = ngram_ids.lengths > 0
    for total, bits in zip(totals, kneser_ney.compute_surprisal(models, ngrams)):
        total[non_empty] = np.add.reduceat(
            bits[ngram_ids.values], ngram_ids.bounds[:-1][non_empty]
        )
    return totals, ngram_ids.lengths


def _classify_texts(texts: pa.Array, identifier: LanguageIdentifier) -> pa.Array:
    totals, lengths = _total_bits(
        texts, list(identifier.models.values()), identifier.order
    )
    lang = np.full(len(texts), UNDETERMINED, object)
    rejected = lengths == 0
    bits = np.full(len(texts), np.nan)
    score = np.zeros(len(texts))
    if identifier.models:
        non_empty = lengths > 0
        totals = totals[:, non_empty]
        lengths = lengths[non_empty]
        best_idx = totals.argmin(axis=0)
        min_bits = totals.min(axis=0)
        smoothed_bits = (min_bits + _PRIOR_SYMBOLS * identifier.typical[best_idx]) / (
            lengths + _PRIOR_SYMBOLS
        )
        excess = smoothed_bits - identifier.limits[best_idx]
        lang[non_empty], bits[non_empty] = (
            np.array(list(identifier.models), object)[best_idx],
            min_bits / lengths,
        )
        rejected[non_empty] = excess > 0
        score[non_empty] = np.exp(-np.logaddexp(0, excess / _BITS_PER_LOGIT)) / np.exp2(
            min_bits - totals
        ).sum(axis=0)
    columns = [
        pa.array(lang, pa.string()),
        pa.array(bits, from_pandas=True),
        pa.array(rejected),
        pa.array(score),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "bits", "rejected", "score"])
