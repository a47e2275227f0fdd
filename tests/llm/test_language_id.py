"""Tests for Kneser-Ney character models, classification of held-out texts and rejection of unknown languages."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from forgelens.llm import kneser_ney
from forgelens.llm.language_id import predict_language, train_identifier
from tests.llm.brute_force import sliding_windows
from tests.llm.corpora import collect_by_doc_id, documents, generate_text

KNOWN_LANGUAGES = ["aa", "bb", "cc"]


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, rng.randint(3, 150), lang), lang)
        for i, lang in enumerate(KNOWN_LANGUAGES * 120)
    ]
    return train_identifier(
        documents(
            spark, [*rows, (None, generate_text(rng, 99, "dd"), None), (0, None, "zz")]
        )
    )


def predict_languages(spark, identifier, texts):
    predictions_df = documents(spark, enumerate(texts)).withColumn(
        "found", predict_language(spark, identifier)
    )
    return [
        prediction
        for _, prediction in sorted(collect_by_doc_id(predictions_df, "found").items())
    ]


def compute_ngram_probabilities(model, ngrams):
    return np.exp2(
        -kneser_ney.compute_surprisal(
            [model], np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)
        )[0]
    )


def fit_ngram_model(spark, text, max_grams):
    training_df = documents(spark, [(1, text)]).withColumn("label", lit("aa"))
    return kneser_ney.fit_character_models(
        kneser_ney.count_ngrams(training_df, 3), 3, max_grams
    )["aa"]


def test_probabilities_match_kneser_ney_recursion(spark):
    text = generate_text(random.Random(2), 300)
    counts = {3: Counter(sliding_windows(f"  {text} ", 3))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 1 / kneser_ney.ALPHABET_SIZE
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted_count = max(counts[len(ngram)][ngram] - kneser_ney.DISCOUNT, 0)
        backoff_prob = compute_probability(ngram[1:])
        return (
            (
                discounted_count
                + kneser_ney.DISCOUNT * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    ngrams = ["kal", " ka", "en ", "kak", "kkk", "zza", "kaz"]
    assert compute_ngram_probabilities(
        fit_ngram_model(spark, text, 10**6), ngrams
    ) == pytest.approx(list(map(compute_probability, ngrams)))


def test_pruned_model_probabilities_sum_to_one(spark):
    model = fit_ngram_model(spark, generate_text(random.Random(2), 300), max_grams=130)
    assert len(model.gram_keys) == 130
    for context in ("ka", "n ", "zz"):
        ngrams = [
            context + chr(code_point + 1)
            for code_point in range(kneser_ney.ALPHABET_SIZE)
        ]
        assert compute_ngram_probabilities(model, ngrams).sum() == pytest.approx(1)


def test_ngram_limit_applies_per_language(spark):
    rng = random.Random(2)
    # Random CJK ideographs simulate a language with a large alphabet.
    text = generate_text(rng, 300)
    cjk_text = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(3000))
    training_df = spark.createDataFrame(
        [("aa", text), ("zz", cjk_text)], "label string, text string"
    )
    models = kneser_ney.fit_character_models(
        kneser_ney.count_ngrams(training_df, 3), 3, 1000
    )
    ngrams = {
        ngram[start:]
        for ngram in sliding_windows(f"  {text} ", 3)
        for start in range(3)
    }
    assert {lang: len(model.gram_keys) for lang, model in models.items()} == {
        "aa": len(ngrams),
        "zz": 1000,
    }


def test_pruning_keeps_frequent_highest_order_ngrams(spark):
    model = fit_ngram_model(
        spark, "xab yac " * 200 + generate_text(random.Random(2), 30), max_grams=30
    )
    assert min(compute_ngram_probabilities(model, ["xab", "yac"])) > 0.99


def test_classifies_and_accepts_held_out_texts(spark, identifier):
    rng = random.Random(3)
    texts = [
        generate_text(rng, rng.randint(4, 80), lang).title()
        for lang in KNOWN_LANGUAGES * 60
    ] + [generate_text(rng, 300_000, "bb")]
    predictions = predict_languages(spark, identifier, texts)
    assert list(identifier.models) == KNOWN_LANGUAGES
    assert [prediction.lang for prediction in predictions] == [
        *KNOWN_LANGUAGES * 60,
        "bb",
    ]
    assert all(
        0.5 < prediction.score <= 1 and not prediction.rejected
        for prediction in predictions
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    rng = random.Random(4)
    # Intentional gibberish drawn from the alphabets of the known languages.
    noise = "".join(rng.choices("abcdeghiklmnopqrstuvzéü ", k=400))
    predictions = predict_languages(
        spark, identifier, [generate_text(rng, 60, "dd"), noise, None, "", "12 + 3 😀"]
    )
    assert all(
        prediction.rejected and 0 <= prediction.score < 0.5
        for prediction in predictions
    )
    assert [prediction.lang in KNOWN_LANGUAGES for prediction in predictions[:2]] == [
        True,
        True,
    ]
    assert [(prediction.lang, prediction.score) for prediction in predictions[2:]] == [
        ("und", 0.0)
    ] * 3


def test_untrained_identifier_predicts_undetermined_and_rejects_only_empty_texts(spark):
    untrained = train_identifier(documents(spark, [(1, "some words", None)]))
    predictions = predict_languages(spark, untrained, ["some words", ""])
    assert [(prediction.lang, prediction.rejected) for prediction in predictions] == [
        ("und", False),
        ("und", True),
    ]
