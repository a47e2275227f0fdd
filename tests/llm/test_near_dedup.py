"""Tests that near-duplicate detection matches an all-pairs comparison regardless of block size."""

import random

import numpy as np
import pytest

from forgelens.llm import arrays, hyperminhash
from forgelens.llm.near_dedup import SimilaritySettings, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    generate_texts_with_duplicates,
    replace_random_words,
)


def collect_duplicate_groups(spark, texts, *settings):
    return collect_by_doc_id(
        near_duplicate_groups(documents(spark, texts.items()), *settings),
        "n_shingles",
        "component_id",
    )


def sketches(*sets):
    hashes = [np.sort(arrays.mix64(np.array(members, np.uint64))) for members in sets]
    return hyperminhash.build_sketches(
        arrays.RaggedArray(
            np.concatenate(hashes), arrays.lengths_to_offsets([len(h) for h in hashes])
        )
    )


def test_components_match_brute_force(spark):
    texts = generate_texts_with_duplicates(1)
    assert collect_duplicate_groups(
        spark, texts
    ) == brute_force.find_connected_components(texts, 5, "0.8")


@pytest.mark.parametrize("block_size", [1024, 12])
def test_large_cluster_near_threshold_matches_brute_force(spark, block_size):
    rng = random.Random(2)
    variants = [generate_text(rng, 120)]
    for _ in range(150):
        variants.append(
            replace_random_words(
                rng, rng.choice(variants[:1] * 20 + variants), rng.randint(1, 5)
            )
        )
    texts = dict(zip(rng.sample(range(1000), len(variants)), variants))
    expected = brute_force.find_connected_components(texts, 3, "0.85")
    assert 10 < len({component for _, component in expected.values()}) < 100
    assert (
        collect_duplicate_groups(spark, texts, SimilaritySettings(3, 0.85), block_size)
        == expected
    )


def test_handles_short_texts_letter_case_and_threshold_boundary(spark):
    words = [f"w{number}" for number in range(22)]
    texts = {
        1: "Hi There",
        2: "hi\n there",
        3: "hi",
        4: "É",
        5: "é",
        6: "",
        7: None,
        8: " ",
        9: " ".join(words),
    }
    texts |= {10: " ".join(words[:19]), 11: " ".join(words[4:])}
    expected = {
        1: (1, 1),
        2: (1, 1),
        3: (1, 3),
        4: (1, 4),
        5: (1, 5),
        6: (0, 6),
        7: (0, 7),
        8: (0, 8),
    }
    assert collect_duplicate_groups(
        spark, texts, SimilaritySettings(3, 0.85)
    ) == expected | {9: (20, 9), 10: (17, 9), 11: (16, 11)}


@pytest.mark.parametrize("size", [20, 200, 20_000])
def test_estimates_and_band_match_rates_approximate_jaccard(size):
    estimates, band_match_rates = [], []
    for start in range(1, 200 * size, 2 * size):
        left, right = sketches(
            range(start, start + size),
            range(start + size // 4, start + size + size // 4),
        )
        estimates.append(
            hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]))[0]
        )
        band_match_rates.append(
            np.equal(*hyperminhash.band_keys(np.array([left, right]), 1)).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)
    assert np.mean(band_match_rates) == pytest.approx(0.6, abs=0.015)


def test_jaccard_estimate_corrects_for_random_collisions():
    size = 2000
    registers = sketches(
        *(range(start, start + size) for start in range(1, 400 * size, size))
    )
    comparisons = (
        (sketch, size, registers[:i], np.full(i, size))
        for i, sketch in enumerate(registers)
    )
    estimates = np.concatenate(
        [hyperminhash.estimate_jaccard(*args)[0] for args in comparisons]
    )
    collision_bias = -estimates.min()
    assert collision_bias > 0 and abs(estimates.mean()) < collision_bias / 10
