"""Tests that word- and byte-level deduplication match brute force and prefix-free parsing sorts suffixes correctly."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from forgelens.llm import arrays, prefix_free
from forgelens.llm.substring_dedup import find_longest_repeats, remove_repeated_windows
from forgelens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    generate_texts_with_duplicates,
)


def run_byte_dedup(spark, texts, *args):
    result_df = remove_repeated_bytes(documents(spark, texts.items()), *args)
    return collect_by_doc_id(
        result_df.withColumn("n_spans", size("removed")), "n_bytes", "n_spans", "kept"
    )


def run_word_dedup(spark, texts, *args):
    return collect_by_doc_id(
        remove_repeated_windows(documents(spark, texts.items()), *args),
        "n_words",
        "n_removed",
        "text",
    )


@pytest.mark.parametrize(
    "seed, window, first_length", [(1, 13, 4), (2, 5, 1), (3, 2, 4)]
)
def test_word_dedup_matches_brute_force(spark, seed, window, first_length):
    texts = generate_texts_with_duplicates(seed)
    assert run_word_dedup(
        spark, texts, window, first_length
    ) == brute_force.remove_duplicate_windows(texts, window)


def test_keeps_repeats_within_first_document(spark):
    texts = {5: "a b c x a b c", 9: "a b c y a\tb  c z", 2: "b c"}
    assert run_word_dedup(spark, texts, 3) == {
        2: (2, 0, "b c"),
        5: (7, 0, "a b c x a b c"),
        9: (8, 6, "y z"),
    }


def test_doubling_stops_when_no_candidates_remain(spark):
    texts = {1: "a b c d e f g h i j k l m n", 2: "a b c d o p q r s t u v w x"}
    assert run_word_dedup(spark, texts) == {
        doc_id: (14, 0, text) for doc_id, text in texts.items()
    }


def test_unbounded_doubling_finds_longest_repeats(spark):
    words = [f"w{number}" for number in range(40)]
    texts = {
        1: words,
        2: words[:33],
        3: words[25:],
        4: ["x", *words[:3]],
        5: ["y"] * 5,
        6: [],
    }
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    assert collect_by_doc_id(find_longest_repeats(docs_df), "words") == {
        1: 32,
        2: 32,
        3: 8,
        4: 0,
        5: 4,
        6: 0,
    }


@pytest.mark.parametrize(
    "seed, length, sites_per_task",
    [(1, 200, 4096), (2, 23, 4096), (3, 200, 3), (4, 10, 40)],
)
def test_byte_dedup_matches_brute_force(spark, seed, length, sites_per_task):
    texts = generate_texts_with_duplicates(seed)
    assert run_byte_dedup(
        spark, texts, length, sites_per_task
    ) == brute_force.remove_duplicate_byte_spans(texts, length)


def test_repeats_must_reach_min_length_within_one_document(spark):
    rng = random.Random(0)
    full_span, short_span, split_span = (
        generate_text(rng, 60)[:length] for length in (200, 199, 200)
    )
    texts = {
        1: f"A{full_span}B{short_span}C",
        2: f"D{short_span}E{full_span}",
        3: split_span,
        4: split_span[:100],
        5: split_span[100:],
    }
    actual = {
        doc_id: result[2].decode()
        for doc_id, result in run_byte_dedup(spark, texts).items()
    }
    assert actual == {**texts, 1: f"AB{short_span}C", 2: f"D{short_span}E"}


def test_handles_texts_longer_than_chunk_size(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 200_000)
    texts = {
        1: long_text,
        2: f"{generate_text(rng, 30)} {long_text[-400:]}",
        3: generate_text(rng, 10),
    }
    assert len(long_text) > arrays.CHUNK_BYTES
    assert run_word_dedup(spark, texts) == brute_force.remove_duplicate_windows(
        texts, 13
    )
    assert run_byte_dedup(spark, texts) == brute_force.remove_duplicate_byte_spans(
        texts, 200
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    pieces=st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"\0", b"abba" * 3]), max_size=40),
        min_size=1,
    ),
    depth=st.integers(10, 40),
)
def test_prefix_free_parse_covers_and_sorts_all_suffixes(pieces, depth):
    texts = arrays.bytes_of(pa.array([b"".join(text) for text in pieces], pa.binary()))
    sites = prefix_free.parse(texts, depth)
    counts = sites.stop - sites.start
    assert np.array_equal(
        arrays.expand_ranges(sites.start, counts), arrays.window_starts(texts, depth)
    )
    if len(counts):
        lengths = counts + depth - 1
        contexts = arrays.RaggedArray(
            texts.values[arrays.expand_ranges(sites.start, lengths)],
            arrays.lengths_to_offsets(lengths),
        )
        suffix_array, ties = prefix_free.build_suffix_array(
            contexts, sites.cut - sites.start, depth
        )
        prefixes = [
            contexts.values[start : start + depth].tobytes() for start in suffix_array
        ]
        assert prefixes == sorted(prefixes)
        assert ties.tolist() == [a == b for a, b in zip(prefixes, prefixes[1:])]
