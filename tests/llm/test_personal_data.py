"""Tests for regex-based PII seed detection and context pattern bootstrapping. All identifiers are synthetic."""

import random

from forgelens.llm.personal_data import BootstrapSettings, find_personal_data
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, documents


def spans(spark, texts, is_seed, *settings):
    spans_by_id = collect_by_doc_id(
        find_personal_data(documents(spark, enumerate(texts)), *settings), "spans"
    )
    return [
        [(s.kind, s.start, s.end) for s in spans_by_id[i] if s.seed == is_seed]
        for i in range(len(texts))
    ]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        *"a@.._ -+()1\n😀é",
        "x@y.z",
        "1.2.3.4",
        "255.",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "1.2.3.99999999999999999999",
        "1.2.3.4@a.b",
        "+30569309025904",
    ]
    assert spans(spark, texts, True) == [brute_force.seed_spans(text) for text in texts]


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    texts = [
        "a" * 300_000 + " x@y.z",
        "1" * 300_000,
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
        "x@y.z " * 20_000,
    ]
    actual = spans(spark, texts, True)
    assert actual[:4] == [
        [("email", 300_001, 300_006)],
        [],
        [],
        [("email", 0, 200_003)],
    ]
    assert actual[4] == [("email", start, start + 5) for start in range(0, 120_000, 6)]


def test_bootstrapping_learns_new_patterns_from_discovered_values(spark):
    seeds = [f"Please ring +1 555 010 {number:04} today" for number in range(60)]
    unseen = [f"555-01{number:02}" for number in range(8)]
    first_round_texts = [f"Please ring {value} today" for value in unseen] + [
        f"my pager: {value}" for value in unseen
    ]
    later_round_text = "my pager: 777-0142"
    clean_texts = ["Order 555-9999 has shipped", "Please ring twice", "version 2.0"]
    texts = [*seeds, *first_round_texts, later_round_text, *clean_texts]

    def discover_values(num_rounds):
        all_spans = spans(spark, texts, False, BootstrapSettings(turns=num_rounds))
        return [
            (kind, text[start:end])
            for text, doc_spans in zip(texts, all_spans)
            for kind, start, end in doc_spans
        ]

    assert discover_values(1) == [("phone", value) for value in unseen * 2]
    assert discover_values(3) == [
        ("phone", value) for value in [*unseen, *unseen, "777-0142"]
    ]


def test_ignores_patterns_from_duplicate_seeds_or_mixed_pii_types(spark):
    duplicate_seed_texts = ["write to a@b.example now"] * 50 + [
        "write to box 4711-0815",
        "write to 4711-0815 now",
    ]
    mixed_type_texts = [
        f"see {value}"
        for n in range(20)
        for value in (f"u{n}@b.example", f"10.0.0.{n}")
    ] + ["see 12345678"]
    assert not any(spans(spark, duplicate_seed_texts + mixed_type_texts, False))


def test_long_near_matches_avoid_excessive_backtracking(spark):
    prefixes = [
        "12 " * 300_000 + "5kg",
        "(1) " * 200_000 + "5kg",
        "+1" + " ." * 300_000,
        "1" + ":/" * 300_000,
    ]
    rows = [
        (doc_id, f"{prefix} or me@mail.example")
        for doc_id, prefix in enumerate(prefixes)
    ]
    actual = (
        find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
        .orderBy("doc_id")
        .collect()
    )
    assert [[(s.kind, s.start) for s in row.spans] for row in actual] == [
        [("email", len(prefix) + 4)] for prefix in prefixes
    ]
