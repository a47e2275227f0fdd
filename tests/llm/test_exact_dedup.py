"""Tests that exact deduplication separates distinct texts at each refinement step."""

from forgelens.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tests.llm.corpora import collect_by_doc_id, documents


def test_duplicates_may_differ_only_in_whitespace(spark):
    prefix = "same beginning " * 10
    texts = {
        7: "a b",
        3: "a \t\n b",
        9: "a\x0bb",
        1: " a b",
        2: "a\u00a0b",
        4: "A b",
        5: None,
        6: "",
        8: "\n",
    }
    texts |= {
        10: prefix + "x",
        11: prefix + "y",
        12: prefix + "x",
        13: "z" * 3_000_000,
        14: "z" * 3_000_000,
    }
    actual = collect_by_doc_id(
        duplicate_groups(documents(spark, texts.items())),
        "keep_id",
        "group_size",
        "kept",
    )
    groups = [[3, 7, 9], [1], [2], [4], [5, 6], [8], [10, 12], [11], [13, 14]]
    assert actual == {
        doc_id: (ids[0], len(ids), doc_id == ids[0]) for ids in groups for doc_id in ids
    }


def test_keeps_one_row_per_id_and_all_null_id_rows(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, "a"), (3, "b"), (None, "a"), (None, "a")]
    actual = (
        drop_exact_duplicates(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (1, "a"),
        (3, "b"),
        (None, "a"),
        (None, "a"),
    ]
