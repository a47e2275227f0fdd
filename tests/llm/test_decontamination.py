"""Tests that the q-gram filter finds every full-alignment match and that clean documents are retained."""

import random
from itertools import product

import pyarrow as pa
import pytest

from forgelens.llm import qgrams
from forgelens.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_benchmark_matches,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text


def add_typos(rng, text, num_edits):
    """Corrupt a synthetic text with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("seed, hits_at_once", [(0, 2**19), (1, 2**19), (2, 7)])
def test_search_matches_full_alignment(monkeypatch, seed, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(seed)

    def generate_letters(length):
        return generate_text(rng, length).replace(" ", "")[:length]

    passages = [generate_letters(length) for length in (8, 32, 40, 50, 64, 64)] + [
        "ab" * 32
    ]
    texts = ["", "x", "ab" * 200, passages[4][:32], passages[4][32:]]
    for _ in range(120):
        prefix = generate_letters(rng.choice([0, 25]))
        leak = add_typos(rng, rng.choice(passages[1:]), rng.randint(0, 9))
        texts.append(prefix + leak + generate_letters(rng.choice([0, 9])))
    index = qgrams.PassageIndex(qgrams.letters(pa.array(passages)), 0.1)
    matches = index.search(qgrams.letters(pa.array(texts))).tolist()
    actual = {
        (text_id, passage_id): edits for text_id, passage_id, edits in reversed(matches)
    }
    pairs = product(enumerate(texts), enumerate(passages))
    distances = {
        (t, p): brute_force.min_substring_edit_distance(passage, text)
        for (t, text), (p, passage) in pairs
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(passages[pair[1]]) // 10
    }
    assert 40 < len(actual) < 120


@pytest.mark.parametrize("passages_per_block", [2**14, 8])
def test_detects_reformatted_edited_and_partial_leaks(spark, passages_per_block):
    rng = random.Random(4)
    first_item = generate_text(rng, 40)
    second_item = generate_text(rng, 40, "dd")
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "ka lo"),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    leaks = [
        first_item,
        first_item.upper().replace(" ", "!!\n"),
        add_typos(rng, first_item, 12),
        first_item[40:170],
        second_item,
    ]
    texts = [
        f"{generate_text(rng, 200_000 if i == 0 else 50)} {leak} {generate_text(rng, 5)}"
        for i, leak in enumerate(leaks)
    ]
    docs_df = documents(
        spark, enumerate([*texts, generate_text(rng, 3000), first_item[:50], None, ""])
    )
    matches = find_benchmark_matches(
        docs_df, benchmark_df, MatchSettings(passages_per_block=passages_per_block)
    ).collect()
    assert {(row.doc_id, row.item_id) for row in matches} == {
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (4, None),
    }
    assert all(row.edits == 0 for row in matches if row.doc_id != 2)


@pytest.mark.parametrize("passages_per_block", [2**14, 64])
def test_detects_excerpt_at_every_offset(spark, passages_per_block):
    item = generate_text(random.Random(6), 1200).replace(" ", "")[:1200]
    benchmark_df = spark.createDataFrame(
        [(1, item), (2, item[5:70])], "item_id long, text string"
    )
    excerpts = [
        f"000 {excerpt} 000" for excerpt in brute_force.sliding_windows(item, 64)
    ]
    docs_df = documents(spark, [*enumerate(excerpts), (-1, item[100:157])])
    settings = MatchSettings(passages_per_block=passages_per_block)
    exact_matches = {
        (row.doc_id, row.item_id)
        for row in find_benchmark_matches(docs_df, benchmark_df, settings).collect()
        if row.edits == 0
    }
    assert exact_matches == {(doc_id, 1) for doc_id in range(len(excerpts))} | {
        (5, 2),
        (6, 2),
    }
    assert [
        row.doc_id
        for row in drop_contaminated(docs_df, benchmark_df, settings).collect()
    ] == [-1]


@pytest.mark.parametrize("seed, hits_at_once", [(0, 2**19), (1, 7)])
def test_overlapping_passages_match_full_alignment(monkeypatch, seed, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(seed)
    item = generate_text(rng, 120).replace(" ", "")[:120]
    segments = [item[:100], item[30:], item[:40], "ab" * 40]
    texts = [
        "",
        "ab" * 50,
        *(
            add_typos(rng, item[start : start + 70], rng.randint(0, 9))
            for start in range(0, 60, 3)
        ),
    ]
    index = qgrams.PassageIndex(qgrams.letters(pa.array(segments)), 0.1, 64)
    matches = index.search(qgrams.letters(pa.array(texts))).tolist()
    actual = {
        (text_id, passage_id): edits for text_id, passage_id, edits in reversed(matches)
    }
    passages = list(
        dict.fromkeys(
            window
            for segment in segments
            for window in brute_force.sliding_windows(segment, 64) or [segment]
        )
    )
    pairs = product(enumerate(texts), enumerate(passages))
    distances = {
        (t, p): brute_force.min_substring_edit_distance(passage, text)
        for (t, text), (p, passage) in pairs
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(passages[pair[1]]) // 10
    }
    assert len(actual) > 50


def test_short_items_require_full_exact_match(spark, caplog):
    # Synthetic questions; the typo in the second document is intentional.
    items = [
        (1, "Who rules the isle of Varn?"),
        (2, "Name Varn"),
        (3, "2 + 2?"),
        (4, generate_text(random.Random(7), 30)),
    ]
    benchmark_df = spark.createDataFrame(
        [*items, (5, "?")], "item_id long, text string"
    )
    texts = [
        "Quiz: WHO rules the isle of Varn",
        "Who rules the isle of Vern?",
        "so name Varn!",
        "2+2",
        "in 1922",
        "",
    ]
    matches = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark_df
    ).collect()
    assert sorted(map(tuple, matches)) == [(0, 1, 1, 0), (2, 2, 1, 0), (3, 3, 1, 0)]
    assert "1 distinct items under 8 letters" in caplog.text


@pytest.mark.parametrize(
    "texts, expected",
    [(["", "no", "yes and no", "No!"], [[1, 1, 0], [3, 1, 0]]), ([""], [])],
)
def test_index_without_qgrams_matches_whole_texts(texts, expected):
    index = qgrams.PassageIndex(qgrams.letters(pa.array(["yes", "no"])), 0.1)
    assert index.search(qgrams.letters(pa.array(texts))).tolist() == expected


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    item = generate_text(random.Random(5), 30)
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs_df = documents(
        spark,
        [(1, item), (1, "clean"), (None, item), (None, None), (2, "same"), (2, "same")],
    )
    clean_rows = (
        drop_contaminated(docs_df, benchmark_df).select("doc_id", "text").collect()
    )
    assert sorted(map(tuple, clean_rows), key=str) == [
        (1, "clean"),
        (2, "same"),
        (2, "same"),
        (None, None),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 6
