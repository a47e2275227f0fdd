"""Tests for reply tree path selection and chat template round trips. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, sha2

from forgelens.llm import chat_template
from forgelens.llm.queries import chat_round_trip
from forgelens.llm.reply_trees import select_best_paths, format_reply_trees
from tests.llm.brute_force import sha256

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_best_branch_with_loss_mask(spark):
    messages = [
        (1, 1, None, "system", "Be brief.", None),
        (1, 2, 1, "user", "Hello", 1.0),
        (1, 3, 2, "assistant", "Go away", 0.1),
        (1, 4, 2, "assistant", "Hi 😀</s>", 0.9),
        (1, 4, 2, "assistant", "an older draft", 0.2),
        (1, 5, 4, "tool", None, 0.9),
    ]
    (row,) = format_reply_trees(
        spark.createDataFrame(messages, MESSAGE_SCHEMA).withColumn("turn", lit("x"))
    ).collect()
    assert (
        row.formatted
        == r"<s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi 😀<\/s></s>[ROLE]tool[TEXT][/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"Hi 😀<\/s>"
    ]
    assert (row.branch, row.score) == (1, pytest.approx(0.7))


def test_best_paths_match_leaf_to_root_traversal(spark):
    rng, messages, expected = random.Random(1), [], {}
    for conv_id, size, max_parent_gap in [
        (1, 1, 1),
        (2, 150, 2),
        (3, 80, 80),
        (None, 33, 1),
        (5, 64, 1),
    ]:
        parents = {
            node: rng.randint(max(node - max_parent_gap, 0), node - 1) if node else None
            for node in range(size)
        }
        parents |= {900: 12345} if conv_id == 3 else {}
        scores = {node: float(rng.randint(0, 3)) for node in parents}
        messages += [
            (conv_id, node, parents[node], "user", str(node), scores[node])
            for node in parents
        ]
        paths = [[leaf] for leaf in parents if leaf not in parents.values()]
        for path in paths:
            while parents[path[0]] in parents:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank + 1): list(enumerate(map(str, path)))
            for rank, path in enumerate(paths[:3])
        }
    invalid_edges = [
        (500, 501),
        (501, 502),
        (502, 500),
        (503, 502),
        (504, 504),
        (None, 0),
    ]
    messages += [
        (2, node, parent, "user", "lost", 99.0) for node, parent in invalid_edges
    ]

    actual = {}
    for row in (
        select_best_paths(spark.createDataFrame(messages, MESSAGE_SCHEMA), branches=3)
        .orderBy("turn")
        .collect()
    ):
        actual.setdefault((row.conv_id, row.branch), []).append((row.turn, row.text))
    assert actual == expected


def test_round_trip_preserves_arbitrary_turns(spark):
    rng = random.Random(2)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *"\\\\<[]>/\n$😀 ﻿￾",
        "s>",
        "/s>",
        "INST]",
        r"<\/s>",
        r"[\\INST]",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]", "", None]

    def generate_message():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8))) or None

    conversations = {
        conv_id: [
            (rng.choice(roles), generate_message()) for _ in range(rng.randint(1, 6))
        ]
        for conv_id in [None, *range(200)]
    }
    conversations[-1] = [("assistant", "long [INST] " * 200_000)]
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rows += [
        (-2, None, "user", "last"),
        (-2, 1, "user", "b"),
        (-2, 1, "user", "a"),
        (-2, 1, "user", "a"),
    ]
    conversations[-2] = [("user", text) for text in ("a", "a", "b", "last")]
    rng.shuffle(rows)

    actual = {
        row[0]: tuple(row[1:5])
        for row in chat_round_trip(spark.createDataFrame(rows, TURN_SCHEMA)).collect()
    }
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        assert actual[conv_id] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_extracts_loss_text_from_many_spans(spark):
    texts = [f"réponse {turn} " * 5 for turn in range(100_000)]
    turns_df = spark.createDataFrame(
        [(1, turn, "assistant", text) for turn, text in enumerate(texts)], TURN_SCHEMA
    )
    loss_text = chat_template.extract_loss_text(col("formatted"), col("loss_spans"))
    ((digest,),) = (
        chat_template.format_turns(turns_df, ["conv_id"])
        .select(sha2(loss_text, 256))
        .collect()
    )
    assert digest == sha256("".join(texts))


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(spark.createDataFrame([], TURN_SCHEMA)).collect() == []
