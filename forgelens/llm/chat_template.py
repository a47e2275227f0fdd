r"""Chat template for formatting conversation turns as training text with a loss mask, and parsing them back.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

Control strings in a turn's text are escaped by inserting a backslash after their first character, even if already
escaped: ``</s>`` becomes ``<\/s>``, which becomes ``<\\/s>``. This prevents the text from terminating its turn.
Escaping is reversible and leaves all other content unchanged. A null role or text is treated as an empty string.
"""

from __future__ import annotations

import codecs
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

BOS_TOKEN = "<s>"
# Opening and closing markers for the standard roles. Custom role names are written between ROLE and TEXT.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"
CONTROL_STRINGS = [
    BOS_TOKEN,
    *(marker for pair in MARKERS.values() for marker in pair),
    ROLE,
    TEXT,
    END_ROLE,
]

_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_OPENERS = "|".join(re.escape(opener) for opener, _ in MARKERS.values())
_CLOSERS = "|".join(
    re.escape(closer) for closer in [*(pair[1] for pair in MARKERS.values()), END_ROLE]
)
# Match everything up to the next control string. The lookahead only runs at opening brackets.
_ESCAPED = rf"(?:[^<\[]++|[<\[](?!{_CONTROL_SUFFIXES}))*+"
_TURN = rf"(?:({_OPENERS})|{re.escape(ROLE)}({_ESCAPED}){re.escape(TEXT)})({_ESCAPED})(?:{_CLOSERS})"
_UTF32_BYTES = 4


def escape(text: Column) -> Column:
    """Escape the control strings in a text column."""
    return regexp_replace(text, rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIXES}))", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIXES}))", "$1")


def format_turns(turns: DataFrame, key_cols: list[str]) -> DataFrame:
    """Concatenate each key's ``turn, role, text`` rows into ``formatted``, with the ``loss_spans`` to train on.

    The spans cover exactly the assistant's text, as zero-based code point offsets with exclusive ends.
    """
    role = coalesce("role", lit(""))
    body = escape(coalesce("text", lit("")))
    opener = _map_value(role, {name: pair[0] for name, pair in MARKERS.items()})
    closer = _map_value(role, {name: pair[1] for name, pair in MARKERS.items()})
    rendered_turns = turns.select(
        *key_cols,
        "turn",
        (role == "assistant").alias("learned"),
        coalesce(opener, concat(lit(ROLE), escape(role), lit(TEXT))).alias("opener"),
        body.alias("body"),
        coalesce(closer, lit(END_ROLE)).alias("closer"),
    ).withColumn("piece", concat("opener", "body", "closer"))

    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy("turn", "piece")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = (
        len(BOS_TOKEN) + F.sum(length("piece")).over(running_window) - length("closer")
    )
    span = when(
        col("learned"), struct((end - length("body")).alias("start"), end.alias("end"))
    )
    sorted_turns = sort_array(collect_list(struct("turn", "piece")))["piece"]
    return (
        rendered_turns.withColumn("span", span)
        .groupBy(*key_cols)
        .agg(
            concat(lit(BOS_TOKEN), array_join(sorted_turns, "")).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        opener, custom_role, text = (
            regexp_extract(turn, _TURN, group) for group in (1, 2, 3)
        )
        role = _map_value(opener, {pair[0]: name for name, pair in MARKERS.items()})
        return struct(
            coalesce(role, unescape(custom_role)).alias("role"),
            unescape(text).alias("text"),
        )

    return transform(regexp_extract_all(formatted, lit(_TURN), 0), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator.

    Indexing UTF-8 by code point requires a scan from the start, so spans are sliced from a fixed-width UTF-32 copy.
    """

    def decode_span(utf32: Column, span: Column) -> Column:
        # Decoding strips a leading byte order mark (BOM), so prepend one to preserve any BOM the text starts with.
        span_bytes = substr(
            utf32,
            _UTF32_BYTES * span["start"] + 1,
            _UTF32_BYTES * (span["end"] - span["start"]),
        )
        return unescape(decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32"))

    # Wrap the UTF-32 copy in an array so it is encoded once per row instead of once per span.
    texts = transform(
        array(encode(formatted, "UTF-32")),
        lambda b: transform(loss_spans, lambda s: decode_span(b, s)),
    )
    return array_join(texts[0], "")


def _map_value(key: Column, mapping: dict[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
