"""PII detection using regular expressions and bootstrapped context patterns.

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. Any other identifier-like string is
a candidate. The words around both form context patterns, such as ``call me _``. Patterns and distinct values form a
bipartite graph that is scored iteratively: a pattern is trusted for a PII kind if its values are of that kind, and a
candidate matching a trusted pattern is labelled with that kind at a lower confidence, which may make more patterns
trusted in the next iteration. Each value counts once regardless of duplicates, and only its hash is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    lead,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forgelens.llm.documents import select_document_texts
from forgelens.operators.keys import skew_join
from forgelens.session import materialize, materialize_with_metrics

# Seed regexes, in tie-break order for spans with the same start. The possessive quantifiers and lookbehinds do not
# change what matches; they prevent quadratic backtracking and stack overflows on long runs.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_KINDS = list(SEED_REGEXES)

_CANDIDATE = "candidate"
# Matches digit groups, or a single token containing a digit or an at sign. If a group is followed by a letter, the
# match ends at the previous group; failing the whole match would rescan a long numeric table from every cell.
_CANDIDATE_REGEX = (
    r"(?<![A-Za-z0-9._%+@-])(?:\+?\(?[0-9]++(?:[\x20().-]{1,2}+[0-9]++(?![A-Za-z@]))++"
    r"|[A-Za-z._%+-]*+[0-9@](?:[._%+@:/-]*+[A-Za-z0-9]++)*+)"
)
_CONTEXT_CHARS = 48
_WORDS_BEFORE = r"(?<!\p{L})(?:(\p{L}++)[^\p{L}\p{N}]++)?(\p{L}++)[^\p{L}\p{N}]*+\z"
_WORD_AFTER = r"\A[^\p{L}\p{N}]*+(\p{L}++)"


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that control when a context pattern is trusted.

    A pattern's confidence for a kind is the total confidence of its values of that kind, divided by the sum of the
    total for all kinds, ``unknown_weight`` per unlabelled candidate, and one. The added one is a smoothing term that
    discounts patterns with only a few chance matches.
    """

    turns: int = 3
    min_confidence: float = 0.8
    unknown_weight: float = 0.25


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each document's ``spans``, an array of ``(start, end, kind, seed, confidence)`` sorted by start and kind.

    Offsets are zero-based code point positions with an exclusive end. Seeds are the leftmost non-overlapping matches
    of each regex that pass validation, so seeds of different kinds may overlap. Discovered spans never overlap
    another span. Documents without PII get an empty array.
    """
    texts = select_document_texts(docs)
    mentions = materialize(_extract_mentions(texts))
    seeds = mentions.filter(col("kind") != _CANDIDATE).withColumns(
        {"seed": lit(True), "confidence": lit(1.0)}
    )
    candidates = (
        mentions.filter(col("kind") == _CANDIDATE)
        .drop("kind")
        .withColumn("seed", lit(False))
    )
    detections = seeds.unionByName(
        candidates.join(_discover_candidates(mentions, bootstrap), "value")
    )

    span = struct("start", "end", "kind", "seed", "confidence").alias("span")
    sorted_spans = sort_array(
        collect_list(struct("start", array_position(lit(PII_KINDS), col("kind")), span))
    )
    spans = detections.groupBy("doc_id").agg(sorted_spans["span"].alias("spans"))
    return texts.join(spans, "doc_id", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds, and candidates that overlap no seed, as ``doc_id, kind, start, end, value, patterns``."""
    regexes = {**SEED_REGEXES, _CANDIDATE: _CANDIDATE_REGEX}
    segments = concat(
        *(_split_at_matches(kind, regex) for kind, regex in regexes.items())
    )
    exploded = (
        texts.filter(col("text").rlike("[0-9@]"))
        .select("doc_id", inline(segments))
        .repartition("doc_id")
    )

    segment_window = Window.partitionBy("doc_id", "kind").orderBy("index")
    end = F.sum(col("gap") + length("match")).over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = exploded.withColumns(
        {
            "end": end,
            "start": end - length("match"),
            "after": lead("head").over(segment_window),
        }
    )
    valid_matches = with_offsets.filter(
        isnotnull("match") & _passes_validation(col("kind"), col("match"))
    )

    is_seed = col("kind") != _CANDIDATE
    doc_window = Window.partitionBy("doc_id")
    overlaps_previous = F.max(when(is_seed, col("end"))).over(
        doc_window.orderBy("start")
    ) > col("start")
    overlaps_next = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    ) < col("end")
    flagged = valid_matches.withColumn(
        "overlaps", coalesce(overlaps_previous | overlaps_next, lit(False))
    )
    return flagged.filter(is_seed | ~col("overlaps")).select(
        "doc_id",
        "kind",
        "start",
        "end",
        xxhash64("kind", lower("match")).alias("value"),
        _context_patterns(lower("tail"), lower("after")).alias("patterns"),
    )


def _split_at_matches(kind: str, regex: str) -> Column:
    """Split the text into segments of a gap and its following match. Their cumulative lengths give the offsets."""
    pairs = arrays_zip(
        split("text", regex).alias("gap"),
        regexp_extract_all("text", lit(regex), 0).alias("match"),
    )
    return transform(
        pairs,
        lambda pair, index: struct(
            lit(kind).alias("kind"),
            index.alias("index"),
            length(pair["gap"]).alias("gap"),
            left(pair["gap"], lit(_CONTEXT_CHARS)).alias("head"),
            right(pair["gap"], lit(_CONTEXT_CHARS)).alias("tail"),
            pair["match"].alias("match"),
        ),
    )


def _passes_validation(kind: Column, match: Column) -> Column:
    digits = regexp_replace(match, "[^0-9]", "")
    has_valid_octets = forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .when(
            kind == _CANDIDATE,
            (length(match) >= 6) & ((length(digits) >= 4) | match.contains("@")),
        )
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    weighted = transform(
        reversed_digits, lambda digit, index: digit.cast("int") * (index % 2 + 1)
    )
    return (
        aggregate(
            weighted, lit(0), lambda total, n: total + when(n > 9, n - 9).otherwise(n)
        )
        % 10
        == 0
    )


def _context_patterns(left_context: Column, right_context: Column) -> Column:
    """Build a mention's context patterns: the previous word, the previous two words, and the words on either side."""
    second_prev_word, prev_word, next_word = (
        nullif(regexp_extract(text, regex, group), lit(""))
        for text, regex, group in (
            (left_context, _WORDS_BEFORE, 1),
            (left_context, _WORDS_BEFORE, 2),
            (right_context, _WORD_AFTER, 1),
        )
    )
    base_pattern = concat(prev_word, lit(" _"))
    space = lit(" ")
    return array_compact(
        array(
            base_pattern,
            concat(second_prev_word, space, base_pattern),
            concat(base_pattern, space, next_word),
        )
    )


def _discover_candidates(
    mentions: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Return ``value, kind, confidence`` for candidates matching trusted patterns. Assigned labels are not revised."""
    edges = materialize(
        mentions.select(
            "value", "kind", explode("patterns").alias("pattern")
        ).distinct()
    )
    candidate_edges = edges.filter(col("kind") == _CANDIDATE).drop("kind")
    seed_votes = edges.filter(col("kind") != _CANDIDATE).withColumn(
        "confidence", lit(1.0)
    )

    labelled = seed_votes.select("value", "kind", "confidence").limit(0)
    previous_count = 0
    for _ in range(bootstrap.turns):
        votes = seed_votes.unionByName(candidate_edges.join(labelled, "value", "left"))
        predictions = skew_join(
            candidate_edges.join(labelled, "value", "left_anti"),
            _score_patterns(votes, bootstrap),
            "pattern",
        )
        best_labels = predictions.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        labelled, metrics = materialize_with_metrics(
            labelled.unionByName(best_labels.select("value", "best.*")),
            values=count("*"),
        )
        if metrics["values"] == previous_count:
            break
        previous_count = metrics["values"]
    return labelled


def _score_patterns(votes: DataFrame, bootstrap: BootstrapSettings) -> DataFrame:
    """Score patterns and return the trusted ones. Unlabelled values have a null ``kind`` and ``confidence``."""
    total_weight = F.sum(coalesce("confidence", lit(bootstrap.unknown_weight))) + 1
    kind_scores = (
        struct(
            (
                F.sum(when(col("kind") == kind, col("confidence")).otherwise(0.0))
                / total_weight
            ).alias("confidence"),
            lit(kind).alias("kind"),
        )
        for kind in PII_KINDS
    )
    scored = votes.groupBy("pattern").agg(greatest(*kind_scores).alias("best"))
    rounded = scored.select(
        "pattern", "best.kind", F.round("best.confidence", 9).alias("confidence")
    )
    return rounded.filter(col("confidence") >= bootstrap.min_confidence)
