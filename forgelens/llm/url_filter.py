"""URL filtering with rules that are indexed by their rarest literal token.

A token is a case-insensitive run of ASCII letters and digits. Each rule consists of a regex and the tokens that any
matching URL must contain, and is indexed by the token found in the fewest URLs. URLs are joined to the index on their
tokens and only the candidate regexes are evaluated, so a long rule list costs little more than a short one.

Precedence is site rules over pattern rules, then the longest rule, then ``block``. Rules with a null field are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
)

from forgelens.llm.documents import lower_ascii
from forgelens.operators.keys import materialize_filter_keys, skew_join
from forgelens.session import materialize

SITE, PATTERN = "site", "pattern"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN = r"[a-z0-9]+"
# A rule token needs a non-wildcard delimiter on both sides, or it could match only part of a URL token.
_WHOLE_TOKEN = r"(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
# Rules without a whole token are indexed by the empty token, which is added to every URL.
_WILDCARD_TOKEN = ""


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``host``, ``path`` and ``verdict``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's. Only the path is case-sensitive.
    """
    host = lower_ascii(col("host"))
    path = col("path")
    regex = concat(
        lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    literal = concat(lit("."), host, lit("/"), path)
    return _compile_rules(sites, SITE, concat(host, path), regex, literal)


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile rows of ``pattern`` and ``verdict`` into rules that search host, path and query case-insensitively.

    ``*`` matches any text, and ``^`` matches the start, the end or one non-alphanumeric character. Segments between
    wildcards are atomic groups that commit to their earliest match, which misses nothing and runs in linear time.
    """
    segments = replace(_escape_regex(col("pattern")), lit(r"\*"), lit(")(?>.*?"))
    segments = replace(segments, lit(r"\^"), lit(r"(?:\A|[^a-z0-9]|\z)"))
    regex = concat(lit(r"(?is)\A(?>.*?"), segments, lit(")"))
    return _compile_rules(patterns, PATTERN, col("pattern"), regex, col("pattern"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify ``page_id, url`` rows, returning ``host``, ``path``, the best ``rule``, its ``kind`` and ``verdict``.

    A URL that is null or lacks ``://`` has an empty host and path. If no rule matches, the verdict is ``default``.
    Classification depends only on the URL, so duplicate rows and null ids are preserved.
    """
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    parsed_urls = pages.select(
        "page_id",
        lower_ascii(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    parsed_urls = parsed_urls.withColumn("address", concat("host", "path", "query"))
    addresses = materialize(parsed_urls.select("address").distinct())

    rule_index, _ = materialize_filter_keys(index_rules(rules, addresses))
    matches = (
        _tokenize_addresses(addresses)
        .join(rule_index, "token")
        .filter(regexp_like("address", "regex"))
    )
    precedence = struct(
        col("kind") == SITE, length("rule"), col("verdict") == "block", "rule"
    )
    best_matches = matches.groupBy("address").agg(
        max_by(struct("rule", "kind", "verdict"), precedence).alias("won")
    )
    return skew_join(parsed_urls, best_matches, "address", "left").select(
        "page_id",
        "host",
        "path",
        "won.rule",
        "won.kind",
        coalesce("won.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each compiled rule by its rarest ``token``, the one that occurs in the fewest addresses."""
    rule_tokens = rules.withColumn("token", explode_outer("tokens")).fillna(
        {"token": _WILDCARD_TOKEN}
    )
    distinct_tokens, _ = materialize_filter_keys(rule_tokens.select("token").distinct())
    token_counts = (
        _tokenize_addresses(addresses)
        .join(distinct_tokens, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rarity_order = struct(coalesce("count", lit(0)), -length("token"), "token")
    rule_token_counts = skew_join(rule_tokens, token_counts, "token", "left")
    return rule_token_counts.groupBy("rule", "kind", "verdict", "regex").agg(
        min_by("token", rarity_order).alias("token")
    )


def _tokenize_addresses(addresses: DataFrame) -> DataFrame:
    tokens = array_distinct(
        regexp_extract_all(lower_ascii(col("address")), lit(_TOKEN), 0)
    )
    return addresses.select(
        "address", explode(array_append(tokens, _WILDCARD_TOKEN)).alias("token")
    )


def _compile_rules(
    df: DataFrame, kind: str, rule_name: Column, regex: Column, literal: Column
) -> DataFrame:
    tokens = regexp_extract_all(lower_ascii(literal), lit(_WHOLE_TOKEN), 0)
    columns = (
        rule_name.alias("rule"),
        lit(kind).alias("kind"),
        "verdict",
        regex.alias("regex"),
        tokens.alias("tokens"),
    )
    return df.select(*columns).dropna()


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
