"""Tests for token index matching and rule precedence in the URL filter. All URLs are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from forgelens.llm import url_filter
from forgelens.llm.queries import SITES

PAGE_SCHEMA = "page_id long, url string"


def sites(spark, rows):
    return url_filter.compile_site_rules(
        spark.createDataFrame(rows, "host string, path string, verdict string")
    )


def patterns(spark, rows):
    return url_filter.compile_pattern_rules(
        spark.createDataFrame(rows, "pattern string, verdict string")
    )


def test_url_parsing_and_rule_precedence(spark):
    expected = {
        "http://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/\n": ("net", "/\n", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.internet/a.net/": ("É.internet", "/a.net/", None, "allow"),
        "x://casino.org/fr/a://b.net/": (
            "casino.org",
            "/fr/a://b.net/",
            "org/fr/",
            "allow",
        ),
        "https://a.org/en/?go=CASINO": ("a.org", "/en/", "^casino^", "block"),
        "https://casinos.org/": ("casinos.org", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{'a.' * 100_000}net/": ("a." * 100_000 + "net", "/", "net/", "block"),
    }
    rules_df = sites(spark, [*SITES, *SITES, (None, "/", "block")]).union(
        patterns(spark, [("^casino^", "block")])
    )
    pages_df = spark.createDataFrame(
        [*enumerate(expected), (None, None), (None, None)], PAGE_SCHEMA
    )
    rows = url_filter.classify_urls(
        pages_df.withColumns({"host": lit(1), "rule": lit(2)}), rules_df
    ).collect()
    assert len(rows) == len(expected) + 2
    by_page = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in rows}
    assert by_page == {**dict(enumerate(expected.values())), None: expected[None]}
    assert url_filter.classify_urls(pages_df.limit(0), rules_df).collect() == []
    assert {
        row.verdict
        for row in url_filter.classify_urls(
            pages_df, rules_df.limit(0), "block"
        ).collect()
    } == {"block"}


def test_token_index_matches_brute_force_search(spark):
    rng = random.Random(1)
    fragments = ["ad", "ads", "Shop", "x1", *"/.-=/"]
    random_patterns = (
        "".join(rng.choices([*fragments, *"*^^"], k=rng.randint(3, 6)))
        for _ in range(150)
    )
    rules = {pattern: rng.choice(["allow", "block"]) for pattern in random_patterns}
    addresses = [
        "host/" + "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        for _ in range(400)
    ]

    def find_best_rule(address):
        symbols = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)"}
        matches = [
            r
            for r in rules
            if re.search(
                "".join(symbols.get(c, re.escape(c)) for c in r), address, re.I
            )
        ]
        return max(
            matches,
            key=lambda rule: (len(rule), rules[rule] == "block", rule),
            default=None,
        )

    pages_df = spark.createDataFrame(
        [(i, f"http://{address}") for i, address in enumerate(addresses)], PAGE_SCHEMA
    )
    rows = (
        url_filter.classify_urls(pages_df, patterns(spark, list(rules.items())))
        .orderBy("page_id")
        .collect()
    )
    assert [row.rule for row in rows] == list(map(find_best_rule, addresses))
    assert len({row.rule for row in rows}) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark):
    addresses_df = spark.createDataFrame(
        [("a.com/shop/1",), ("b.com/shop/",), ("c.com/cart/",)], "address string"
    )
    rules_df = patterns(
        spark,
        [(".com/shop/", "block"), (".com/cart/pay*", "block"), ("*sho*", "block")],
    )
    index = dict(
        url_filter.index_rules(rules_df, addresses_df).select("rule", "token").collect()
    )
    assert index == {".com/shop/": "shop", ".com/cart/pay*": "cart", "*sho*": ""}


def test_wildcards_avoid_catastrophic_backtracking_on_long_urls(spark):
    near_miss = "http://a.com/end" + "/buy/now" * 50_000
    pages_df = spark.createDataFrame(
        [(1, near_miss), (2, f"{near_miss}/end")], PAGE_SCHEMA
    )
    classified_df = url_filter.classify_urls(
        pages_df, patterns(spark, [("^buy^*^now^*^end^", "block")])
    )
    assert dict(classified_df.select("page_id", "verdict").collect()) == {
        1: "allow",
        2: "block",
    }
