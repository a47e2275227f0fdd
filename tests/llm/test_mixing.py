"""Tests that source mixing meets its targets, respects the epoch limit and is deterministic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, spark_partition_id

from forgelens.llm.mixing import (
    MixtureSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mixture,
)
from forgelens.session import sql_settings
from tests.llm.corpora import collect_by_doc_id, documents

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["b", None, "é", "B", "a10", "a2", "b"]
    docs_df = documents(
        spark, [(i, "w", None, source) for i, source in enumerate(sources)]
    )
    with sql_settings(spark, MULTI_PARTITION_CONF):
        weights = dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a10": 2, "a2": 1, "b": 5, "é": 2, None: 1}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 150 words, a and d would each get 57.7. Once both are capped, b would get 86.7, so it is capped too.
    sizes = {"a": 10, "b": 30, "c": 60, "d": 0}
    docs_df = documents(
        spark,
        [
            (i, "w " * size or None, None, source)
            for i, (source, size) in enumerate(sizes.items())
        ],
    )
    plan = collect_by_doc_id(
        plan_mixture(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))),
        "size",
        "source_size",
        "target",
    )
    assert plan == {
        0: (10, 10, 20.0),
        1: (30, 30, 60.0),
        2: (60, 60, 70.0),
        3: (0, 0, 0.0),
    }


def test_copy_counts_match_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            "w " * int(rng.paretovariate(1.2) * 5),
            None,
            rng.choice([*"aaaabcd", None]),
        )
        for i in range(900)
    ]
    weight_rows = [("a", 1.0), ("b", 9.0), ("c", 0.5), ("c", 0.5), (None, 0.2)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    plan = plan_mixture(
        documents(spark, rows), weights_df, MixtureSettings(volume=0.7)
    ).collect()
    for source in [*"abcd", None]:
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert all(abs(row.copies - rate) < 1 for row in source_rows) and (
            rate == 0
        ) == (source == "d")
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=1
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)

    with sql_settings(spark, MULTI_PARTITION_CONF):
        reordered_df = documents(spark, rows[::-1], 5)
        mixed_rows = (
            mix_sources(reordered_df, weights_df, MixtureSettings(volume=0.7))
            .select("doc_id", "copy")
            .collect()
        )
    assert Counter(map(tuple, mixed_rows)) == Counter(
        (row.doc_id, n + 1) for row in plan for n in range(row.copies)
    )


def test_every_output_partition_contains_all_sources(spark):
    docs_df = spark.range(0, 2000, 1, 2).selectExpr(
        "id AS doc_id", "'w' AS text", "string(id < 1000) AS source"
    )
    with sql_settings(spark, MULTI_PARTITION_CONF):
        mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]))
        shares = (
            mixed_df.groupBy(spark_partition_id())
            .agg(avg((col("source") == "true").cast("int")))
            .collect()
        )
    assert [share for _, share in shares] == [pytest.approx(0.5, abs=0.12)] * 7
