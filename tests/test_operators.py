"""Compare relational operators with Python reference implementations on synthetic data with one hot key."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, when
from pyspark.sql.types import StructType

from forgelens.operators.frames import flatten, prune_schema, create_small_df
from forgelens.operators.keys import first_per_key, skew_join
from forgelens.operators.ordered import ChunkedWindow, exact_percentile, rank_values
from forgelens.operators.sampling import exact_sample
from forgelens.session import sql_settings
from tests.support import collect_records, tuples


@pytest.fixture(scope="module")
def groups():
    """Map each key to its (position, value) pairs, sorted by position."""
    rng = Random(5)
    sizes = {"hot": 300, "two": 2, "one": 1, None: 9}
    return {
        key: [
            (position, rng.randint(-20, 20))
            for position in sorted(rng.sample(range(1000), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    return create_small_df(
        spark, records, "key string, position int, value int"
    ).repartition(3)


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    records = [(1, 2, "a", "b"), (1, 1, None, "z"), (None, 5, "c", None)]
    df = create_small_df(spark, records, "k int, o int, x string, y string")
    assert tuples(first_per_key(df, ["k"], ["o"])) == [
        (None, 5, "c", None),
        (1, 1, None, "z"),
    ]


@pytest.mark.parametrize("chunk_length", [1, 16, 5000, None])
def test_chunked_window_matches_python_reference(rows, groups, chunk_length):
    window = ChunkedWindow(
        ["key"], ["position"], chunk_length and floor(col("position") / chunk_length)
    )
    result_df = window.with_neighbours(rows, "value")
    result_df = window.with_running_min(
        window.with_running_sum(result_df, total=col("value")), low=col("value")
    )
    actual = sorted(collect_records(result_df), key=lambda row: row["position"])
    for key, pairs in groups.items():
        values, group_rows = [value for _, value in pairs], [
            row for row in actual if row["key"] == key
        ]
        value_structs = [{"value": value} for value in values]
        assert [row["previous"] for row in group_rows] == [None, *value_structs[:-1]]
        assert [row["following"] for row in group_rows] == [*value_structs[1:], None]
        assert [row["total"] for row in group_rows] == list(accumulate(values))
        assert [row["low"] for row in group_rows] == list(accumulate(values, min))
        assert {(row["total_overall"], row["low_overall"]) for row in group_rows} == {
            (sum(values), min(values))
        }


def test_exact_percentiles_interpolate_and_skip_nulls(spark, rows, groups):
    nulls_df = create_small_df(
        spark, [("hot", 0, None), ("none", 0, None)], rows.schema
    )
    quantiles = [0, 0.1, 0.5, 0.9, 1]
    ranked_df = rank_values(rows.union(nulls_df), ["key"], "value", chunk_width=7)
    actual = dict(
        tuples(
            ranked_df.groupBy("key").agg(
                array(*(exact_percentile("value", q) for q in quantiles))
            )
        )
    )
    assert actual.pop("none") == [None] * 5
    for key, pairs in groups.items():
        assert actual[key] == pytest.approx(
            np.quantile([value for _, value in pairs], quantiles)
        )


@pytest.mark.parametrize(
    ("size", "digit_bits"), [(0, 12), (1, 12), (1600, 12), (777, 2), (2000, 12)]
)
def test_exact_sample_selects_requested_row_count(spark, size, digit_bits):
    df = spark.range(2000)
    assert df.filter(exact_sample(df, ["id"], size, 3, digit_bits)).count() == size


def test_exact_sample_is_uniform_seeded_and_independent_of_partitioning(spark):
    def sample_ids(df, seed):
        return {
            row_id
            for (row_id,) in tuples(df.filter(exact_sample(df, ["id"], 2000, seed)))
        }

    selected_ids = sample_ids(spark.range(4000), 1)
    assert (
        selected_ids
        == sample_ids(spark.range(4000).repartition(7), 1)
        != sample_ids(spark.range(4000), 2)
    )
    assert all(
        430 < sum(row_id // 1000 == bucket for row_id in selected_ids) < 570
        for bucket in range(4)
    )


def test_skew_join_lets_aqe_split_skewed_partition(spark):
    facts_df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id"))
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with sql_settings(spark, skew_conf):
        joined_df = skew_join(facts_df, facts_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_flatten_handles_nested_structs_and_special_characters(spark):
    nested_df = spark.sql(
        "SELECT named_struct('x.y', named_struct('z`', 1), 'list', array(struct(2 AS n))) AS a"
    )
    assert collect_records(flatten(nested_df)) == [
        {"a.x.y.z`": 1, "a.list": [{"n": 2}]}
    ]


def test_prune_schema_keeps_only_selected_fields(spark):
    schema = StructType.fromDDL(
        "a int, b struct<c: int, d: struct<e: int, f: int>>, g struct<h: int>"
    )
    assert (
        prune_schema(schema, ["b.d.f", "g"]).simpleString()
        == "struct<b:struct<d:struct<f:int>>,g:struct<h:int>>"
    )
