"""Test sketch error bounds, including on synthetic input too large for a sketch to represent exactly."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, struct, when

from forgelens.analytics import queries, sketches
from forgelens.analytics.sql import CLOSED_ISSUES
from tests.support import read_archive, run_sql, tuples


def test_approx_active_authors_at_every_aggregation_level(spark, archive):
    authors = defaultdict(set)
    for row in read_archive(archive, "commit_docs"):
        author = (row["author"] or {}).get("id")
        committed_at = ((row["commit"] or {}).get("committer") or {}).get("date")
        if author is not None and committed_at:
            repo = row["repo"]
            month = committed_at.date().replace(day=1)
            for key in [
                ("repo_month", repo, month),
                ("repo", repo, None),
                ("month", None, month),
                ("all", None, None),
            ]:
                authors[key].add(author)
    estimates = {
        row[:3]: row[3] for row in tuples(queries.approx_active_authors(spark, archive))
    }
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in authors.items()}, rel=0.05, abs=1
    )


def test_sketches_merge_overlapping_batches_with_bounded_size(spark, store):
    commit_expr = (
        "struct(struct(TIMESTAMP_NTZ '2024-03-01' AS date) AS committer) AS commit"
    )
    for start, end in [(0, 150_000), (100_000, 200_000)]:
        commits_df = spark.range(start, end).selectExpr(
            "'acme/api' AS repo", "struct(id) AS author", commit_expr
        )
        sketches.upsert_author_sketches(store, commits_df)
    assert [
        n for (n,) in tuples(sketches.estimate_distinct_authors(store), "authors")
    ] == [pytest.approx(200_000, rel=0.03)] * 4
    ((sketch,),) = tuples(store.read(sketches.AUTHOR_SKETCHES), "sketch")
    assert len(sketch) < 17_000


def test_close_time_percentiles_are_within_rank_error_bounds(spark, archive):
    hours_by_label = defaultdict(list)
    for duration, labels in tuples(
        run_sql(archive, f"WITH {CLOSED_ISSUES} SELECT hours, names FROM closed")
    ):
        for label in set(labels or []) - {None} or [None]:
            hours_by_label[label].append(duration)
    rows = tuples(queries.approx_close_time_percentiles(spark, archive))
    assert {label: n for label, n, *_ in rows} == {
        label: len(values) for label, values in hours_by_label.items()
    }
    for label, n, *estimates in rows:
        for q, estimate in zip([0.1, 0.5, 0.9], estimates, strict=True):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n) + 1, n)
            assert (
                hours_by_label[label][min_rank - 1]
                <= estimate
                <= hours_by_label[label][max_rank - 1]
            )


def test_heavy_committers(spark, archive):
    counts = Counter(
        (row["committer"] or {}).get("id")
        for row in read_archive(archive, "commit_docs")
    )
    del counts[None]
    heavy_hitters = [
        (account, n, counts.total())
        for account, n in counts.items()
        if n >= 0.004 * counts.total()
    ]
    assert tuples(queries.approx_heavy_committers(spark, archive)) == sorted(
        heavy_hitters
    )


def test_finds_heavy_hitters_in_long_tail_data_regardless_of_row_order(spark):
    row_id = col("id")
    committer = (
        when(row_id < 500, -1)
        .when(row_id >= 99_500, -2)
        .when(row_id % 198 == 0, -3)
        .otherwise(row_id)
    )
    commits_df = spark.range(0, 100_000, 1, 5).select(
        struct(committer.alias("id")).alias("committer")
    )
    assert tuples(sketches.find_frequent_committers(commits_df)) == [
        (account, 500, 100_000) for account in (-3, -2, -1)
    ]
