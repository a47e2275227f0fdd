"""Tests that each stage processes the previous stage's output and that queries handle edge cases and empty tables."""

import random

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from forgelens.llm import queries
from forgelens.session import materialize
from tests.llm.corpora import documents, generate_text, replace_random_words

CONFLICTING_COLUMN_NAMES = "row key count size length digest label found copies copy kept weight twin found.lang".split()
PER_DOCUMENT_QUERIES = [
    queries.personal_data,
    queries.exact_dedup,
    queries.near_dedup,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.decontamination,
    queries.source_mixing,
]


def write_tables(spark, data_dir, rows, benchmark_text):
    docs_df = documents(spark, rows).withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus in which IDs below 300 are clean and each higher ID should be dropped by one specific stage."""
    rng = random.Random(1)
    languages = enumerate(["aa", "bb"] * 150)
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang, rng.choice(["a", "b", None]))
        for doc_id, lang in languages
    ]
    benchmark_text = generate_text(rng, 30)
    rows += [
        rows[0],
        (1000, generate_text(rng, 80, "dd"), None, "a"),
        (1001, None, None, None),
        (1002, "", "aa", "a"),
    ]
    rows += [
        (2000, rows[2][1].replace(" ", "\n"), "aa", "b"),
        (3000, replace_random_words(rng, rows[4][1], 1), "aa", "b"),
    ]
    rows += [
        (4000, f"{generate_text(rng, 99)} {benchmark_text}", None, "a"),
        (None, generate_text(rng, 50), "aa", "a"),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, benchmark_text)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("empty"),
        [],
        "an item that is long enough to be searched for",
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs_df = queries.read_table(spark, corpus, "documents")
    expected_drops = dict(
        language_id={1000, 1001, 1002},
        exact_dedup={2000},
        near_dedup={3000},
        decontamination={4000},
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_drops)
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id
            for row in docs_df.select("doc_id")
            .subtract(filtered_df.select("doc_id"))
            .collect()
        } == expected_drops[name]
        docs_df = filtered_df
    assert docs_df.count() == 301
    mixed_rows = mix_stage(spark, docs_df, corpus).select("doc_id", "copy").collect()
    assert len(set(mixed_rows)) == len(mixed_rows) == pytest.approx(450, abs=3)
    assert {row.copy for row in mixed_rows} == {1, 2}


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
    assert queries.language_id(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_reports_have_one_row_per_document_without_nulls(
    spark, corpus, empty_corpus, query
):
    report_df = query(spark, corpus).drop("source")
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == [
        *range(300),
        1000,
        1001,
        1002,
        2000,
        3000,
        4000,
    ]
    assert not any(None in tuple(row) for row in rows)
    empty_report_df = query(spark, empty_corpus).drop("source")
    assert (
        empty_report_df.dtypes == report_df.dtypes and empty_report_df.collect() == []
    )
