"""Tests that sample corpus reports match reference SQL or brute-force results, and that the CLI runs end to end."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from forgelens.llm import __main__ as command_line
from forgelens.llm import queries, sql
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import collect_by_doc_id
from tests.support import assert_same_rows, tuples

REFERENCE_SQL = {
    queries.exact_dedup: sql.EXACT_DUPLICATES,
    queries.substring_dedup: sql.WORDS_WITHOUT_EARLIER_WINDOWS,
    queries.url_verdicts: sql.URL_VERDICTS,
}


def column(data_dir, table_name, column_name) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_archive):
    return column(sample_archive, "documents", "text")


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, sample_archive, query):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{sample_archive}/{name}.parquet").create_view(name)
        expected = conn.sql(REFERENCE_SQL[query]).to_arrow_table()
    report_df = query(spark, sample_archive)
    assert report_df.columns == expected.column_names
    assert_same_rows(tuples(report_df), tuples(expected))


def test_personal_data(spark, sample_archive, texts):
    def summarize_spans(spans):
        counts = Counter(span[0] for span in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
            sha256(serialized),
            serialized,
        )

    report_df = queries.personal_data(spark, sample_archive)
    expected = {
        doc_id: summarize_spans(brute_force.seed_spans(text))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(
            report_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
        )
        == expected
    )


def test_near_dedup(spark, sample_archive, texts):
    actual = collect_by_doc_id(
        queries.near_dedup(spark, sample_archive), "n_shingles", "component_id"
    )
    assert actual == brute_force.find_connected_components(texts, 3, "0.85")


def test_suffix_array_dedup(spark, sample_archive, texts):
    actual = collect_by_doc_id(
        queries.suffix_array_dedup(spark, sample_archive),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    expected = brute_force.remove_duplicate_byte_spans(texts, 200).items()
    assert actual == {
        doc_id: (size, size - len(remaining), num_spans, sha256(remaining))
        for doc_id, (size, num_spans, remaining) in expected
    }


def test_decontamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_archive, texts
):
    def normalize(text):
        return "".join(filter(str.isalnum, text.casefold()))

    items = list(map(normalize, column(sample_archive, "benchmark", "text").values()))
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(
            queries.decontamination(spark, sample_archive), "contaminated"
        )
        == expected
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_archive):
    languages = column(sample_archive, "documents", "lang")
    actual = collect_by_doc_id(
        queries.language_id(spark, sample_archive).filter("held_out"),
        "lang_pred",
        "rejected",
    )
    assert len(actual) == pytest.approx(len(languages) / 4, rel=0.1)
    assert sum(
        prediction == (languages[doc_id], False)
        for doc_id, prediction in actual.items()
    ) >= 0.98 * len(actual)


def test_cli_reads_and_writes_parquet_tables(
    spark, sample_archive, texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    deduped_path, weights_path, mixed_path = (
        str(tmp_path / name) for name in ("unique", "weights", "mixed")
    )
    spark.createDataFrame(
        [("src3", 1.0)], "source string, weight double"
    ).write.parquet(weights_path)
    command_line.main(
        ["exact-dedup", f"{sample_archive}/documents.parquet", deduped_path]
    )
    command_line.main(
        [
            "mix",
            deduped_path,
            mixed_path,
            "--weights",
            weights_path,
            "--max-epochs",
            "3",
        ]
    )
    assert spark.read.parquet(deduped_path).count() == len(set(texts.values()))
    assert (
        spark.read.parquet(mixed_path).count()
        == 3 * spark.read.parquet(deduped_path).filter("source = 'src3'").count()
    )
