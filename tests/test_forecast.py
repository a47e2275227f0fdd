"""Tests for forecast holdout accuracy on synthetic weekly seasonality, and train/test split round trips."""

import csv
import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from random import Random
from statistics import mean

import numpy as np
import pytest

from forgelens.errors import EmptyInputError, NotStoredError
from forgelens.forecast import queries
from forgelens.forecast.boosting import fit_leaves
from forgelens.forecast.jobs import PREDICTION, train
from forgelens.forecast.model import DailyModel
from forgelens.forecast.splits import SplitReport, read_split, split_feed
from forgelens.session import sql_settings
from tests.support import (
    commit,
    read_archive,
    collect_records,
    tuples,
    write_archive,
    write_files,
)


@pytest.fixture(scope="module")
def counts():
    """Return daily commit counts that are high on weekdays and low on weekends, with one day missing."""
    rng = Random(6)
    days = [
        date(2024, 6, 30) - timedelta(days=offset)
        for offset in reversed(range(212))
        if offset != 9
    ]
    return {day: (40 if day.weekday() < 5 else 8) + rng.randint(-4, 4) for day in days}


def write_commit_archive(folder, counts, *extra_docs):
    docs = [
        commit(f"{day}-{n}", when=f"{day} 23:30")
        for day, count in counts.items()
        for n in range(count)
    ]
    return write_archive(
        folder,
        commit_docs=[
            *docs,
            commit("undated", when=None, fetched="2024-07-01"),
            *extra_docs,
        ],
    )


@pytest.fixture(scope="module")
def weekly(counts, tmp_path_factory):
    return write_commit_archive(tmp_path_factory.mktemp("weekly"), counts)


def compute_error_ratio_to_baseline(rows):
    errors = [
        sum(abs(row["commit_count"] - row[column]) for row in rows)
        for column in ("prediction", "baseline")
    ]
    return errors[0] / errors[1]


def test_train_outputs_holdout_predictions_metrics_and_model(
    spark, store, tmp_path, counts
):
    docs = {
        day: {"commit": {"committer": {"date": f"{day}T23:30:00-08:00"}}}
        for day in counts
    }
    files = {f"{day}.json": [doc] * counts[day] for day, doc in docs.items()}
    feed_dir = write_files(tmp_path / "feed", {**files, "stray.json": ["cut {", {}]})
    model_dir = str(tmp_path / "model")
    with pytest.raises(NotStoredError, match="train one first"):
        DailyModel.load(spark, model_dir)

    report = train(store, feed_dir, model_dir)
    rows = sorted(collect_records(store.read(PREDICTION)), key=lambda row: row["date"])
    series = list(counts.values())
    assert (report.train_days, report.test_days, report.skipped_lines) == (189, 22, 2)
    assert [(row["date"].date(), row["value"]) for row in rows] == list(counts.items())[
        -22:
    ]
    assert [row["commit_count_lag2"] for row in rows] == series[-24:-2]
    assert all(
        row["diff"] == row["value"] - row["prediction"]
        and row["dow"] == row["date"].weekday()
        for row in rows
    )
    errors = [abs(row["diff"]) for row in rows]
    assert list(report.absolute_error.values()) == pytest.approx(
        np.percentile(errors, [10, 50, 90])
    )
    assert mean(errors) < 0.4 * mean(
        abs(count - mean(series[:-22])) for count in series[-22:]
    )
    assert DailyModel.load(spark, model_dir).baseline == pytest.approx(
        mean(series[:-22])
    )


def test_reloaded_model_gives_identical_predictions(spark, weekly, counts):
    rows = collect_records(queries.score_saved_model(spark, weekly))
    assert {row["commit_date"]: row["commit_count"] for row in rows} == counts
    assert all(row["fitted"] == row["prediction"] for row in rows)
    assert (
        mean(
            abs(row["commit_count"] - row["prediction"])
            for row in rows
            if row["commit_date"].month == 6
        )
        < 4
    )


def test_forecast_next_days_has_no_target_leakage(spark, weekly, counts, tmp_path):
    cutoff = date(2024, 6, 3)
    forecast_df = queries.forecast_next_days(spark, weekly)
    days = [cutoff + timedelta(days=n) for n in range(28)]
    assert tuples(forecast_df, "commit_date", "horizon", "commit_count") == [
        (day, n, counts.get(day, 0)) for n, day in enumerate(days, start=1)
    ]
    assert compute_error_ratio_to_baseline(collect_records(forecast_df)) < 0.4
    altered_dir = write_commit_archive(
        tmp_path, {day: count if day < cutoff else 100 for day, count in counts.items()}
    )
    altered_forecast_df = queries.forecast_next_days(spark, altered_dir)
    assert tuples(altered_forecast_df, "horizon", "prediction") == tuples(
        forecast_df, "horizon", "prediction"
    )


def test_backtest_trains_only_on_days_before_each_origin(spark, weekly, counts):
    rows = collect_records(
        queries.forecast_backtest(
            spark, weekly, [date(2020, 1, 1), *queries.BACKTEST_ORIGINS]
        )
    )
    assert sorted(row["commit_date"] for row in rows) == [
        day for day in counts if day >= date(2024, 4, 1)
    ]
    for row in rows:
        train_counts = [count for day, count in counts.items() if day < row["origin"]]
        assert row["origin"] == row["commit_date"].replace(day=1)
        assert (row["train_days"], row["baseline"]) == (
            len(train_counts),
            pytest.approx(mean(train_counts)),
        )
    assert compute_error_ratio_to_baseline(rows) < 0.4


def test_tuning_evaluates_only_best_candidate_on_test_set(spark, weekly, counts):
    rows = collect_records(queries.forecast_tuning(spark, weekly))
    series = list(counts.values())
    best = min(
        rows,
        key=lambda row: (
            row["validation_mae"],
            row["max_depth"],
            row["features"] != "short",
        ),
    )
    assert {(row["features"], row["max_depth"]) for row in rows} == {
        (f, d) for f in ("short", "long") for d in (2, 5)
    }
    assert (
        [row for row in rows if row["chosen"]]
        == [row for row in rows if row["test_mae"] is not None]
        == [best]
    )
    assert best["train_days"] == 167
    assert best["baseline_mae"] == pytest.approx(
        mean(abs(count - mean(series[:167])) for count in series[167:189])
    )
    assert max(best["validation_mae"], best["test_mae"]) < 0.4 * best["baseline_mae"]


def test_short_histories_fall_back_to_mean(spark, counts, tmp_path):
    short_history = [
        commit(f"s{n}", "acme/short", f"2024-03-0{day}")
        for n, day in enumerate([1, 1, 2, 5])
    ]
    archive_dir = write_commit_archive(
        tmp_path, counts, *short_history, commit("only", "acme/one-day")
    )
    rows = collect_records(queries.forecast_per_repository(spark, archive_dir))
    model_rows = [row for row in rows if row["method"] == "model"]
    assert sorted(row["commit_date"] for row in model_rows) == list(counts)[-22:]
    assert compute_error_ratio_to_baseline(model_rows) < 0.4
    fallback_rows = [tuple(row.values()) for row in rows if row not in model_rows]
    assert fallback_rows == [("acme/short", date(2024, 3, 5), 1, "mean", 1.5, 1.5)]


def test_forecast_handles_single_day_of_history(spark, tmp_path):
    forecast_df = queries.forecast_next_days(
        spark, write_commit_archive(tmp_path, {date(2024, 5, 1): 3})
    )
    assert set(tuples(forecast_df, "prediction")) == {(3.0,)}


def test_leaves_respect_min_rows_and_fit_step_function():
    x = np.column_stack([np.arange(120.0), np.arange(120) % 7])
    y = np.where(x[:, 1] < 5, 40.0, 8.0)
    predicted = np.full(120, y.mean())
    for leaf in fit_leaves(x, y, trees=60, depth=2, min_rows=20, learning_rate=0.125):
        leaf_mask = ((x > leaf["low"]) & (x <= leaf["high"])).all(axis=1)
        assert leaf_mask.sum() >= 20
        predicted[leaf_mask] += leaf["value"]
    assert predicted == pytest.approx(y, abs=0.05)


def test_train_test_split_preserves_all_records(spark, archive):
    def to_string(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    source_records = []
    for line in read_archive(archive, "commit_lines"):
        try:
            doc = json.loads(line["data"] or "")
        except ValueError:
            continue
        if isinstance(doc, dict) and line["path"].endswith("json"):
            sha, node_id, repo = (
                to_string(doc.get(name)) or None for name in ("sha", "node_id", "repo")
            )
            source_records.append(
                (sha, node_id, (doc.get("commit") or {}).get("message"), repo)
            )
    rows = tuples(queries.split_train_test(spark, archive))
    train_records = Counter(row[1:] for row in rows if row[0] == "train")
    assert Counter(row[1:4] for row in rows) == Counter(
        record[:3] for record in source_records
    )
    assert train_records.total() == len(
        source_records
    ) * 4 // 5 and train_records <= Counter(source_records)
    assert {row[4] for row in rows if row[0] == "test"} == {None}


def test_split_csv_round_trips_without_duplicates_after_rerun(spark, tmp_path):
    docs = [
        {"n": n, "text": f' "{n}",\r\n\\ é ', "nested": {"a": [n, None]}}
        for n in range(100)
    ]
    feed_dir = write_files(
        tmp_path / "feed",
        {"a.txt": docs[:50], "b/c.txt": docs[50:], "other.json": docs},
    )
    out_dir = str(tmp_path / "out")
    split_feed(spark, feed_dir, out_dir, target="n", suffix="txt", seed=1)
    assert read_split(spark, out_dir, "test").columns == ["nested", "text"]
    assert split_feed(
        spark, feed_dir, out_dir, target="no such", train_portion=0.29, suffix="txt"
    ) == SplitReport(29, 71)
    csv_rows = []
    for file in (
        file
        for name in ("train", "test")
        for file in Path(out_dir, name).rglob("*.csv")
    ):
        with file.open(newline="", encoding="utf-8") as handle:
            csv_rows += csv.DictReader(handle)
    decoded = [
        {**row, "n": int(row["n"]), "nested": json.loads(row["nested"])}
        for row in csv_rows
    ]
    assert sorted(decoded, key=lambda doc: doc["n"]) == docs


def test_seeded_split_is_independent_of_partitioning(spark, tmp_path):
    feed_dir = write_files(
        tmp_path / "feed",
        {f"{name}.json": [{"n": f"{name}{n}"} for n in range(50)] for name in "ab"},
    )
    test_sets = []
    for partition_size in ("100", "1m"):
        with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": partition_size}):
            split_feed(spark, feed_dir, str(tmp_path / "out"), seed=3)
        test_sets.append(tuples(read_split(spark, str(tmp_path / "out"), "test")))
    assert test_sets[0] == test_sets[1] and len(test_sets[0]) == 20


def test_tuning_requires_at_least_one_training_day(spark, tmp_path):
    with pytest.raises(EmptyInputError):
        queries.forecast_tuning(
            spark,
            write_commit_archive(tmp_path, {date(2024, 5, 1): 1, date(2024, 5, 2): 1}),
        )
