"""Compare forecast accuracy against the training-mean baseline on the largest sample archive."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from forgelens.forecast import queries
from forgelens.forecast.features import DailySeries
from forgelens.sources.feeds import LOADED_SUFFIX, locate_feed, read_feed


@pytest.fixture
def large_archive(data_root):
    return str(data_root / "sf0.1")


def relative_error(forecast_df) -> float:
    model_error, baseline_error = (
        F.sum(F.abs(col("commit_count") - col(c))) for c in ("prediction", "baseline")
    )
    return forecast_df.agg(model_error / baseline_error).first()[0]


def test_raw_feed_forecast_beats_baseline_on_holdout(spark, large_archive):
    series = DailySeries.of_lines(
        read_feed(spark, locate_feed(spark, large_archive, "commits"), LOADED_SUFFIX)
    )
    (mean,) = series.rows.filter("NOT is_test").agg(avg("commit_count")).first()
    forecast_df = queries.forecast_daily_commits(spark, large_archive)
    assert (
        relative_error(
            forecast_df.withColumns(
                {"commit_count": col("value"), "baseline": lit(mean)}
            )
        )
        < 0.8
    )


def test_saved_model_beats_baseline_on_later_days(spark, large_archive):
    scored_df = queries.score_saved_model(spark, large_archive)
    (mean,) = (
        scored_df.filter("commit_date < '2024-06-01'").agg(avg("commit_count")).first()
    )
    assert (
        relative_error(
            scored_df.filter("commit_date >= '2024-06-01'").withColumn(
                "baseline", lit(mean)
            )
        )
        < 0.8
    )


@pytest.mark.parametrize(
    "query", [queries.forecast_next_days, queries.forecast_backtest]
)
def test_forecast_from_origin_beats_baseline(spark, large_archive, query):
    assert relative_error(query(spark, large_archive)) < 0.8


def test_tuned_model_beats_baseline(spark, large_archive):
    (best_candidate,) = (
        queries.forecast_tuning(spark, large_archive).filter("chosen").collect()
    )
    assert best_candidate.validation_mae < best_candidate.baseline_mae


def test_per_repository_error_is_within_tolerance_of_baseline(spark, large_archive):
    assert (
        relative_error(
            queries.forecast_per_repository(spark, large_archive).filter(
                "method = 'model'"
            )
        )
        <= 1.25
    )
