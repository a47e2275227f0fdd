"""Feature engineering, forecasting and train/test split queries over the archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from forgelens.exploration.wide_tables import select_columns_or_null
from forgelens.forecast.evaluation import backtest, evaluate_naive_forecasts, tune
from forgelens.forecast.features import DailySeries, calendar_features
from forgelens.forecast.jobs import PREDICTION, forecast_ahead, score, train
from forgelens.forecast.model import DailyModel
from forgelens.forecast.per_repository import forecast_repositories
from forgelens.forecast.splits import read_split, split_feed
from forgelens.functions.documents import STRICT_JSON, build_string_schema
from forgelens.functions.times import DateRange
from forgelens.operators.frames import union_by_name
from forgelens.session import new_scratch_path
from forgelens.sources.archive import ACTIVITY_RANGE, read_dataset
from forgelens.sources.feeds import locate_feed
from forgelens.sources.store import Store

BACKTEST_ORIGINS = (date(2024, 4, 1), date(2024, 5, 1), date(2024, 6, 1))


def daily_commit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast feature table, with all four lags and a holdout flag."""
    return (
        _load_daily_series(spark, data_dir)
        .require_days()
        .rows.drop("day_number", "train_days")
        .orderBy("commit_date")
    )


def repository_daily_features(
    spark: SparkSession, data_dir: str, dates: DateRange = ACTIVITY_RANGE
) -> DataFrame:
    """Build per-repository features over a date spine, zero-filling days without commits."""
    return calendar_features(read_dataset(spark, data_dir, "commit_docs"), dates)


def baseline_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive lag forecasts as a baseline for model comparison."""
    return evaluate_naive_forecasts(_load_daily_series(spark, data_dir))


def forecast_daily_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw commit files and return the stored predictions for the most recent 10% of days."""
    warehouse = Store.scratch(spark)
    train(
        warehouse,
        locate_feed(spark, data_dir, "commits"),
        new_scratch_path(spark, "model"),
    )
    return warehouse.read(PREDICTION)


def score_saved_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 1)
) -> DataFrame:
    """Fit on the days before the cutoff, save the model, and score all days both before and after reloading."""
    series = _load_daily_series(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    model = DailyModel.fit(series.rows.filter(col("commit_date") < lit(cutoff)))
    model.save(spark, model_dir)
    fitted_df = model.predict(series.rows).selectExpr(
        "commit_date", "prediction AS fitted"
    )
    scored_df = score(model_dir, series).join(fitted_df, "commit_date")
    return scored_df.select("commit_date", "commit_count", "fitted", "prediction")


def forecast_next_days(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 3)
) -> DataFrame:
    """Forecast the four weeks starting at the cutoff, using only earlier data."""
    return forecast_ahead(
        Store.scratch(spark), _load_daily_series(spark, data_dir), cutoff
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, origins: Sequence[date] = BACKTEST_ORIGINS
) -> DataFrame:
    """Run a rolling-origin backtest over successive months, retraining on the data before each origin."""
    return backtest(Store.scratch(spark), _load_daily_series(spark, data_dir), origins)


def forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and features on the validation set, and evaluate only the best model on the test set."""
    return tune(_load_daily_series(spark, data_dir), new_scratch_path(spark, "model"))


def forecast_per_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repository's holdout days with its own model, or with its mean if its history is too short."""
    return forecast_repositories(
        Store.scratch(spark), read_dataset(spark, data_dir, "commit_docs")
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw commits 80/20 into CSV files, dropping ``repo`` from the test set, and read both back."""
    output_dir = new_scratch_path(spark, "split")
    columns = ["sha", "node_id", "commit", "repo"]
    split_feed(
        spark, locate_feed(spark, data_dir, "commits"), output_dir, target="repo"
    )
    combined_df = union_by_name(
        select_columns_or_null(read_split(spark, output_dir, name), columns).withColumn(
            "split", lit(name)
        )
        for name in ("train", "test")
    )
    message = from_json("commit", build_string_schema(["message"]), STRICT_JSON)[
        "message"
    ]
    return combined_df.select(
        "split", "sha", "node_id", message.alias("message"), "repo"
    )


def _load_daily_series(spark: SparkSession, data_dir: str) -> DailySeries:
    return DailySeries.of_documents(read_dataset(spark, data_dir, "commit_docs"))
