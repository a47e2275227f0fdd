"""Forecast evaluation: naive baselines, backtesting and hyperparameter tuning."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    inline,
    lit,
    percentile,
    struct,
)

from forgelens.errors import EmptyInputError
from forgelens.forecast.features import LAGS, DailySeries
from forgelens.forecast.model import (
    LONG_FEATURES,
    SHORT_FEATURES,
    DailyModel,
    ModelSettings,
)
from forgelens.operators.frames import create_small_df, union_by_name
from forgelens.session import run_concurrently
from forgelens.sources.store import Store, Table

log = logging.getLogger(__name__)

BACKTEST = Table(
    "backtest",
    "origin date, commit_date date, commit_count bigint, train_days bigint, baseline double, prediction double",
)
BACKTEST_ERRORS = Table(
    "backtest_errors", "origin date, p10 double, p50 double, p90 double"
)

CANDIDATE_DEPTHS = (2, 5)
FEATURE_SETS = {"short": SHORT_FEATURES, "long": LONG_FEATURES}


def error_percentiles(error: Column) -> dict[str, Column]:
    """Return exact ``p10``, ``p50`` and ``p90`` aggregates for an error column with one value per day."""
    return {f"p{percent}": percentile(error, percent / 100) for percent in (10, 50, 90)}


def evaluate_naive_forecasts(series: DailySeries) -> DataFrame:
    """Return holdout error metrics per lag for a naive forecast that predicts the count that many rows earlier."""

    def summarize_lag(lag: int) -> Column:
        error = F.abs(col("commit_count") - col(LAGS[lag]))
        metrics = {
            "days": count(error),
            "mean_error": avg(error),
            **error_percentiles(error),
        }
        return struct(
            lit(lag).alias("lag_rows"),
            *(value.alias(name) for name, value in metrics.items()),
        )

    return (
        series.rows.filter("is_test")
        .agg(array(*map(summarize_lag, LAGS)).alias("lags"))
        .select(inline("lags"))
    )


def backtest(
    store: Store,
    series: DailySeries,
    origins: Sequence[date],
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run a rolling-origin backtest, forecasting one month from each origin with a model trained on earlier days.

    Origins with no training data are skipped. The predictions and their error percentiles are written to ``store``.
    """
    day = col("commit_date")
    first_day = series.rows.agg(F.min(day)).first()[0]
    valid_origins = [origin for origin in origins if first_day and first_day < origin]
    train_sets = [series.rows.filter(day < lit(origin)) for origin in valid_origins]
    models = run_concurrently(
        store.spark, lambda train_set: DailyModel.fit(train_set, settings), train_sets
    )
    forecasts = [
        model.predict(
            series.rows.filter(
                (day >= lit(origin)) & (day < add_months(lit(origin), 1))
            )
        ).withColumns(
            {
                "origin": lit(origin),
                "train_days": lit(model.train_days),
                "baseline": lit(model.baseline),
            }
        )
        for origin, model in zip(valid_origins, models, strict=True)
    ]
    percentiles = error_percentiles(F.abs(col("commit_count") - col("prediction")))
    with store.transaction() as txn:
        predictions = txn.replace(
            BACKTEST,
            union_by_name(
                [create_small_df(store.spark, [], BACKTEST.schema), *forecasts]
            ),
        ).read()
        errors = predictions.groupBy("origin").agg(
            *(value.alias(name) for name, value in percentiles.items())
        )
        for row in txn.replace(BACKTEST_ERRORS, errors).read().take(len(valid_origins)):
            log.info("absolute error from %s: p10 %.2f, p50 %.2f, p90 %.2f", *row)
    return predictions


def tune(
    series: DailySeries,
    model_dir: str,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Grid search depths and feature sets on a validation set, then refit, test once and save the best model.

    The validation set is the same size as the test set and immediately precedes it. Ties go to the lower
    depth, then to the feature set that is listed first. Returns one row per candidate.
    """
    train_days = series.days - 2 * series.holdout_days
    if train_days < 1:
        raise EmptyInputError(
            f"{series.days} days leave none to train on beside validation and test days"
        )
    train_val = series.rows.filter(~col("is_test"))
    is_training = col("day_number") <= train_days
    candidates = [(name, depth) for depth in sorted(depths) for name in feature_sets]
    param_grid = [
        ModelSettings(feature_sets[name], depth) for name, depth in candidates
    ]

    def evaluate_candidate(settings: ModelSettings) -> tuple[float, float]:
        return _mean_absolute_errors(
            DailyModel.fit(train_val.filter(is_training), settings),
            train_val.filter(~is_training),
        )

    spark = series.rows.sparkSession
    errors = run_concurrently(spark, evaluate_candidate, param_grid)
    best_index = min(range(len(candidates)), key=lambda index: errors[index][1])
    best_model = DailyModel.fit(train_val, param_grid[best_index])
    best_model.save(spark, model_dir)
    _, test_mae = _mean_absolute_errors(best_model, series.rows.filter("is_test"))
    rows = [
        (
            *candidate,
            train_days,
            *errors[index],
            index == best_index,
            test_mae if index == best_index else None,
        )
        for index, candidate in enumerate(candidates)
    ]
    schema = """features string, max_depth int, train_days bigint, baseline_mae double, validation_mae double,
        chosen boolean, test_mae double"""
    return create_small_df(spark, rows, schema)


def _mean_absolute_errors(model: DailyModel, df: DataFrame) -> tuple[float, float]:
    """Return the baseline MAE and the model MAE on ``df``."""
    predictions = [lit(model.baseline), col("prediction")]
    return tuple(
        model.predict(df)
        .agg(*(avg(F.abs(col("commit_count") - pred)) for pred in predictions))
        .first()
    )
