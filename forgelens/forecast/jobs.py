"""Training, scoring and forecasting jobs for the daily commit model."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from forgelens.forecast.evaluation import error_percentiles
from forgelens.forecast.features import LAGS, SECONDS_PER_DAY, DailySeries
from forgelens.forecast.model import DailyModel, ModelSettings
from forgelens.operators.frames import create_small_df
from forgelens.sources.feeds import LOADED_SUFFIX, read_feed
from forgelens.sources.store import Store, Table

log = logging.getLogger(__name__)

PREDICTION = Table(
    "prediction",
    """commit_count_lag1 double, commit_count_lag2 double, dow int, value bigint, prediction double,
    diff double, date timestamp_ntz""",
    key=("date",),
)

FORECAST = Table(
    "forecast",
    "commit_date date, horizon int, commit_count bigint, baseline double, prediction double",
    key=("commit_date",),
)


@dataclass(frozen=True)
class TrainingReport:
    """Dataset sizes for a training run, and absolute error percentiles on the holdout set."""

    train_days: int
    test_days: int
    skipped_lines: int
    absolute_error: dict[str, float]


def train(
    warehouse: Store,
    feed_dir: str,
    model_dir: str,
    settings: ModelSettings = ModelSettings(),
) -> TrainingReport:
    """Train on the earlier days of a raw commit feed, save the model, and write its holdout predictions."""
    series = DailySeries.of_lines(
        read_feed(warehouse.spark, feed_dir, LOADED_SUFFIX)
    ).require_days()
    model = DailyModel.fit(series.rows.filter(~col("is_test")), settings)
    model.save(warehouse.spark, model_dir)
    return predict_holdout(warehouse, series, model)


def predict_holdout(
    warehouse: Store, series: DailySeries, model: DailyModel
) -> TrainingReport:
    """Overwrite the prediction table with the model's holdout predictions and residuals."""
    predictions_df = with_errors(model.predict(series.rows.filter("is_test")))
    with warehouse.transaction() as store:
        write_result = store.replace(
            PREDICTION, predictions_df, **error_percentiles(F.abs("diff"))
        )
    report = TrainingReport(
        model.train_days, write_result.rows, series.skipped, write_result.measures
    )
    log.info("trained the daily commit model: %s", report)
    return report


def with_errors(predictions_df: DataFrame) -> DataFrame:
    """Add the remaining `PREDICTION` columns: ``date``, the actual ``value`` and the residual ``diff``."""
    actual = col("commit_count")
    return predictions_df.withColumns(
        {
            "value": actual,
            "diff": actual - col("prediction"),
            "date": col("commit_date"),
        }
    )


def score(model_dir: str, series: DailySeries) -> DataFrame:
    """Return each day's commit count and the saved model's ``prediction``, without retraining."""
    model = DailyModel.load(series.rows.sparkSession, model_dir)
    return model.predict(series.rows).select(
        "commit_date", "commit_count", "prediction"
    )


def forecast_ahead(
    warehouse: Store,
    series: DailySeries,
    cutoff: date,
    days: int = 28,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Forecast ``days`` days from the cutoff using only earlier data, and overwrite the forecast table.

    The forecast is recursive: each prediction becomes a lag feature, so days are predicted sequentially.
    Actual counts from the cutoff onward are joined in for comparison only.
    """
    history_df = series.rows.filter(col("commit_date") < lit(cutoff))
    model = DailyModel.fit(history_df, settings)
    latest_rows = (
        history_df.orderBy(desc("commit_date")).select("commit_count").take(max(LAGS))
    )
    recent_counts = [float(count) for (count,) in latest_rows]
    predictions = []
    for offset in range(days):
        day = cutoff + timedelta(days=offset)
        features = {
            name: recent_counts[lag - 1]
            for lag, name in LAGS.items()
            if lag <= len(recent_counts)
        }
        features.update(
            dow=day.weekday(),
            commit_epoch=(day - date(1970, 1, 1)).days * SECONDS_PER_DAY,
        )
        recent_counts.insert(0, max(model.predict_day(features), 0.0))
        predictions.append((day, offset + 1, model.baseline, recent_counts[0]))
    schema = "commit_date date, horizon int, baseline double, prediction double"
    actuals_df = series.rows.select("commit_date", "commit_count")
    forecast_df = create_small_df(warehouse.spark, predictions, schema).join(
        actuals_df, "commit_date", "left"
    )
    with warehouse.transaction() as store:
        return store.replace(FORECAST, forecast_df.fillna({"commit_count": 0})).read()
