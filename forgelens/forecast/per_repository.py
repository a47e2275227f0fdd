"""Per-repository forecast models, falling back to the mean for repositories with too little history."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    transform,
    when,
)

from forgelens.forecast.boosting import LEAF, fit_leaves
from forgelens.forecast.features import with_features, with_holdout
from forgelens.forecast.model import (
    LEARNING_RATE,
    MIN_ROWS_PER_LEAF,
    SHORT_FEATURES,
    feature_values,
)
from forgelens.functions.times import day_of
from forgelens.session import materialize, with_full_parallelism
from forgelens.sources.store import Store, Table

_LEAVES = "leaves array<struct<low: array<double>, high: array<double>, value: double>>"

# When a repository has no leaves, its baseline is used as the prediction.
REPOSITORY_MODELS = Table(
    "repository_models", f"repo string, baseline double, {_LEAVES}", key=("repo",)
)

REPOSITORY_PREDICTIONS = Table(
    "repository_predictions",
    "repo string, commit_date date, commit_count bigint, method string, baseline double, prediction double",
    key=("repo", "commit_date"),
)


def forecast_repositories(
    warehouse: Store,
    commits_df: DataFrame,
    min_train_days: int = 100,
    num_trees: int = 20,
    depth: int = 2,
) -> DataFrame:
    """Fit and store one model per repository, then overwrite the holdout predictions."""
    commit_dates_df = commits_df.select(
        "repo", day_of("commit.committer.date").alias("commit_date")
    ).dropna()
    daily_counts_df = commit_dates_df.groupBy("repo", "commit_date").agg(
        count("*").alias("commit_count")
    )
    features_df = materialize(
        with_holdout(with_features(daily_counts_df, ["repo"]), ["repo"]).select(
            *daily_counts_df.columns,
            "train_days",
            "is_test",
            feature_values(SHORT_FEATURES).alias("x"),
        )
    )

    def fit_repository_model(history):
        history = history.sort_by("commit_date")
        x = np.array(history["x"].to_pylist())
        y = history["commit_count"].to_numpy()
        leaves = fit_leaves(x, y, num_trees, depth, MIN_ROWS_PER_LEAF, LEARNING_RATE)
        return pa.table(
            {"repo": history["repo"][:1], "leaves": pa.array([leaves], pa.list_(LEAF))}
        )

    train_df = features_df.filter(~col("is_test"))
    # Each group has one row per day, so its size is bounded regardless of the repository's commit volume.
    fitted_df = (
        train_df.filter(col("train_days") >= min_train_days)
        .groupBy("repo")
        .applyInArrow(fit_repository_model, f"repo string, {_LEAVES}")
    )
    baselines_df = train_df.groupBy("repo").agg(avg("commit_count").alias("baseline"))
    with with_full_parallelism(warehouse.spark):
        fitted_df = materialize(fitted_df)
    with warehouse.transaction() as store:
        models_df = store.replace(
            REPOSITORY_MODELS, baselines_df.join(fitted_df, "repo", "left")
        ).read()
        return store.replace(
            REPOSITORY_PREDICTIONS,
            predict_repositories(features_df.filter("is_test"), models_df),
        ).read()


def predict_repositories(features_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score each row's feature array ``x`` with its repository's stored model, entirely in the JVM."""

    def add_leaf_contribution(acc: Column, leaf: Column) -> Column:
        in_bounds = transform(
            "x", lambda value, i: (value > leaf["low"][i]) & (value <= leaf["high"][i])
        )
        return acc + when(array_min(in_bounds), leaf["value"]).otherwise(0.0)

    model_prediction = aggregate("leaves", col("baseline"), add_leaf_contribution)
    return features_df.join(models_df, "repo").withColumns(
        {
            "method": when(isnull("leaves"), "mean").otherwise("model"),
            "prediction": greatest(coalesce(model_prediction, "baseline"), lit(0.0)),
        }
    )
