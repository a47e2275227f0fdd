"""Subcommands for train/test splits and for training, evaluating and applying the daily commit model."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from forgelens.cli.options import (
    DOCUMENTS,
    FEED_FOLDER,
    MODEL_DIR,
    OUT,
    WAREHOUSE,
    CommandGroup,
    option,
)
from forgelens.forecast import evaluation, jobs, per_repository
from forgelens.forecast.features import DailySeries
from forgelens.forecast.model import ModelSettings
from forgelens.forecast.splits import split_feed
from forgelens.sources.archive import SCHEMAS
from forgelens.sources.feeds import LOADED_SUFFIX, read_feed
from forgelens.sources.store import Store, Table

commands = CommandGroup()

_MODEL_SIZE_OPTIONS = (
    option(
        "--trees",
        type=int,
        default=ModelSettings.trees,
        help="boosting iterations (default: %(default)s)",
    ),
    option(
        "--max-depth",
        type=int,
        default=ModelSettings.max_depth,
        help="each tree's depth (default: %(default)s)",
    ),
)


@commands.command(
    FEED_FOLDER,
    option(
        "--suffix",
        default=LOADED_SUFFIX,
        help="read the files whose name ends in this (default: %(default)s)",
    ),
    option("--target", help="the column to leave out of the test set"),
    option(
        "--train-portion",
        type=float,
        default=0.8,
        help="the share that goes to train (default: %(default)s)",
    ),
    option("--seed", type=int, default=0, help="another seed gives another split"),
    OUT,
)
def split(spark: SparkSession, args: Namespace) -> None:
    """Randomly split a folder of documents into train and test CSV datasets, overwriting existing output."""
    split_feed(
        spark,
        args.folder,
        args.out,
        args.target,
        args.train_portion,
        args.suffix,
        args.seed,
    )


@commands.command(FEED_FOLDER, MODEL_DIR, WAREHOUSE, *_MODEL_SIZE_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the daily commit model, and overwrite the prediction table with its holdout predictions."""
    jobs.train(
        Store(spark, args.warehouse),
        args.folder,
        args.model_dir,
        _build_model_settings(args),
    )


@commands.command(
    FEED_FOLDER,
    MODEL_DIR,
    option("--out", help="store the scores here instead of printing them"),
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score every day of a commit feed with the saved model."""
    series = _load_daily_series(spark, args)
    scores = jobs.score(args.model_dir, series)
    if args.out:
        with Store(spark, args.out).transaction() as txn:
            txn.replace(Table("scores"), scores)
    else:
        scores.orderBy("commit_date").show(series.days)


@commands.command(
    FEED_FOLDER,
    WAREHOUSE,
    option(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="the first day to forecast",
    ),
    option("--days", type=int, default=28, help="how many days (default: %(default)s)"),
    *_MODEL_SIZE_OPTIONS,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Train on data before the cutoff, forecast from the cutoff onward, and overwrite the forecast table."""
    jobs.forecast_ahead(
        Store(spark, args.warehouse),
        _load_daily_series(spark, args),
        args.cutoff,
        args.days,
        _build_model_settings(args),
    )


@commands.command(
    FEED_FOLDER,
    OUT,
    option(
        "--origins",
        nargs="+",
        type=date.fromisoformat,
        required=True,
        help="the first day of each tested month",
    ),
    *_MODEL_SIZE_OPTIONS,
)
def backtest(spark: SparkSession, args: Namespace) -> None:
    """Run a rolling-origin backtest with one month per origin, and store the predictions and their errors."""
    evaluation.backtest(
        Store(spark, args.out),
        _load_daily_series(spark, args),
        args.origins,
        _build_model_settings(args),
    )


@commands.command(
    FEED_FOLDER,
    MODEL_DIR,
    option("--depths", nargs="+", type=int, default=evaluation.CANDIDATE_DEPTHS),
)
def tune(spark: SparkSession, args: Namespace) -> None:
    """Compare tree depths and feature sets on the validation set, print the results, and save the best model."""
    evaluation.tune(_load_daily_series(spark, args), args.model_dir, args.depths).show()


@commands.command(DOCUMENTS, WAREHOUSE)
def forecast_repositories(spark: SparkSession, args: Namespace) -> None:
    """Fit a model per repository from typed commit documents, and store it with its holdout predictions."""
    docs = spark.read.schema(SCHEMAS["commit_docs"]).parquet(args.documents)
    per_repository.forecast_repositories(Store(spark, args.warehouse), docs)


def _load_daily_series(spark: SparkSession, args: Namespace) -> DailySeries:
    return DailySeries.of_lines(
        read_feed(spark, args.folder, LOADED_SUFFIX)
    ).require_days()


def _build_model_settings(args: Namespace) -> ModelSettings:
    return ModelSettings(max_depth=args.max_depth, trees=args.trees)
