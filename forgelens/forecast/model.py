"""Daily commit model based on MLlib gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, count, lit

from forgelens.errors import EmptyInputError, NotStoredError
from forgelens.forecast.features import LAGS
from forgelens.sources.store import Store

LEARNING_RATE = 0.125
MIN_ROWS_PER_LEAF = 20

# Sentinel for missing lags. Counts are never negative, so a single tree split isolates it.
MISSING_VALUE = -1.0

SHORT_FEATURES = ("commit_epoch", LAGS[1], LAGS[2], "dow")
LONG_FEATURES = (*SHORT_FEATURES, LAGS[7], LAGS[30])

_MODEL_NAME = "daily_commits_model"


@dataclass(frozen=True)
class ModelSettings:
    """Feature columns and hyperparameters for the model.

    MLlib applies no shrinkage to its first tree, so it needs far fewer trees than a booster
    initialized with the mean.
    """

    features: Sequence[str] = SHORT_FEATURES
    max_depth: int = 3
    trees: int = 10


@dataclass(frozen=True)
class DailyModel:
    """A fitted model, with the size and mean commit count (``baseline``) of its training set."""

    trees: GBTRegressionModel
    features: Sequence[str]
    train_days: int
    baseline: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> DailyModel:
        """Fit a ``commit_count`` regressor with squared error loss, using only the given rows."""
        train_days, baseline = train_df.agg(count("*"), avg("commit_count")).first()
        if not train_days:
            raise EmptyInputError("there are no days to train on")
        regressor = GBTRegressor(
            labelCol="commit_count",
            lossType="squared",
            stepSize=LEARNING_RATE,
            minInstancesPerNode=MIN_ROWS_PER_LEAF,
            maxDepth=settings.max_depth,
            maxIter=settings.trees,
            maxBins=max(2, min(255, train_days)),
            checkpointInterval=-1,
            seed=0,
        )
        gbt_model = regressor.fit(_with_feature_vector(train_df, settings.features))
        return cls(gbt_model, tuple(settings.features), train_days, baseline)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DailyModel:
        """Load the most recently saved model from ``model_dir``."""
        store = Store(spark, model_dir)
        model_path = store.file_set(_MODEL_NAME)
        if model_path is None:
            raise NotStoredError(
                f"there is no daily commit model in {model_dir}; train one first"
            )
        return cls(GBTRegressionModel.load(model_path), **store.note(_MODEL_NAME))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``. Any previous model stays available until the write commits."""
        with Store(spark, model_dir).transaction() as store:
            self.trees.save(store.replace_file_set(_MODEL_NAME))
            store.set_note(
                _MODEL_NAME,
                {
                    "features": self.features,
                    "train_days": self.train_days,
                    "baseline": self.baseline,
                },
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from each day's observed lags."""
        return self.trees.transform(_with_feature_vector(df, self.features)).drop(
            "features"
        )

    def predict_day(self, features: Mapping[str, float]) -> float:
        """Predict the commit count for one day. Omitted features default to `MISSING_VALUE`."""
        return self.trees.predict(
            Vectors.dense([features.get(name, MISSING_VALUE) for name in self.features])
        )


def feature_values(feature_cols: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles, replacing nulls with `MISSING_VALUE`."""
    return array(
        *(
            coalesce(col(name).cast("double"), lit(MISSING_VALUE))
            for name in feature_cols
        )
    )


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(feature_values(feature_cols)))
