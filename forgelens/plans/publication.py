"""Pipeline that publishes the leaderboard and predictions for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forgelens.forecast.features import DailySeries
from forgelens.forecast.jobs import PREDICTION, predict_holdout, with_errors
from forgelens.forecast.model import DailyModel
from forgelens.sources.publishing import publish_table
from forgelens.sources.store import Store
from forgelens.warehouse.deliveries import load_documents
from forgelens.warehouse.models import LEADERBOARD
from forgelens.warehouse.tables import COMMITS, USERS

# Maps each output directory name to the warehouse table published there.
PUBLISHED_TABLES = {
    "top_committers_all_time": LEADERBOARD.table,
    "prediction": PREDICTION,
}


def load_and_publish(warehouse: Store, docs: DataFrame, destination: str) -> None:
    """Load all commit documents to date, rebuild both tables and overwrite them in the destination directory.

    If there are no training days yet, the holdout day is written with its count and a null prediction.
    """
    series = DailySeries.of_documents(docs)
    with warehouse.transaction() as txn:
        load_documents(txn, docs, [COMMITS, USERS])
        LEADERBOARD.save_as_table(txn)
        if series.days > series.holdout_days:
            predict_holdout(
                txn, series, DailyModel.fit(series.rows.filter("NOT is_test"))
            )
        else:
            txn.replace(
                PREDICTION,
                with_errors(
                    series.rows.withColumn("prediction", lit(None).cast("double"))
                ),
            )
    for name, table in PUBLISHED_TABLES.items():
        publish_table(warehouse, table.name, f"{destination}/{name}")
