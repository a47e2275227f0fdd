"""End-to-end runs against the archive: both refresh pipelines, each stopped and resumed once, and publishing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from forgelens.functions.times import moment
from forgelens.operators.frames import union_by_name
from forgelens.plans.publication import PUBLISHED_TABLES, load_and_publish
from forgelens.plans.refresh import ISSUE_BACKLOG, Refresh
from forgelens.session import materialize, new_scratch_path
from forgelens.sources.archive import RECORDED_WINDOW, read_dataset
from forgelens.sources.pages import RecordedPages
from forgelens.sources.store import Store
from forgelens.warehouse.models import read_leaderboard


def refresh_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard from recorded responses, restarting after the ``land`` stage."""
    refresh = _build_refresh(spark, data_dir)
    refresh.leaderboard(stop_after="land")
    refresh.leaderboard()
    return read_leaderboard(refresh.warehouse)


def refresh_issue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily open and closed issue counts from recorded responses, restarting after the ``load`` stage."""
    refresh = _build_refresh(spark, data_dir)
    refresh.issue_backlog(stop_after="load")
    refresh.issue_backlog()
    return refresh.warehouse.read(ISSUE_BACKLOG)


def publish_tables(
    spark: SparkSession, data_dir: str, first_run: date = date(2024, 6, 1)
) -> DataFrame:
    """Publish the leaderboard and predictions twice, returning the current and previous values read from Parquet."""
    docs = read_dataset(spark, data_dir, "commit_docs")
    warehouse = Store.scratch(spark)
    destination = new_scratch_path(spark, "published")

    def read_published_table(table_name: str) -> DataFrame:
        df = spark.read.parquet(f"{destination}/{table_name}").withColumnRenamed(
            "count", "value"
        )
        return df.withColumn("table_name", lit(table_name))

    def publish_and_read(input_docs: DataFrame) -> DataFrame:
        load_and_publish(warehouse, input_docs, destination)
        key = struct("table_name", "login", "repo", "date").alias("key")
        return union_by_name(map(read_published_table, PUBLISHED_TABLES)).select(
            key, "value"
        )

    previous_df = materialize(
        publish_and_read(docs.filter(col("fetched_at") < moment(first_run)))
    ).toDF("key", "previous_value")
    return (
        publish_and_read(docs)
        .join(previous_df, "key", "left")
        .select("key.*", "value", "previous_value")
    )


def _build_refresh(spark: SparkSession, data_dir: str) -> Refresh:
    return Refresh(
        project_dir=new_scratch_path(spark, "project"),
        run_id=RECORDED_WINDOW.end.isoformat(),
        repo_list=read_dataset(spark, data_dir, "repo_list"),
        window=RECORDED_WINDOW,
        source=RecordedPages.of_archive(spark, data_dir),
    )
