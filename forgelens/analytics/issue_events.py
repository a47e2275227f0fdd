"""Issue events derived from revisions in event-time order rather than arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    trunc,
    when,
)

from forgelens import entities
from forgelens.functions.names import distinct_names
from forgelens.functions.times import day_of


def explode_labels(docs: DataFrame) -> DataFrame:
    """Return one row per revision and label, with 1-based positions. Unlabelled revisions get one row at position 0."""
    return (
        entities.deduplicate_revisions(docs, "repo", names="labels.name")
        .select(
            "id",
            "updated_at",
            "repo",
            posexplode_outer("names").alias("position", "label"),
        )
        .withColumn("position", coalesce(col("position") + 1, lit(0)))
    )


def label_changes(docs: DataFrame) -> DataFrame:
    """Return one row per label ``added`` or ``removed`` in each issue revision."""
    revisions = entities.deduplicate_revisions(
        docs, "repo", names=distinct_names(col("labels.name"))
    ).drop("fetched_at")
    current_labels = col("names")
    previous_labels = distinct_names(col("previous.names"))
    changed_labels = concat(
        array_except(current_labels, previous_labels),
        array_except(previous_labels, current_labels),
    )
    change_type = when(array_contains(current_labels, col("label")), "added").otherwise(
        "removed"
    )
    return (
        entities.issue_history_window()
        .with_neighbours(revisions, "names")
        .withColumn("label", explode(changed_labels))
        .select("id", "updated_at", "repo", "label", change_type.alias("change"))
    )


def state_periods(docs: DataFrame) -> DataFrame:
    """Collapse an issue's consecutive revisions with the same state into periods, each valid until the next starts."""
    history_window = entities.issue_history_window()
    revisions = history_window.with_neighbours(
        entities.deduplicate_revisions(docs, "repo", "state"), "state"
    )
    is_period_start = ~col("state").eqNullSafe(col("previous.state"))
    numbered_revisions = history_window.with_running_sum(
        revisions, place=lit(1), period=is_period_start.cast("int")
    )
    period_starts = (
        numbered_revisions.filter(is_period_start)
        .withColumn("reopened", _is_reopened())
        .drop("previous", "following")
    )
    return history_window.with_neighbours(period_starts, "updated_at", "place").select(
        "id",
        col("period").cast("int"),
        "state",
        "repo",
        col("updated_at").alias("valid_from"),
        col("following.updated_at").alias("valid_to"),
        (coalesce("following.place", col("place_overall") + 1) - col("place")).alias(
            "revisions"
        ),
        "reopened",
    )


def weekly_flow(docs: DataFrame) -> DataFrame:
    """Count issues opened, closed and reopened per repository and week, with a running net total."""
    revisions = entities.deduplicate_revisions(
        docs, "repo", "state", "created_at", "closed_at"
    )
    is_close_event = (col("state") == "closed") & ~col("previous.state").eqNullSafe(
        "closed"
    )
    event_times = {
        "opened": when(isnull("previous"), col("created_at")),
        "closed": when(is_close_event, coalesce("closed_at", "updated_at")),
        "reopened": when(_is_reopened(), col("updated_at")),
    }
    weekly_counts = (
        entities.issue_history_window()
        .with_neighbours(revisions, "state")
        .select("repo", posexplode(array(*event_times.values())).alias("kind", "at"))
        .filter(isnotnull("at"))
        .groupBy("repo", trunc(day_of("at"), "week").alias("week"))
        .agg(
            *(
                count_if(col("kind") == index).alias(name)
                for index, name in enumerate(event_times)
            )
        )
    )
    net_change = col("opened") + col("reopened") - col("closed")
    return weekly_counts.withColumn(
        "net_total", F.sum(net_change).over(Window.partitionBy("repo").orderBy("week"))
    )


def _is_reopened() -> Column:
    return (col("state") == "open") & col("previous.state").eqNullSafe("closed")
