"""Issue backlog metrics: open issue counts, issue age and time to close."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnotnull,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    when,
)

from forgelens import entities
from forgelens.functions.names import distinct_names
from forgelens.functions.times import (
    DateRange,
    day_of,
    ceil_to_date,
    hours_between,
    moment,
)
from forgelens.operators.ordered import exact_percentile, rank_values
from forgelens.warehouse.snapshots import (
    compute_daily_intervals,
    compute_validity_intervals,
)

# Inclusive upper bound in days for each age bucket except the oldest.
AGE_BUCKETS = {"0-7": 7, "8-30": 30, "31-90": 90, "91-365": 365}
OLDEST_AGE_BUCKET = "366+"

CLOSE_TIME_PERCENTILES = {"p10_hours": 0.1, "p50_hours": 0.5, "p90_hours": 0.9}


def daily_backlog(docs: DataFrame, dates: DateRange) -> DataFrame:
    """Count issues per repository and date, matching the daily snapshots.

    The snapshots are never materialized. Each revision contributes +1 at the start of its validity
    interval and -1 at the end, and only the running totals are exploded into daily rows.
    """
    intervals = compute_daily_intervals(
        docs.select("id", "updated_at", "fetched_at", "repo", "state"), dates
    )
    deltas = array(
        struct(col("valid_from").alias("since"), lit(1).alias("step")),
        struct(col("valid_to").alias("since"), lit(-1).alias("step")),
    )
    daily_deltas = (
        intervals.select("repo", "state", inline(deltas))
        .filter(isnotnull("since"))
        .groupBy("repo", "since")
        .agg(F.sum("step").alias("issues"), *entities.state_counts(col("step")))
    )
    date_window = Window.partitionBy("repo").orderBy("since")
    count_cols = ["issues", "open_issues", "closed_issues"]
    end_date = coalesce(date_sub(lead("since").over(date_window), 1), lit(dates.last))
    running_totals = daily_deltas.withColumns(
        {
            "until": end_date,
            **{name: F.sum(name).over(date_window) for name in count_cols},
        }
    )
    return running_totals.filter("issues > 0").select(
        explode(sequence("since", "until")).alias("date"), "repo", *count_cols
    )


def monthly_label_backlog(
    docs: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count open issues per label at the start of each month, using their labels as of that date."""
    revisions = docs.filter(col("updated_at") <= moment(last_month)).select(
        "id",
        "updated_at",
        "fetched_at",
        "repo",
        "state",
        distinct_names(col("labels.name")).alias("names"),
    )
    next_month_start = date_add(
        last_day(date_sub(ceil_to_date(col("updated_at")), 1)), 1
    )
    intervals = compute_validity_intervals(
        revisions, greatest(next_month_start, lit(first_month))
    )
    end_date = coalesce(date_sub("valid_to", 1), lit(last_month))
    month_offsets = sequence(
        lit(0),
        floor(months_between(trunc(end_date, "month"), "valid_from")).cast("int"),
    )
    return (
        intervals.filter(col("state") == "open")
        .withColumn("months", explode(month_offsets))
        .select(
            add_months("valid_from", "months").alias("date"),
            "repo",
            explode_outer("names").alias("label"),
        )
        .groupBy("date", "label")
        .agg(
            count("*").alias("open_issues"),
            count_distinct("repo").alias("repositories"),
        )
    )


def count_open_issues_by_age(
    docs: DataFrame, cutoff: datetime, stale_after_days: int = 30
) -> DataFrame:
    """Count issues open as of the cutoff by repository and age bucket, with stale and unanswered counts."""
    revisions = docs.filter(col("updated_at") <= moment(cutoff))
    issues = entities.get_latest_revisions(
        revisions, "repo", "state", "comments", "created_at"
    )
    return (
        issues.filter(col("state") == "open")
        .groupBy(
            "repo",
            _age_bucket(datediff(lit(cutoff.date()), day_of("created_at"))).alias(
                "age_band"
            ),
        )
        .agg(
            count("*").alias("issues"),
            count_if(
                col("updated_at") < moment(cutoff - timedelta(days=stale_after_days))
            ).alias("stale"),
            count_if(col("comments") == 0).alias("unanswered"),
            F.min(struct("created_at", "id"))["id"].alias("oldest_id"),
        )
    )


def compute_close_times(docs: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Return the time to close in ``hours`` for each currently closed issue, along with the requested columns."""
    issues = entities.get_latest_revisions(
        docs, "state", "created_at", "closed_at", *names, **columns
    )
    closed_issues = issues.filter(
        (col("state") == "closed") & (col("closed_at") >= col("created_at"))
    )
    return closed_issues.withColumn(
        "hours", hours_between(col("created_at"), col("closed_at"))
    )


def close_time_summary(docs: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of issue close time in hours for each repository."""
    return (
        rank_values(compute_close_times(docs, "repo"), ["repo"], "hours", chunk_width=1)
        .groupBy("repo")
        .agg(
            F.sum("copies").alias("issues"),
            (F.sum(col("hours") * col("copies")) / F.sum("copies")).alias("mean_hours"),
            *(
                exact_percentile("hours", quantile).alias(name)
                for name, quantile in CLOSE_TIME_PERCENTILES.items()
            ),
        )
    )


def _age_bucket(age_days: Column) -> Column:
    return coalesce(
        *(
            when(age_days <= max_days, bucket)
            for bucket, max_days in AGE_BUCKETS.items()
        ),
        lit(OLDEST_AGE_BUCKET),
    )
