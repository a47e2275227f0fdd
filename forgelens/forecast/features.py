"""Aggregation of commits into daily time series with lag features.

Only the initial aggregation scans all commits. Later steps have one row per day and series, so their window
partitions are bounded by the number of days.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    flatten,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    weekday,
    when,
)

from forgelens.analytics.activity import commits_per_day
from forgelens.errors import EmptyInputError
from forgelens.functions.documents import parse_documents, build_string_schema
from forgelens.functions.times import DateRange, day_of, leading_date
from forgelens.session import materialize_with_metrics

log = logging.getLogger(__name__)

LAGS = {lag: f"commit_count_lag{lag}" for lag in (1, 2, 7, 30)}

# The most recent 10% of a series' days, rounded up, form the holdout set.
HOLDOUT_DIVISOR = 10

SECONDS_PER_DAY = 86_400

_COMMITTED_AT = "commit.committer.date"


@dataclass(frozen=True)
class DailySeries:
    """Daily commit record counts across all repositories, including duplicates and omitting days with no commits.

    ``rows`` has the columns added by `with_features` and `with_holdout`. ``skipped`` counts rows with no valid date.
    """

    rows: DataFrame
    days: int
    skipped: int

    @classmethod
    def of_documents(cls, docs: DataFrame) -> DailySeries:
        """Build the series from typed commit documents."""
        return cls._of_dates(docs.select(day_of(_COMMITTED_AT).alias("commit_date")))

    @classmethod
    def of_lines(cls, lines: DataFrame) -> DailySeries:
        """Build the series from a raw commit feed."""
        parsed = parse_documents(
            lines.filter(isnotnull("data")), build_string_schema([_COMMITTED_AT])
        )
        return cls._of_dates(
            parsed.select(
                leading_date(col(f"doc.{_COMMITTED_AT}")).alias("commit_date")
            )
        )

    @classmethod
    def _of_dates(cls, dates: DataFrame) -> DailySeries:
        counts, metrics = materialize_with_metrics(
            dates.groupBy("commit_date").agg(count("*").alias("commit_count")),
            days=count("commit_date"),
            skipped=coalesce(
                F.sum(when(isnull("commit_date"), col("commit_count"))), lit(0)
            ),
        )
        log.info(
            "counted commits on %(days)d days and skipped %(skipped)d rows without a date",
            metrics,
        )
        return cls(with_holdout(with_features(counts.dropna().coalesce(1))), **metrics)

    @property
    def holdout_days(self) -> int:
        """Number of most recent days in the holdout set."""
        return math.ceil(self.days / HOLDOUT_DIVISOR)

    def require_days(self) -> DailySeries:
        """Return this series, or raise `EmptyInputError` if it is empty."""
        if not self.days:
            raise EmptyInputError(
                f"there are no dated commits ({self.skipped} rows were skipped)"
            )
        return self


def with_features(counts: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Add the weekday ``dow`` (Monday is 0), the row-based lag features in `LAGS`, and ``commit_epoch``."""
    date_window = Window.partitionBy(*series_keys).orderBy("commit_date")
    return counts.withColumns(
        {
            "dow": weekday("commit_date"),
            **{
                name: F.lag("commit_count", lag).over(date_window).cast("double")
                for lag, name in LAGS.items()
            },
            "commit_epoch": unix_date("commit_date").cast("double") * SECONDS_PER_DAY,
        }
    )


def with_holdout(counts: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``day_number``, the series' ``train_days``, and an ``is_test`` flag for the holdout days."""
    series_window = Window.partitionBy(*series_keys)
    total_days = count("*").over(series_window)
    numbered = counts.withColumns(
        {
            "day_number": row_number().over(series_window.orderBy("commit_date")),
            "train_days": total_days - ceil(total_days / HOLDOUT_DIVISOR),
        }
    )
    return numbered.withColumn("is_test", col("day_number") > col("train_days"))


def calendar_features(docs: DataFrame, date_range: DateRange) -> DataFrame:
    """Build zero-filled daily features per repository from its first commit on, so that lags are in calendar days.

    Most days have no commits. Each repository's series is therefore built as one dense array and lags
    are looked up by index, which avoids sorting the many zero-filled rows.
    """
    counts = commits_per_day(docs).filter(date_range.contains(col("day")))
    next_active_day = lead("day").over(Window.partitionBy("repo").orderBy("day"))
    gap_days = datediff(
        coalesce(date_sub(next_active_day, 1), lit(date_range.last)), "day"
    )
    padded_counts = concat(
        array("commits"), array_repeat(lit(0).cast("bigint"), gap_days)
    )
    dense_series = (
        counts.withColumn("stretch", padded_counts)
        .groupBy("repo")
        .agg(
            F.min("day").alias("first_day"),
            flatten(
                sort_array(collect_list(struct("day", "stretch")))["stretch"]
            ).alias("calendar"),
        )
    )
    offset = col("offset")
    return dense_series.select(
        "*", posexplode("calendar").alias("offset", "commit_count")
    ).select(
        "repo",
        date_add("first_day", offset).alias("commit_date"),
        "commit_count",
        weekday(date_add("first_day", offset)).alias("dow"),
        *(
            get("calendar", offset - lag).cast("double").alias(name)
            for lag, name in LAGS.items()
        ),
    )
