"""Point-in-time issue snapshots, rebuilt from the revision history.

A date's snapshot holds each issue's latest revision at or before 00:00 on that date. A change at 09:00
therefore first appears the next day, and a closed issue remains in every later snapshot.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from forgelens.entities import state_counts
from forgelens.functions.times import (
    LOOKBACK_DAYS,
    DateRange,
    ceil_to_date,
    moment,
    descending_time_key,
)
from forgelens.operators.keys import first_per_key
from forgelens.sources.store import Store, Table
from forgelens.warehouse.tables import DAILY_ISSUES, ISSUES

log = logging.getLogger(__name__)

# The corrections applied by the most recent repair.
CORRECTIONS = Table("daily_issue_corrections")


def compute_validity_intervals(revisions: DataFrame, valid_from: Column) -> DataFrame:
    """Return the revisions that appear in a snapshot, each with its ``[valid_from, valid_to)`` interval.

    ``valid_from`` is the first snapshot date that could include a revision; a null ``valid_to`` is open-ended.
    Revisions are first deduplicated to the latest per issue and ``valid_from``, which limits the window to one
    row per date. The same step resolves duplicate deliveries if there is a ``fetched_at`` column.
    """
    order = [
        descending_time_key("updated_at"),
        *(["fetched_at"] if "fetched_at" in revisions.columns else []),
    ]
    latest = first_per_key(
        revisions.withColumn("valid_from", valid_from), ["id", "valid_from"], order
    )
    return latest.withColumn(
        "valid_to",
        lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")),
    )


def compute_daily_intervals(revisions: DataFrame, dates: DateRange) -> DataFrame:
    """Apply `compute_validity_intervals` for daily snapshots over the date range."""
    eligible = revisions.filter(col("updated_at") <= moment(dates.last))
    return compute_validity_intervals(
        eligible, greatest(ceil_to_date(col("updated_at")), lit(dates.first))
    )


def build_daily_snapshots(
    revisions: DataFrame, dates: DateRange, existing: DataFrame | None = None
) -> DataFrame:
    """Build the daily_issues rows for the date range in a single pass over the revisions.

    Rows whose key is already in ``existing`` are excluded. The exclusion is applied per revision, before
    it is exploded into one row per date.
    """
    intervals = compute_daily_intervals(
        revisions.select(*(name for name in DAILY_ISSUES.columns if name != "date")),
        dates,
    )
    last_date = coalesce(date_sub("valid_to", 1), lit(dates.last))
    days = sequence(unix_date("valid_from"), unix_date(last_date))
    if existing is not None:
        by_revision = existing.filter(dates.contains(col("date"))).groupBy(
            "id", "updated_at"
        )
        existing_days = by_revision.agg(
            collect_list(unix_date("date")).alias("present")
        )
        intervals = intervals.join(existing_days, ["id", "updated_at"], "left")
        days = when(isnull("present"), days).otherwise(array_except(days, "present"))
    snapshots = intervals.withColumn("day", explode(days)).withColumn(
        "date", date_from_unix_date("day")
    )
    return snapshots.select(*DAILY_ISSUES.columns)


def store_daily_snapshots(
    warehouse: Store, today: date, num_days: int = LOOKBACK_DAYS
) -> dict[date, int]:
    """Insert snapshots for ``today`` and the previous ``num_days`` days, and return the inserted row count per date.

    Existing rows are never updated, so a late-arriving revision adds a second row for dates that were
    already loaded. `repair_daily_snapshots` removes the superseded rows.
    """
    dates = DateRange.ending(today, num_days)
    with warehouse.transaction() as store:
        existing = store.read(DAILY_ISSUES, partitions=dates.days())
        result = store.append(
            DAILY_ISSUES, build_daily_snapshots(store.read(ISSUES), dates, existing)
        )
    inserted_counts = dict.fromkeys(dates.days(), 0)
    inserted_counts.update(result.read().groupBy("date").count().collect())
    for day, row_count in inserted_counts.items():
        log.info("inserted %d snapshot rows for %s", row_count, day)
    return inserted_counts


def count_issue_states(snapshots: DataFrame) -> DataFrame:
    """Count open and closed issues per date and repository, ignoring rows superseded by late-arriving revisions."""
    states = snapshots.select("id", "date", "updated_at", "repo", "state")
    latest = first_per_key(states, ["id", "date"], [descending_time_key("updated_at")])
    return latest.groupBy("date", "repo").agg(*state_counts())


def find_snapshot_corrections(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming snapshot rows to upsert: those that are new or newer for their issue and date.

    Adds ``action`` (``insert`` or ``replace``), ``old_updated_at`` and ``old_state``. If late-arriving
    revisions left several rows for a date, the comparison uses the oldest.
    """
    old = existing.selectExpr(
        "id", "date", "updated_at AS old_updated_at", "state AS old_state"
    )
    is_new = isnull("old_updated_at")
    newer = incoming.join(old, ["id", "date"], "left").filter(
        is_new | (col("updated_at") > col("old_updated_at"))
    )
    corrections = first_per_key(newer, ["id", "date"], ["old_updated_at"])
    return corrections.withColumn("action", when(is_new, "insert").otherwise("replace"))


def repair_daily_snapshots(warehouse: Store, dates: DateRange) -> DataFrame:
    """Reconcile the stored snapshots in the date range with a full rebuild, and return the corrections.

    Only the date partitions that need a correction are rewritten.
    """
    with warehouse.transaction() as store:
        existing = store.read(DAILY_ISSUES, partitions=dates.days())
        pending = find_snapshot_corrections(
            existing, build_daily_snapshots(store.read(ISSUES), dates)
        )
        result = store.replace(
            CORRECTIONS, pending, dates=collect_set(col("date").cast("string"))
        )
        corrections = result.read()
        if result.rows:
            affected = existing.filter(
                col("date").cast("string").isin(result.measures["dates"])
            )
            unchanged = affected.join(corrections, ["id", "date"], "left_anti")
            store.replace_partitions(
                DAILY_ISSUES,
                unchanged.unionByName(corrections.select(*DAILY_ISSUES.columns)),
            )
    log.info(
        "made %d corrections on %d dates", result.rows, len(result.measures["dates"])
    )
    return corrections


def add_opening_revisions(revisions: DataFrame) -> DataFrame:
    """Add, for each closed revision, a ``derived`` copy that is open as of the issue's creation.

    The copy keeps the closed revision's other values, and ``observed_at`` holds that revision's ``updated_at``.
    """
    is_derived = col("derived")
    derived_flags = when(col("state") == "closed", lit([False, True])).otherwise(
        lit([False])
    )
    return revisions.withColumn("derived", explode(derived_flags)).withColumns(
        {
            "observed_at": col("updated_at"),
            "updated_at": when(is_derived, col("created_at")).otherwise(
                col("updated_at")
            ),
            "state": when(is_derived, "open").otherwise(col("state")),
        }
    )


def state_as_of(revisions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each issue's latest observed or derived revision as of the cutoff, preferring observed ones on ties."""
    eligible = add_opening_revisions(revisions).filter(
        col("updated_at") <= moment(cutoff)
    )
    latest = first_per_key(
        eligible, ["id"], [descending_time_key("updated_at"), "derived", "observed_at"]
    )
    return latest.drop("observed_at")
