"""Timezone-naive date and timestamp helpers, independent of the session time zone and the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, floor, lit, substring, trunc, when

LOOKBACK_DAYS = 3

_EPOCH = datetime(1970, 1, 1)
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"


def as_datetime(value: date | datetime) -> datetime:
    """Convert a date to a datetime at midnight. Datetimes are returned unchanged."""
    return value if isinstance(value, datetime) else datetime.combine(value, time.min)


def moment(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(as_datetime(value).isoformat()).cast("timestamp_ntz")


def leading_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` prefix. Return null if it is missing or invalid."""
    return when(text.rlike(_DATE), substring(text, 1, 10).try_cast("date"))


def leading_timestamp(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS`` prefix. Return null if it is missing or invalid. UTC offsets are ignored."""
    return when(
        text.rlike(_DATE + r"T\d\d:\d\d:\d\d"),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def day_of(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def month_of(col_name: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(day_of(col_name), "month")


def ceil_to_date(timestamp: Column) -> Column:
    """Round a timestamp up to a date. A timestamp exactly at midnight keeps its date."""
    day = timestamp.cast("date")
    return when(timestamp == day.cast("timestamp_ntz"), day).otherwise(date_add(day, 1))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 3600


def time_bucket(timestamp: Column, bucket_seconds: int = 3600) -> Column:
    """Return the index of the fixed-width bucket (one hour by default) that contains the timestamp."""
    return floor((timestamp - moment(date.min)).cast("bigint") / bucket_seconds)


def descending_time_key(col_name: str) -> Column:
    """Build a sort key whose ascending order matches the timestamp column's descending order."""
    return moment(_EPOCH) - col(col_name)


@dataclass(frozen=True)
class TimeWindow:
    """A time interval with inclusive bounds."""

    start: datetime
    end: datetime

    @classmethod
    def resolve(
        cls,
        now: datetime,
        since: date | None = None,
        until: date | None = None,
        num_days: int | None = None,
    ) -> TimeWindow:
        """Resolve a collection window from optional bounds.

        The default window runs from midnight three days ago until ``now``. A non-zero ``num_days`` overrides
        both bounds and selects that many full days, ending at the start of today.
        """
        midnight = as_datetime(now.date())
        if num_days:
            return cls(midnight - timedelta(days=num_days), midnight)
        return cls(
            as_datetime(since or midnight - timedelta(days=LOOKBACK_DAYS)),
            as_datetime(until or now),
        )

    def contains(self, timestamp: Column) -> Column:
        """Check whether a timestamp falls within the window."""
        return timestamp.between(moment(self.start), moment(self.end))


@dataclass(frozen=True)
class DateRange:
    """A date range with inclusive bounds."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the dates from {self.first} to {self.last} run backwards"
            )

    @classmethod
    def ending(cls, end_date: date, num_days: int = LOOKBACK_DAYS) -> DateRange:
        """Create a range covering ``end_date`` and the preceding ``num_days`` days."""
        return cls(end_date - timedelta(days=num_days), end_date)

    def contains(self, day: Column) -> Column:
        """Check whether a date falls within the range."""
        return day.between(lit(self.first), lit(self.last))

    def days(self) -> list[date]:
        """Return every date in the range."""
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]
