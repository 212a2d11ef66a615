"""Reporting periods and strict timestamp parsing.

Timestamps are wall-clock times (``timestamp_ntz``), so nothing here depends on the session time zone.
"""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z"


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def has_day(self, date_col: str) -> Column:
        return F.col(date_col).between(self.first, self.last)

    def has_time(self, time_col: str) -> Column:
        """Check whether the timestamp is in the period. Avoids a date cast to allow predicate pushdown."""
        return (F.col(time_col) >= start_of_day(self.first)) & (
            F.col(time_col) < start_of_next_day(self.last)
        )


def rolling_months(today: date, months: int) -> Period:
    """Return the period covering the previous ``months`` full months plus the current month to date."""
    return Period(shift_months(today.replace(day=1), -months), today)


def shift_months(day: date, months: int) -> date:
    """Shift a date by ``months``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_period(day: date) -> Period:
    return Period(
        day.replace(day=1), day.replace(day=calendar.monthrange(day.year, day.month)[1])
    )


def start_of_day(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def start_of_next_day(day: date) -> Column:
    """Return midnight at the start of the following day."""
    return start_of_day(day) + F.lit(timedelta(days=1))


def day_of(time_col: str) -> Column:
    return F.col(time_col).cast("date")


def month_of(col_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(day_of(col_name), "month")


def months_apart(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def descending_time_key(time_col: str) -> Column:
    """Return a key that, sorted ascending, orders timestamps descending with nulls first."""
    return start_of_day(date(1970, 1, 1)) - F.col(time_col)


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if it is invalid."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_typed_time(text: Column) -> Column:
    """Like ``parse_time``, but also parse manually entered dd-MM-yyyy dates as midnight."""
    return parse_time(
        F.regexp_replace(text, DAY_FIRST_DATE_PATTERN, "$3-$2-$1 00:00:00")
    )
