"""UTC date and month helpers that are independent of the session time zone.

Month iteration and arithmetic use month numbers: consecutive integers defined as
``year * 12 + month - 1``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_seconds_to_date(F.unix_seconds(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_midnight(date_col: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def month_number(date_col: Column | str) -> Column:
    """Convert a date column to a month number."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_num: Column) -> Column:
    """Convert a month number to the first day of that month."""
    return F.add_months(F.lit(date(2000, 1, 1)), month_num - 2000 * 12)


def date_to_month_number(day: date) -> int:
    """Convert a Python date to a month number."""
    return day.year * 12 + day.month - 1


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(date_to_month_number(day) + month_offset, 12)
    return date(year, month + 1, 1)


def in_trailing_months(month: Column | str, as_of: date, num_months: int) -> Column:
    """Check whether a month is in the trailing ``num_months``, including the ``as_of`` month."""
    month = F.col(month) if isinstance(month, str) else month
    return month.between(first_of_month(as_of, 1 - num_months), as_of)


@dataclass(frozen=True)
class MonthRange:
    """Inclusive range of month numbers; empty if ``last`` is less than ``first``."""

    first: int
    last: int

    def __bool__(self) -> bool:
        return self.first <= self.last

    def holds_month(self, first_day: Column) -> Column:
        return first_day.between(
            month_start(F.lit(self.first)), month_start(F.lit(self.last))
        )

    def holds_instant(self, timestamp: Column) -> Column:
        """Return a simple timestamp range predicate that can be pushed down to the file scan."""
        start, end = (
            utc_midnight(month_start(F.lit(n))) for n in (self.first, self.last + 1)
        )
        return (timestamp >= start) & (timestamp < end)
