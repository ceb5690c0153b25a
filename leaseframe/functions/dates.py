"""Date arithmetic for report parameters and date columns."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName

ONE_DAY = timedelta(days=1)
DAYS_PER_YEAR = 365.25


def add_months(day: date, months: int) -> date:
    """Shift a date forward or back by `months`, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def year_start(day: date, year_offset: int = 0) -> date:
    """Return January 1 of the date's year, shifted by `year_offset` years."""
    return date(day.year + year_offset, 1, 1)


def year_end(day: date, year_offset: int = 0) -> date:
    """Return December 31 of the date's year, shifted by `year_offset` years."""
    return date(day.year + year_offset, 12, 31)


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching Spark's `unix_date`."""
    return (day - date(1970, 1, 1)).days


def days_in_month(day: ColumnOrName) -> Column:
    """Return the number of days in the date's month."""
    return F.dayofmonth(F.last_day(day))


def months_since(anchor: date, day: ColumnOrName) -> Column:
    """Return the calendar months from `anchor` to `day`: 0 for the same month, negative for earlier months."""
    return F.year(day) * 12 + F.month(day) - (anchor.year * 12 + anchor.month)


def month_label(day: date, pattern: str) -> Column:
    """Format a date literal with a Spark datetime pattern. Month names are English regardless of locale."""
    return F.expr(f"date_format(DATE '{day}', '{pattern}')")
