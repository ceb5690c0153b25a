"""Reporting periods for the standard reports, all derived from a single reporting date."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from leaseframe.functions.dates import ONE_DAY, add_months, year_end, year_start

# Day of the month by which tenants must report the previous month's sales.
_SALES_DUE_DAY = 15


class Period(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date


@dataclass(frozen=True)
class ReportingCalendar:
    """Reporting periods relative to the reporting date `as_of`."""

    as_of: date

    @property
    def sales_due(self) -> date:
        """The due date for tenant sales figures in the reporting month."""
        return self.as_of.replace(day=_SALES_DUE_DAY)

    @property
    def this_month(self) -> Period:
        """The calendar month containing the reporting date."""
        return ReportingCalendar(self.as_of.replace(day=1)).coming_months(1)

    @property
    def this_year(self) -> Period:
        """The calendar year containing the reporting date."""
        return self.latest_years(1)

    def latest_years(self, count: int) -> Period:
        """Return the `count` calendar years up to and including the reporting year."""
        return Period(year_start(self.as_of, 1 - count), year_end(self.as_of))

    def next_years(self, count: int) -> Period:
        """Return the `count` calendar years after the reporting year."""
        return Period(year_start(self.as_of, 1), year_end(self.as_of, count))

    def past_months(self, count: int) -> Period:
        """Return the `count` months ending the day before the reporting date."""
        return Period(add_months(self.as_of, -count), self.as_of - ONE_DAY)

    def closed_months(self, count: int) -> Period:
        """Return the `count` full calendar months before the reporting month."""
        return ReportingCalendar(self.as_of.replace(day=1)).past_months(count)

    def coming_months(self, count: int) -> Period:
        """Return the `count` months starting on the reporting date."""
        return Period(self.as_of, add_months(self.as_of, count) - ONE_DAY)


# The month-end close that the standard queries report on when no calendar is passed.
DEFAULT_CALENDAR = ReportingCalendar(date(2025, 7, 1))
