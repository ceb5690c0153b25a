"""The monthly date spine on which projections, budgets and trends are evaluated."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName, as_column
from leaseframe.functions.dates import add_months, months_since


@dataclass(frozen=True)
class MonthSpine:
    """One date per month from `first` through `last`, addressed by zero-based index.

    Each date is the previous one plus a month, so a late day of the month drifts: January 31, February 28, March 28.
    Date predicates are converted to index ranges arithmetically, so no table is ever joined to the spine.
    """

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @cached_property
    def dates(self) -> list[date]:
        """The spine's dates in ascending order."""
        dates = [self.first]
        while (next_date := add_months(dates[-1], 1)) <= self.last:
            dates.append(next_date)
        return dates

    def __len__(self) -> int:
        return len(self.dates)

    def date_at(self, index: ColumnOrName) -> Column:
        """Return the date at `index`, or null if it is out of bounds."""
        date_literals = ", ".join(f"DATE '{day}'" for day in self.dates)
        return F.get(F.expr(f"array({date_literals})"), as_column(index))

    def month_of(self, day: ColumnOrName) -> Column:
        """Return the index of the calendar month containing `day`, which may be out of bounds."""
        return months_since(self.first, day)

    def first_from(self, day: ColumnOrName) -> Column:
        """Return the index of the first date on or after `day`, or the spine's length if none or `day` is null."""
        month = self.month_of(day)
        index = month + F.when(self.date_at(month) < as_column(day), 1).otherwise(0)
        return F.greatest(F.least(index, F.lit(len(self))), F.lit(0))

    def months(self, anchor: date, count: int) -> list[range]:
        """Return the index ranges of `count` calendar months, starting with the month of `anchor`."""
        start = self._position(anchor.year, anchor.month)
        return [range(index, index + 1) for index in range(start, start + count)]

    def years(self, anchor: date, count: int) -> list[range]:
        """Return the index ranges of `count` calendar years, starting with the year of `anchor`."""
        starts = (self._position(anchor.year + offset, 1) for offset in range(count))
        return [range(start, start + 12) for start in starts]

    def _position(self, year: int, month: int) -> int:
        return (year - self.first.year) * 12 + month - self.first.month
