"""Tests for reporting periods when the as-of date is not the first of a month."""

from leaseframe.plans.calendar import ReportingCalendar
from leaseframe.queries.month_end import sales_reporting_gaps
from tests.building import day
from tests.comparing import values

LEAP_DAY = ReportingCalendar(day("2024-02-29"))


def test_period_bounds_are_clamped_to_month_length():
    assert LEAP_DAY.past_months(12) == (day("2023-02-28"), day("2024-02-28"))
    assert LEAP_DAY.closed_months(12) == (day("2023-02-01"), day("2024-01-31"))
    assert LEAP_DAY.coming_months(12) == (day("2024-02-29"), day("2025-02-27"))
    assert LEAP_DAY.next_years(5) == (day("2025-01-01"), day("2029-12-31"))


def test_sales_reporting_gaps_exclude_current_month(spark, export):
    export.lease(1, rent_percentages=[{"overage_start_date": day("2023-11-15")}])
    gaps_df = sales_reporting_gaps(spark, export.write(), LEAP_DAY)
    assert values(gaps_df, "first_month", "last_month") == [
        (day("2023-12-01"), day("2024-01-01"))
    ]
