"""Projected revenue: prorated billing for signed leases, by month and calendar year."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName, numbered_column_names
from leaseframe.functions.dates import add_months, month_label
from leaseframe.operators.estate import PROPERTY_NAME_KEYS, with_tenant
from leaseframe.operators.schedule import BillingProjection
from leaseframe.operators.spans import period_total_aggs
from leaseframe.reports.base import LineReport, shared_rows
from leaseframe.selection import FlagFilter, TextFilter

# Grouping uses names rather than IDs, so leases that match on all of these columns are merged into one row.
LEASE_LABEL_COLUMNS = [
    *PROPERTY_NAME_KEYS,
    "lease_name",
    "lease_start",
    "lease_end",
    "tenant_name",
]


@dataclass(frozen=True)
class _RevenueReport(LineReport):
    """Base report for revenue from `start` through `end` on leases with a tenant. Periods with no revenue are 0."""

    start: date
    end: date
    items: TextFilter = None
    statuses: TextFilter = None
    month_to_month: FlagFilter = None
    ignore_end_date: bool = False

    @cached_property
    def _projection(self) -> BillingProjection:
        filter_args = (
            self.scope,
            self.items,
            self.statuses,
            self.month_to_month,
            self.ignore_end_date,
        )
        return BillingProjection(self.portfolio, self.start, self.end, *filter_args)

    def _pivoted(self, periods: Mapping[str, range], *keys: str) -> DataFrame:
        """Pivot revenue into one column per period, pre-aggregating by ID so the name joins shuffle fewer rows."""
        return (
            self._projection.revenue_runs()
            .groupBy("property_id", "lease_id", *keys)
            .agg(*period_total_aggs("revenue", periods))
            .join(with_tenant(self.portfolio.leases, self.portfolio), "lease_id")
            .join(self.portfolio.properties, "property_id")
            .groupBy(*LEASE_LABEL_COLUMNS, *keys)
            .agg(*(F.sum(name).alias(name) for name in periods))
        )

    def _years(self, count: int) -> dict[str, range]:
        return dict(
            zip(
                numbered_column_names("year", count),
                self._projection.spine.years(self.start, count),
            )
        )

    def _year_labels(self, count: int) -> dict[str, Column]:
        return {
            f"{name}_name": F.lit(self.start.year + offset)
            for offset, name in enumerate(numbered_column_names("year", count))
        }


@dataclass(frozen=True)
class ProjectedRevenue(_RevenueReport):
    """Revenue per lease and item for the twelve months and the three calendar years from `start`."""

    def lines(self) -> DataFrame:
        """Return revenue per lease and item, with period labels in the `_name` columns."""
        months = dict(
            zip(
                numbered_column_names("month", 12),
                self._projection.spine.months(self.start, 12),
            )
        )
        labels = {
            f"{name}_name": month_label(add_months(self.start, offset), "MMM, yy")
            for offset, name in enumerate(months)
        }
        return self._pivoted(months | self._years(3), "item_id").withColumns(
            labels | self._year_labels(3)
        )

    def order(self) -> list[ColumnOrName]:
        return ["item_id", "lease_name", "lease_end"]


@dataclass(frozen=True)
class FiveYearRevenue(_RevenueReport):
    """Revenue per lease for the first month and the five calendar years from `start`."""

    SECTIONS = ("detail", "property_totals")

    def lines(self) -> DataFrame:
        """Return revenue per lease, with period labels in the `_name` columns."""
        labels = {
            "first_month_name": month_label(self.start, "MMM, yyyy")
        } | self._year_labels(5)
        return self._revenue.withColumns(labels)

    def order(self) -> list[ColumnOrName]:
        return ["property_name", "lease_name", "lease_end"]

    def property_totals(self) -> DataFrame:
        """Aggregate footer totals by property name."""
        sum_aggs = (
            F.sum(name).alias(name)
            for name in (
                "first_month",
                *numbered_column_names("year", 5),
                "five_year_total",
            )
        )
        return self._revenue.groupBy(*PROPERTY_NAME_KEYS).agg(
            F.count("*").alias("report_rows"), *sum_aggs
        )

    @shared_rows
    def _revenue(self) -> DataFrame:
        [first_month] = self._projection.spine.months(self.start, 1)
        years = self._years(5)
        pivoted_df = self._pivoted({"first_month": first_month} | years)
        return pivoted_df.withColumn("five_year_total", F.expr(" + ".join(years)))
