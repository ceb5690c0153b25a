"""Lease list and lease expiration reports, with unit and tenant details."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import alias_columns
from leaseframe.functions.numbers import round_half_even
from leaseframe.functions.tenure import is_binding
from leaseframe.operators.estate import PROPERTY_NAME_KEYS, units_in_scope, with_tenant
from leaseframe.operators.space import with_property_share
from leaseframe.reports.base import LineReport, shared_rows
from leaseframe.selection import TextFilter, matches_filter
from leaseframe.sources.portfolio import Portfolio

_OUTPUT_COLUMNS = (
    *PROPERTY_NAME_KEYS,
    "property_id",
    "unit_id",
    "unit_name",
    "city",
    "lease_id",
    "lease_name",
    "status",
    "tenant_name",
)


def _build_register(
    portfolio: Portfolio, units_df: DataFrame, condition: Column
) -> DataFrame:
    """Join `units_df` to binding leases that have a tenant and meet `condition`, keeping duplicate lease-unit rows."""
    leases_df = with_tenant(
        portfolio.leases.filter(is_binding() & condition), portfolio
    )
    return portfolio.lease_units.join(leases_df, "lease_id").join(units_df, "unit_id")


def _percent_of_property() -> Column:
    return round_half_even(F.try_divide(F.col("area") * 100, "property_area"), 2)


@dataclass(frozen=True)
class LeaseList(LineReport):
    """All non-canceled leases with their units, tenant and dates. The property is taken from the unit."""

    SECTIONS = ("detail", "counts")

    statuses: TextFilter = None

    def lines(self) -> DataFrame:
        """Return one report row per lease-unit row."""
        register_df = _build_register(
            self.portfolio,
            units_in_scope(self.portfolio, self.scope),
            matches_filter("status", self.statuses),
        )
        return register_df.selectExpr(
            *_OUTPUT_COLUMNS,
            "lease_start",
            "lease_end",
            "base_area AS total_square_footage",
        )

    def counts(self) -> DataFrame:
        """Count distinct names (not IDs) per company and status. The row with a null status is the company total."""
        company = F.col("company_relation_id")
        status = F.col("status")
        name_cols = ("property_name", "tenant_name", "unit_name", "lease_name")
        grouped = self.lines().groupingSets(
            [[company, status], [company]], company, status
        )
        return grouped.agg(
            *(F.count_distinct(name).alias(f"{name}s") for name in name_cols)
        )


@dataclass(frozen=True)
class LeaseExpirations(LineReport):
    """Leased area that expires between `start` and `end` (inclusive), as a share of its property's base area."""

    SECTIONS = ("detail", "schedule")

    start: date
    end: date
    statuses: TextFilter = None

    def lines(self) -> DataFrame:
        """Return one report row per lease-unit row."""
        return self._expiring.withColumn("pct_of_property", _percent_of_property())

    def schedule(self) -> DataFrame:
        """Return subtotals per property name and year.

        If several properties share a name, the area of the one with the lowest ID is used as the denominator.
        """
        subtotals_df = self._expiring.groupBy(*PROPERTY_NAME_KEYS, "end_year").agg(
            *alias_columns(
                report_rows=F.count("*"),
                area=F.sum("area"),
                property_area=F.min_by("property_area", "property_id"),
            )
        )
        return subtotals_df.withColumn("pct_of_property", _percent_of_property()).drop(
            "property_area"
        )

    @shared_rows
    def _expiring(self) -> DataFrame:
        unit_areas_df = self.portfolio.units.withColumnRenamed("base_area", "area")
        units_df = with_property_share(unit_areas_df, self.portfolio, self.scope)
        is_expiring = F.col("lease_end").between(self.start, self.end) & matches_filter(
            "status", self.statuses
        )
        register_df = _build_register(self.portfolio, units_df, is_expiring)
        return register_df.selectExpr(
            *_OUTPUT_COLUMNS,
            "lease_end",
            "year(lease_end) AS end_year",
            "area",
            "property_area",
        )
