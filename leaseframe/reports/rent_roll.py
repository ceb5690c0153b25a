"""Summarized rent roll: the tenant, area and rent of each unit as of a given date."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName, carried, alias_columns
from leaseframe.functions.numbers import ratio_or_zero
from leaseframe.functions.tenure import occupancy_label, is_reported_occupied
from leaseframe.operators import space
from leaseframe.operators.charges import BILLED_AMOUNTS, CONVERTED_AMOUNTS, with_charges
from leaseframe.operators.deposits import deposit_held_on_unit, with_deposits
from leaseframe.operators.estate import (
    PROPERTY_NAME_KEYS,
    lease_units_in_force,
    with_property,
    with_tenant,
)
from leaseframe.reports.base import LineReport, shared_rows
from leaseframe.selection import FlagFilter, TextFilter, matches_filter

_SUMMARY_AMOUNTS = ("monthly_rent", "monthly_other", *BILLED_AMOUNTS)


@dataclass(frozen=True)
class RentRoll(LineReport):
    """Rent roll with one row per unit and in-force lease, plus one row per vacant unit.

    The floor plan filter is applied before area shares are computed, and the unit feed status filter after. A unit
    whose leases are all filtered out is reported as vacant. A lease's charges are counted once per distinct move-in
    date on the unit, unless `count_charges_once` is set.
    """

    SECTIONS = ("detail", "summary", "property_totals", "key_figures", "unit_rents")

    as_of: date
    floor_plans: TextFilter = None
    month_to_month: FlagFilter = None
    ignore_end_date: bool = False
    unit_statuses: TextFilter = (space.ACTIVE_STATUS,)
    count_charges_once: bool = False

    def lines(self) -> DataFrame:
        """Return the tenant, dates, area shares, charges and deposits for each unit and lease."""
        df = self._shown_rows(with_deposits(self._charged, self.portfolio, self.scope))
        return df.withColumn("deposit_held", deposit_held_on_unit()).select(
            *PROPERTY_NAME_KEYS,
            "property_id",
            "unit_id",
            "unit_name",
            "floor_plan",
            "lease_id",
            "tenant_name",
            "occupancy",
            "lease_created_at",
            "lease_start",
            "lease_end",
            "area",
            "allocated_area",
            "pct_of_property",
            "allocated_pct",
            *CONVERTED_AMOUNTS,
            "rent_psf",
            "other_psf",
            "has_deposit",
            "refundable",
            "deposit_held",
        )

    def order(self) -> list[ColumnOrName]:
        return ["property_name", "unit_name", "unit_id", "lease_id"]

    def summary(self) -> DataFrame:
        """Aggregate totals by property, unit name and floor plan. Only current leases count toward occupied area."""
        return (
            self._unit_totals()
            .groupBy("property_id", "unit_name", "floor_plan")
            .agg(
                *carried(*PROPERTY_NAME_KEYS),
                *alias_columns(
                    units=F.count("*"),
                    area=F.sum("area"),
                    occupied_area=F.sum("current_area"),
                ),
                *(F.sum(name).alias(name) for name in _SUMMARY_AMOUNTS),
            )
        )

    def property_totals(self) -> DataFrame:
        """Aggregate footer totals by property name.

        `rent_psf` is an area-weighted average in which a shared unit is counted once per lease.
        """
        is_occupied = is_reported_occupied()
        count_aggs = alias_columns(
            tenants=F.count_distinct(F.when(is_occupied, F.col("tenant_name"))),
            unit_names=F.count_distinct("unit_name"),
            vacancies=F.count_if(~is_occupied),
        )
        sum_aggs = (
            F.sum(name).alias(name)
            for name in (*CONVERTED_AMOUNTS, "allocated_area", "allocated_pct")
        )
        rent_psf = F.expr("try_divide(sum(rent_psf * area), sum(area)) AS rent_psf")
        return (
            self._shown_rows(self._charged)
            .groupBy(*PROPERTY_NAME_KEYS)
            .agg(*count_aggs, *sum_aggs, rent_psf)
        )

    def key_figures(self) -> DataFrame:
        """Aggregate units, occupancy and monthly income by company. Only current leases count toward occupied area."""
        return (
            self._unit_totals()
            .groupBy("company_relation_id")
            .agg(
                *space.occupancy_aggs(),
                *(F.sum(name).alias(name) for name in _SUMMARY_AMOUNTS),
            )
            .withColumnRenamed("current_area", "occupied_area")
        )

    def unit_rents(self) -> DataFrame:
        """Return a basic rent roll that requires neither feed: area, annual charges and share of selected property area."""
        return self._rows_of(self._units_with_shares).select(
            "company_relation_id",
            "property_id",
            "unit_id",
            "lease_id",
            "area",
            "annual_rent",
            "annual_other",
            "pct_of_property",
        )

    def tenancies(self) -> DataFrame:
        """Return one row per selected unit and in-force lease, with the unit, lease and charge columns."""
        return self._charged.join(self._units, "unit_id")

    def tenancies_and_vacancies(self) -> DataFrame:
        """Return `tenancies` plus the vacant units, whose lease and amount columns are null."""
        return self._rows_of(self._units)

    def annual_charges(self) -> DataFrame:
        """Return each selected unit's area and the annual charges per in-force lease (null for vacant units)."""
        df = self.tenancies_and_vacancies()
        return df.select(
            "property_id", "unit_id", "lease_id", "area", "annual_rent", "annual_other"
        )

    @cached_property
    def _measured(self) -> DataFrame:
        return space.units_with_area(self.portfolio, self.as_of).filter(
            matches_filter("floor_plan", self.floor_plans)
        )

    @cached_property
    def _units(self) -> DataFrame:
        return with_property(self._measured, self.portfolio, self.scope)

    @cached_property
    def _units_with_shares(self) -> DataFrame:
        return space.with_property_share(self._measured, self.portfolio, self.scope)

    @shared_rows
    def _held(self) -> DataFrame:
        filter_args = (self.month_to_month, self.ignore_end_date)
        return lease_units_in_force(
            self.portfolio, self.as_of, *filter_args, scope=self.scope
        )

    @shared_rows
    def _charged(self) -> DataFrame:
        multiplier = F.lit(1) if self.count_charges_once else F.col("move_ins")
        with_charges_df = with_charges(
            self._held, self.portfolio, self.as_of, self.scope
        )
        return with_charges_df.withColumns(
            {
                name: F.col(name) * multiplier
                for name in (*CONVERTED_AMOUNTS, *BILLED_AMOUNTS)
            }
        )

    def _rows_of(self, units_df: DataFrame) -> DataFrame:
        return space.join_units_to_leases(
            self.portfolio, space.with_lease_count(units_df, self._held), self._charged
        )

    def _shown(self, units_df: DataFrame) -> DataFrame:
        return space.filter_by_feed_status(
            units_df, self.portfolio, self.unit_statuses, self.scope
        )

    def _shown_rows(self, lease_units_df: DataFrame) -> DataFrame:
        units_df = space.with_allocation(
            self._shown(self._units_with_shares), self._held
        )
        return space.join_units_to_leases(
            self.portfolio,
            units_df,
            with_tenant(lease_units_df, self.portfolio, "left"),
        ).withColumns(
            {
                "occupancy": occupancy_label(is_reported_occupied()),
                "rent_psf": ratio_or_zero("annual_rent", "area"),
                "other_psf": ratio_or_zero("annual_other", "area"),
            }
        )

    def _unit_totals(self) -> DataFrame:
        return space.aggregate_per_unit(
            self._shown(self._units), self._charged, *_SUMMARY_AMOUNTS
        )
