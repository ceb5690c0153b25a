"""Rent roll showing each scheduled base-rent step alongside the current rent."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName, is_true
from leaseframe.functions.tenure import (
    occupancy_label,
    is_reported_occupied,
    occupancy_start_date,
)
from leaseframe.functions.text import natural_key
from leaseframe.operators import estate, space
from leaseframe.operators.charges import (
    future_rent_steps,
    count_rent_steps,
    unconverted_psf_columns,
    with_charges,
)
from leaseframe.operators.deposits import with_deposit_flags
from leaseframe.operators.estate import LEASE_UNIT_KEYS, PROPERTY_NAME_KEYS
from leaseframe.operators.joins import join_children, semi_join
from leaseframe.reports.base import LineReport
from leaseframe.selection import FlagFilter, TextFilter, matches_filter

# Lease-level values repeat on every step row. These columns divide them by `step_count` so they can be summed.
_STEP_ALLOCATION_COLUMNS = {
    "area_fix": "allocated_area",
    "pct_fix": "allocated_pct",
    "rent_fix": "rent",
    "other_fix": "other",
    "rent_psf_fix": "rent_psf",
    "other_psf_fix": "other_psf",
}


@dataclass(frozen=True)
class RentIncreases(LineReport):
    """Rent increase report with one row per unit, in-force lease and future base-rent step.

    Leases without a lease-level property are excluded, and amounts are not converted by frequency. `step_count` is
    the maximum number of steps across the unit's in-force leases. Vacant units are treated as not month-to-month, so
    filtering to month-to-month leases excludes them.
    """

    as_of: date
    floor_plans: TextFilter = None
    month_to_month: FlagFilter = None
    ignore_end_date: bool = False

    def lines(self) -> DataFrame:
        """Return the tenant, dates, area and current charges for each unit and lease, one row per rent step."""
        portfolio = self.portfolio
        filter_args = (self.as_of, self.month_to_month, self.ignore_end_date)
        leases_df = estate.filter_unexpired_leases(
            estate.leases_by_property_name(portfolio, self.scope), *filter_args
        )
        in_force_df = estate.lease_units_in_force(
            portfolio, *filter_args, leases_df, self.scope
        )
        steps_df = future_rent_steps(portfolio, self.as_of, self.scope)
        derived_cols = {
            "occupancy": occupancy_label(is_reported_occupied()),
            "step_count": F.expr("if(step_date IS NULL, 1, most_steps)"),
            **unconverted_psf_columns(),
        }
        return (
            space.join_units_to_leases(
                portfolio,
                self._units(leases_df, in_force_df, steps_df),
                self._lease_rows(in_force_df, steps_df),
            )
            .filter(matches_filter(is_true("month_to_month"), self.month_to_month))
            .withColumns(derived_cols)
            .selectExpr(
                *PROPERTY_NAME_KEYS,
                "property_id",
                "unit_id",
                "unit_name",
                "lease_id",
                "lease_name",
                "tenant_name",
                "occupancy",
                "lease_start",
                "lease_end",
                "area",
                "leases",
                "pct_of_property",
                "has_deposit",
                "refundable",
                "rent",
                "other",
                "rent_psf",
                "other_psf",
                "step_date",
                "step_amount",
                "step_count",
                *(
                    f"{source_col} / step_count AS {output_col}"
                    for output_col, source_col in _STEP_ALLOCATION_COLUMNS.items()
                ),
            )
        )

    def order(self) -> list[ColumnOrName]:
        return [
            "property_name",
            natural_key("unit_name"),
            "step_date",
            "unit_id",
            "lease_id",
        ]

    def _units(
        self, leases_df: DataFrame, in_force_df: DataFrame, steps_df: DataFrame
    ) -> DataFrame:
        units_df = space.units_with_area(self.portfolio, self.as_of).filter(
            matches_filter("floor_plan", self.floor_plans)
        )
        allocated_df = space.with_allocation(
            space.with_property_share(units_df, self.portfolio, self.scope), in_force_df
        )
        # Count a lease's steps if it is in force on any unit, even one outside the scope.
        lease_units_df = self.scope.narrow(
            self.portfolio.lease_units, "lease_id", steps_df
        )
        in_force_any_unit_df = lease_units_df.join(leases_df, "lease_id").filter(
            occupancy_start_date() <= self.as_of
        )
        step_counts_df = semi_join(
            count_rent_steps(steps_df), in_force_any_unit_df, ["lease_id"]
        )
        return allocated_df.join(
            step_counts_df.groupBy("unit_id").agg(F.max("steps").alias("most_steps")),
            "unit_id",
            "left",
        )

    def _lease_rows(self, in_force_df: DataFrame, steps_df: DataFrame) -> DataFrame:
        enriched_df = with_deposit_flags(
            estate.with_tenant(in_force_df, self.portfolio, "left"),
            self.portfolio,
            self.scope,
        )
        with_charges_df = with_charges(
            enriched_df, self.portfolio, self.as_of, self.scope
        )
        with_counts_df = with_charges_df.join(
            count_rent_steps(steps_df), LEASE_UNIT_KEYS, "left"
        )
        return join_children(
            with_counts_df,
            steps_df,
            LEASE_UNIT_KEYS,
            childless=F.isnull("steps"),
            all_keys=in_force_df,
        )
