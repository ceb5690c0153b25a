"""Occupied and vacant square footage as of a given date."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import (
    ColumnOrName,
    carried,
    alias_columns,
    flag_label,
)
from leaseframe.functions.numbers import round_half_even
from leaseframe.functions.tenure import occupancy_label, is_reported_occupied
from leaseframe.functions.text import natural_key
from leaseframe.operators import space
from leaseframe.operators.charges import unconverted_psf_columns, with_charges
from leaseframe.operators.deposits import with_deposit_flags
from leaseframe.operators.estate import (
    PROPERTY_NAME_KEYS,
    lease_units_in_force,
    with_property,
    with_tenant,
)
from leaseframe.reports.base import LineReport, shared_rows
from leaseframe.selection import FlagFilter, TextFilter, matches_filter


@dataclass(frozen=True)
class OccupiedArea(LineReport):
    """Occupancy report with one row per unit and in-force lease, plus one row per vacant unit.

    Charges are not converted by frequency. The unit class and feed status filters are applied after area shares are
    computed. A lease with both refundable and other deposits has its charges counted twice, once per deposit kind;
    set `dedupe_deposits` to count them once.
    """

    SECTIONS = ("detail", "summary", "property_totals", "by_unit_class", "key_figures")

    as_of: date
    unit_classes: TextFilter = None
    month_to_month: FlagFilter = None
    ignore_end_date: bool = False
    unit_statuses: TextFilter = (space.ACTIVE_STATUS,)
    dedupe_deposits: bool = False

    def lines(self) -> DataFrame:
        """Return the tenant, dates, area shares, deposit flags and charges for each unit and lease."""
        return self._rows(with_tenant(self._charged, self.portfolio, "left")).select(
            *PROPERTY_NAME_KEYS,
            "property_id",
            "unit_id",
            "unit_name",
            "unit_class",
            "lease_id",
            "lease_name",
            "tenant_name",
            "lease_created_at",
            "lease_start",
            "lease_end",
            "area",
            "allocated_area",
            "occupied_area",
            "vacant_area",
            "pct_of_property",
            "allocated_pct",
            "occupied_pct",
            "vacant_pct",
            "has_deposit",
            "refundable",
            "rent",
            "other",
            *alias_columns(
                occupancy=occupancy_label(is_reported_occupied()),
                **unconverted_psf_columns(),
            ),
        )

    def order(self) -> list[ColumnOrName]:
        return ["property_name", natural_key("unit_name"), "unit_id", "lease_id"]

    def summary(self) -> DataFrame:
        """Aggregate totals by property, unit name and unit class. Only current leases count toward occupied area."""
        return (
            space.aggregate_per_unit(self._units, self._charged, "rent", "other")
            .groupBy("property_id", "unit_name", "unit_class")
            .agg(
                *carried(*PROPERTY_NAME_KEYS),
                F.count("*").alias("units"),
                *(
                    F.sum(name).alias(name)
                    for name in ("area", "current_area", "rent", "other")
                ),
            )
        )

    def property_totals(self) -> DataFrame:
        """Aggregate footer totals by property name.

        Percentages may not sum to 100 when units are filtered out or several properties share a name.
        """
        return (
            self._rows(self._charged)
            .groupBy(*PROPERTY_NAME_KEYS)
            .agg(
                *alias_columns(
                    occupied_area=F.sum("occupied_area"),
                    vacant_area=F.sum("vacant_area"),
                    occupied_pct=round_half_even(F.sum("occupied_pct"), 1),
                    vacant_pct=round_half_even(F.sum("vacant_pct"), 1),
                    rent=F.sum("rent"),
                )
            )
        )

    def by_unit_class(self) -> DataFrame:
        """Aggregate unit count, area and occupancy by company and unit class, with company totals flagged `is_total`."""
        company = F.col("company_relation_id")
        unit_class = F.col("unit_class")
        return (
            space.aggregate_per_unit(self._units, self._held)
            .groupingSets([[company, unit_class], [company]], company, unit_class)
            .agg(
                (F.grouping(unit_class) == 1).alias("is_total"), *space.occupancy_aggs()
            )
        )

    def key_figures(self) -> DataFrame:
        """Aggregate unit count, area and occupancy by company."""
        unit_totals_df = space.aggregate_per_unit(self._units, self._held)
        return unit_totals_df.groupBy("company_relation_id").agg(
            *space.occupancy_aggs()
        )

    @cached_property
    def _measured(self) -> DataFrame:
        return space.units_with_area(self.portfolio, self.as_of)

    @cached_property
    def _units(self) -> DataFrame:
        return self._shown(with_property(self._measured, self.portfolio, self.scope))

    @shared_rows
    def _held(self) -> DataFrame:
        filter_args = (self.month_to_month, self.ignore_end_date)
        return lease_units_in_force(
            self.portfolio, self.as_of, *filter_args, scope=self.scope
        )

    @shared_rows
    def _charged(self) -> DataFrame:
        multiplier = (
            F.lit(1)
            if self.dedupe_deposits
            else F.expr("if(refundable_deposits BETWEEN 1 AND deposits - 1, 2, 1)")
        )
        flagged_df = with_deposit_flags(self._held, self.portfolio, self.scope)
        return with_charges(
            flagged_df, self.portfolio, self.as_of, self.scope
        ).withColumns(
            {
                "rent": F.col("rent") * multiplier,
                "other": F.col("other") * multiplier,
                "refundable": flag_label(F.col("refundable_deposits") > 0),
            }
        )

    def _shown(self, units_df: DataFrame) -> DataFrame:
        filtered_df = units_df.filter(matches_filter("unit_class", self.unit_classes))
        return space.filter_by_feed_status(
            filtered_df, self.portfolio, self.unit_statuses, self.scope
        )

    def _rows(self, lease_units_df: DataFrame) -> DataFrame:
        units_df = self._shown(
            space.with_property_share(self._measured, self.portfolio, self.scope)
        )
        is_occupied = is_reported_occupied()
        allocated_pct = F.expr("if(property_area IS NULL, 0, allocated_pct)")
        return space.join_units_to_leases(
            self.portfolio, space.with_allocation(units_df, self._held), lease_units_df
        ).withColumns(
            {
                "occupied_area": F.when(is_occupied, F.col("allocated_area")),
                "vacant_area": F.when(~is_occupied, F.col("allocated_area")),
                "allocated_pct": allocated_pct,
                "occupied_pct": F.when(is_occupied, allocated_pct).otherwise(0.0),
                "vacant_pct": F.when(~is_occupied, allocated_pct).otherwise(0.0),
            }
        )
