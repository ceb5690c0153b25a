"""Tenant move-in and move-out reports from `start` (inclusive) to `end` (exclusive)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.area import TOTAL_AREA_TYPE
from leaseframe.functions.columns import ColumnOrName, is_true, alias_columns
from leaseframe.functions.tenure import (
    occupancy_label,
    is_unexpired_on,
    occupancy_start_date,
)
from leaseframe.functions.text import natural_key
from leaseframe.operators.estate import (
    PROPERTY_NAME_KEYS,
    leases_in_scope,
    with_property,
    with_tenant,
)
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.space import ACTIVE_STATUS, units_with_area
from leaseframe.operators.spans import replicate_rows
from leaseframe.reports.base import LineReport, shared_rows
from leaseframe.selection import Scope, TextFilter, matches_filter

# Vacancy durations use the average month length.
DAYS_PER_MONTH = 30.44
DAYS_PER_YEAR = 12 * DAYS_PER_MONTH

_COMPANY_UNIT_KEYS = ["company_relation_id", "unit_id"]
_OUTPUT_COLUMNS = (
    *PROPERTY_NAME_KEYS,
    "property_id",
    "unit_id",
    "unit_name",
    "area",
    "lease_id",
    "lease_name",
    "status",
    "tenant_name",
)


@dataclass(frozen=True)
class _MoveReport(LineReport):
    """Base class for move reports. Leases must have a tenant, a property and an active unit in the same company."""

    SECTIONS = ("detail", "counts")

    start: date
    end: date
    statuses: TextFilter = None
    area_type: str = TOTAL_AREA_TYPE
    ignore_end_date: bool = False

    def _lease_units(self, scope: Scope, condition: Column) -> DataFrame:
        leases_df = with_tenant(
            leases_in_scope(self.portfolio, scope).filter(condition), self.portfolio
        )
        return self.portfolio.lease_units.join(leases_df, "lease_id")

    def _moves(self, condition: Column) -> DataFrame:
        """Return the lease-unit rows of leases that meet `condition`, with each unit's area as of `end`."""
        active_units_df = units_with_area(
            self.portfolio, self.end, self.area_type
        ).filter(F.col("unit_status") == ACTIVE_STATUS)
        units_df = with_property(active_units_df, self.portfolio, self.scope)
        lease_units_df = self._lease_units(
            self.scope, condition & matches_filter("status", self.statuses)
        )
        return lease_units_df.join(
            units_df.select(*_COMPANY_UNIT_KEYS, "unit_name", "area"),
            _COMPANY_UNIT_KEYS,
        )

    def _counts(
        self, moves_df: DataFrame, move_date: Column, row_count: Column
    ) -> DataFrame:
        return moves_df.groupBy("company_relation_id").agg(
            F.count_distinct("lease_name").alias("lease_names"),
            F.sum(
                F.when(F.year(move_date) == self.start.year, row_count).otherwise(0)
            ).alias("moves_in_year"),
        )


@dataclass(frozen=True)
class MoveIns(_MoveReport):
    """Lease move-ins, with how long each unit was vacant beforehand.

    A unit's predecessors are its lease-unit rows in effect on `start` that have the latest end date. The report row
    is repeated for each predecessor. A unit with none is treated as vacant since `start`, even if it has an
    open-ended lease.
    """

    def lines(self) -> DataFrame:
        """Return each move-in with the previous lease end, unit status on `start` and vacancy in months and years."""
        is_still_leased = is_true(F.expr("previous_end IS NOT NULL AND has_open_lease"))
        gap_days = F.datediff("move_in", F.coalesce("previous_end", F.lit(self.start)))
        vacancy_days = F.when(is_still_leased, 0).otherwise(
            F.greatest(gap_days, F.lit(0))
        )
        is_same_day_turnover = ~is_still_leased & F.expr("move_in <=> previous_end")
        vacancy_cols = alias_columns(
            unit_status=occupancy_label(
                is_still_leased | (F.col("previous_end") > self.start)
            ),
            vacancy_months=F.when(
                ~is_same_day_turnover,
                F.round(vacancy_days / DAYS_PER_MONTH).cast("int"),
            ),
            vacancy_years=(vacancy_days / DAYS_PER_YEAR).cast("decimal(10,2)"),
        )
        return replicate_rows(self._arrivals, "lines").select(
            *_OUTPUT_COLUMNS, "move_in", "previous_end", *vacancy_cols
        )

    def order(self) -> list[ColumnOrName]:
        return [*PROPERTY_NAME_KEYS, "unit_name", "tenant_name", "lease_id"]

    def counts(self) -> DataFrame:
        """Count, per company, distinct lease names and rows with a move-in date in the year of `start`."""
        return self._counts(self._arrivals, F.col("move_in"), F.col("lines"))

    @shared_rows
    def _arrivals(self) -> DataFrame:
        unexpired_df = self._lease_units(
            Scope(self.scope.company_id),
            is_unexpired_on(self.start, self.ignore_end_date),
        )
        predecessors_df = (
            unexpired_df.filter(occupancy_start_date() <= self.start)
            .groupBy(*_COMPANY_UNIT_KEYS, "lease_end")
            .count()
            .groupBy(*_COMPANY_UNIT_KEYS)
            .agg(
                F.expr("max(lease_end) AS previous_end"),
                F.expr("max_by(count, lease_end) AS predecessors"),
                F.expr("bool_or(lease_end IS NULL) AS has_open_lease"),
            )
        )
        moves_df = self._moves(
            (F.col("move_in") >= self.start) & (F.col("move_in") < self.end)
        )
        move_ins_df = splittable_join(
            moves_df, predecessors_df, _COMPANY_UNIT_KEYS, "left"
        )
        return move_ins_df.withColumn("lines", F.expr("coalesce(predecessors, 1)"))


@dataclass(frozen=True)
class MoveOuts(_MoveReport):
    """Lease move-outs and expirations, with the area vacated.

    The exit dates are the actual and intended move-out dates, plus the lease end unless `ignore_end_date` is set. A
    lease is included if any exit date is before `end` and any is on or after `start`. These can be different dates.
    """

    def lines(self) -> DataFrame:
        """Return each move-out with its exit dates and termination reason."""
        return self._departures.select(
            *_OUTPUT_COLUMNS,
            "actual_move_out",
            "intended_move_out",
            "lease_end",
            "reason_for_termination"
        )

    def order(self) -> list[ColumnOrName]:
        return [
            *PROPERTY_NAME_KEYS,
            natural_key("unit_name"),
            "tenant_name",
            "lease_id",
        ]

    def counts(self) -> DataFrame:
        """Count, per company, distinct lease names and rows whose later move-out date is in the year of `start`."""
        return self._counts(
            self._departures,
            F.greatest("actual_move_out", "intended_move_out"),
            F.lit(1),
        )

    @shared_rows
    def _departures(self) -> DataFrame:
        exit_date_cols = ["actual_move_out", "intended_move_out"] + (
            [] if self.ignore_end_date else ["lease_end"]
        )
        return self._moves(
            (F.least(*exit_date_cols) < self.end)
            & (F.greatest(*exit_date_cols) >= self.start)
        )
