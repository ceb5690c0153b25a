"""Project each lease's monthly billed amounts and the resulting prorated revenue.

All steps operate on spans of months (see `operators.spans`), which are exploded only for results listed by month.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.functions.columns import is_true
from leaseframe.functions.dates import add_months, days_in_month
from leaseframe.functions.frequency import (
    is_billed_annually,
    projected_monthly_rate,
    is_recurring,
)
from leaseframe.functions.numbers import zero_if_null
from leaseframe.functions.tenure import (
    is_effective_by_lease_end,
    is_charge_active_on,
    effective_end_date,
    is_unexpired_on,
)
from leaseframe.operators.charges import amounts_in_scope, max_amounts_per_date
from leaseframe.operators.estate import LEASE_UNIT_KEYS, get_lease_units, units_in_scope
from leaseframe.operators.periods import MonthSpine
from leaseframe.operators.spans import explode_span, resolve_overlaps, split_spans
from leaseframe.selection import (
    UNFILTERED_SCOPE,
    FlagFilter,
    Scope,
    TextFilter,
    matches_filter,
)
from leaseframe.sources.portfolio import Portfolio

BILLING_LINE_KEYS = [*LEASE_UNIT_KEYS, "item_id"]

# Date columns that can trigger proration, keyed by the name of the column that holds their month index.
_PRORATION_DATE_COLUMNS = {
    "end_month": "lease_end",
    "terminate_month": "terminate_date",
    "effective_month": "effective_date",
}


def amount_priority() -> list[Column]:
    """Return the sort order for a month's billable amounts: latest first, then deterministic tie-breakers."""
    return [
        F.desc("effective_date"),
        F.desc_nulls_last("amount"),
        F.asc("charge_id"),
        F.asc_nulls_last("frequency"),
    ]


def with_billed_days(spans: DataFrame, spine: MonthSpine) -> DataFrame:
    """Split each prorated month into its own row, and add `billed_days` and `month_days` (null for full months).

    Only one proration applies per month. In order of precedence: the lease's end date, the charge's termination date,
    the amount's effective date.
    """
    indexed = spans.withColumns(
        {month: spine.month_of(day) for month, day in _PRORATION_DATE_COLUMNS.items()}
    )
    split_points = ", ".join(
        f"{month}, {month} + 1" for month in _PRORATION_DATE_COLUMNS
    )
    segments = split_spans(indexed, F.expr(f"array({split_points})"))
    billed_days = F.expr("""CASE start
            WHEN end_month THEN day(lease_end)
            WHEN terminate_month THEN day(terminate_date)
            WHEN effective_month THEN datediff(last_day(effective_date), effective_date) + 1
        END""")
    month_days = F.when(
        F.col("billed_days").isNotNull(), days_in_month(spine.date_at("start"))
    )
    return segments.withColumn("billed_days", billed_days).withColumn(
        "month_days", month_days
    )


@dataclass(frozen=True)
class BillingProjection:
    """Projected billing for the selected leases on each monthly date from `start` through `end`.

    A lease is billed for a month if it is in force on that month's date. The schedule begins with a lookback month, so
    that a rate change in the first month can be blended with the previous rate.
    """

    portfolio: Portfolio
    start: date
    end: date
    scope: Scope = UNFILTERED_SCOPE
    items: TextFilter = None
    statuses: TextFilter = None
    month_to_month: FlagFilter = None
    ignore_end_date: bool = False

    @cached_property
    def spine(self) -> MonthSpine:
        """The monthly date spine, with the lookback month at index 0."""
        return MonthSpine(add_months(self.start, -1), self.end)

    def charge_runs(self) -> DataFrame:
        """Return the spans of months in which a single amount is billed, per lease, unit and item.

        Amounts are ranked only in the months in which they are billable, so an older amount applies again after a
        one-time amount or a terminated charge.
        """
        is_eligible = F.col("frequency").isNotNull() & (
            F.col("effective_date") <= self.end
        )
        amounts = max_amounts_per_date(
            amounts_in_scope(self.portfolio, self.scope).filter(is_eligible)
        )
        effective_month = self.spine.month_of("effective_date")
        candidates = (
            amounts.join(self._billable_charges(), "charge_id")
            .filter(is_effective_by_lease_end())
            .withColumns(
                {
                    "start": F.greatest("start", effective_month),
                    "stop": F.least(
                        "stop", F.when(~is_recurring(), effective_month + 1)
                    ),
                }
            )
        )
        return resolve_overlaps(candidates, BILLING_LINE_KEYS, amount_priority())

    def revenue_runs(self) -> DataFrame:
        """Return the spans of constant monthly `revenue` per lease, unit and item, excluding the lookback month.

        When an amount takes effect mid-month, the preceding days are billed at the previous rate.
        """
        previous_rate = F.lag(projected_monthly_rate()).over(
            Window.partitionBy(*BILLING_LINE_KEYS).orderBy("start")
        )
        segments = with_billed_days(
            self.charge_runs().withColumn("previous_rate", previous_rate), self.spine
        )
        prorated = F.when(
            ~is_billed_annually(), F.expr("amount * billed_days / month_days")
        )
        carryover = F.expr(
            "if(start = effective_month, previous_rate * (day(effective_date) - 1) / month_days, 0)"
        )
        lookback_months = sum(day < self.start for day in self.spine.dates)
        return segments.select(
            *BILLING_LINE_KEYS,
            "property_id",
            F.greatest("start", F.lit(lookback_months)).alias("start"),
            "stop",
            zero_if_null(
                F.coalesce(prorated, projected_monthly_rate()) + zero_if_null(carryover)
            ).alias("revenue"),
        ).filter("start < stop")

    def monthly_charges(self) -> DataFrame:
        """Return the billed amount per lease, unit, item and `month`, including the lookback month."""
        return self._by_month(self.charge_runs())

    def monthly_revenue(self) -> DataFrame:
        """Return the `revenue` per lease, unit, item and `month`."""
        return self._by_month(self.revenue_runs())

    def property_revenue(self) -> DataFrame:
        """Return the number of billed leases and their total revenue per property and `month`."""
        return (
            self.monthly_revenue()
            .groupBy("property_id", "month")
            .agg(
                F.count_distinct("lease_id").alias("leases"),
                F.sum("revenue").alias("revenue"),
            )
        )

    def _billable_charges(self) -> DataFrame:
        """Return each charge with the span of months in which it is active and its lease occupies the unit."""
        spine = self.spine
        leases = self.portfolio.leases.filter(
            is_unexpired_on(spine.first, self.ignore_end_date)
            & matches_filter("status", self.statuses)
            & matches_filter(is_true("month_to_month"), self.month_to_month)
        )
        lease_units = (
            get_lease_units(self.portfolio, leases, self.scope)
            .filter(F.col("held_since") <= spine.last)
            .select(
                *LEASE_UNIT_KEYS,
                "lease_end",
                spine.first_from("held_since").alias("start"),
                (
                    F.lit(len(spine))
                    if self.ignore_end_date
                    else spine.first_from(effective_end_date())
                ).alias("stop"),
            )
            .join(
                units_in_scope(self.portfolio, self.scope).select(
                    "unit_id", "property_id"
                ),
                "unit_id",
            )
        )
        charges = self.portfolio.charges.filter(
            F.col("item_id").isNotNull()
            & matches_filter("item_id", self.items)
            & is_charge_active_on(spine.first)
        )
        return (
            charges.select("charge_id", *BILLING_LINE_KEYS, "terminate_date")
            .join(lease_units, LEASE_UNIT_KEYS)
            .withColumn(
                "stop",
                F.least("stop", spine.first_from(F.date_add("terminate_date", 1))),
            )
        )

    def _by_month(self, spans: DataFrame) -> DataFrame:
        return (
            explode_span(spans, "position")
            .withColumn("month", self.spine.date_at("position"))
            .drop("position")
        )
