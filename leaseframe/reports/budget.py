"""Annual budget report: twelve months of billing per lease and item, formatted for accounting system import."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import alias_columns, numbered_column_names
from leaseframe.functions.dates import ONE_DAY, add_months
from leaseframe.functions.frequency import is_billed_annually
from leaseframe.functions.numbers import MONEY_TYPE, round_to_cents, prorate_in_cents
from leaseframe.functions.tenure import is_effective_by_lease_end, is_charge_active_on
from leaseframe.operators.charges import amounts_in_scope, max_amounts_per_date
from leaseframe.operators.estate import units_in_scope, with_tenant
from leaseframe.operators.periods import MonthSpine
from leaseframe.operators.schedule import (
    BillingProjection,
    amount_priority,
    with_billed_days,
)
from leaseframe.operators.spans import period_total_aggs, resolve_overlaps
from leaseframe.reports.base import LineReport
from leaseframe.selection import FlagFilter, TextFilter, matches_filter

Rules = Literal["budget", "projection"]

MONTHS = numbered_column_names("month", 12)
_FEBRUARY = 2

# Leading columns of the accounting system's import file, mapped to their SQL expressions.
_IMPORT_COLUMNS = {
    "DONOTIMPORT": "CAST(NULL AS string)",
    "BUDGET_ID": "'to fill*'",
    "ACCT_NO": "'to fill*'",
    "DEPT_ID": "department_id",
    "LOCATION_ID": "location_id",
    "GLDIMLEASE": "lease_name",
    "CUSTOMERID": "customer_id",
    "VENDORID": "vendor_id",
    "ITEMID": "item_id",
    "CLASSID": "class_id",
}


@dataclass(frozen=True)
class AnnualBudget(LineReport):
    """Annual budget with one row per property, lease and item.

    Leases without a tenant, a status or a month-to-month flag are excluded.

    The budget rules are simpler than the projection rules: canceled and ended leases keep billing, a one-time
    amount repeats monthly, a lease has one amount per item regardless of its unit count, and February is never
    prorated. Set `rules="projection"` to use projected revenue instead.
    """

    start: date
    items: TextFilter = None
    statuses: TextFilter = None
    month_to_month: FlagFilter = None
    rules: Rules = "budget"

    def __post_init__(self):
        if self.rules not in get_args(Rules):
            raise ValueError(
                f"rules must be one of {get_args(Rules)}, not {self.rules!r}"
            )

    def lines(self) -> DataFrame:
        """Return the accounting codes, first billed date and twelve monthly amounts rounded to cents."""
        spans_df = (
            self._budget_runs() if self.rules == "budget" else self._projected_runs()
        )
        return (
            spans_df.groupBy("property_id", "lease_id", "item_id")
            .agg(
                F.min("start").alias("first_month"),
                *period_total_aggs("cents", self._months),
            )
            .join(with_tenant(self._leases, self.portfolio), "lease_id")
            .join(self.portfolio.properties, "property_id")
            .withColumn("first_billed", self._spine.date_at("first_month"))
            .select(
                "company_relation_id",
                "property_id",
                "lease_id",
                "item_id",
                "lease_name",
                "location_id",
                "department_id",
                "class_id",
                "customer_id",
                "vendor_id",
                "first_billed",
                *(_cents_to_dollars(month).alias(month) for month in MONTHS),
            )
        )

    def import_rows(self, lines_df: DataFrame) -> DataFrame:
        """Map budget lines to the import file schema, with the company ID as an extra first column."""
        leading_exprs = (
            f"{expr} AS {header}" for header, expr in _IMPORT_COLUMNS.items()
        )
        month_exprs = (
            f"{name} AS `Month Ended {month_date:%B %Y}`"
            for name, month_date in zip(MONTHS, self._spine.dates)
        )
        return lines_df.selectExpr("company_relation_id", *leading_exprs, *month_exprs)

    def variance(self) -> DataFrame:
        """Compare totals under the budget rules and the projection rules, per property and month."""
        tenant_leases_df = with_tenant(self.portfolio.leases, self.portfolio).select(
            "lease_id"
        )

        def aggregate_monthly_totals(spans_df: DataFrame, output_col: str) -> DataFrame:
            by_property = spans_df.join(tenant_leases_df, "lease_id").groupBy(
                "property_id"
            )
            totals_df = by_property.agg(*period_total_aggs("cents", self._months))
            return totals_df.select("property_id", F.array(*MONTHS).alias(output_col))

        projected_df = aggregate_monthly_totals(self._projected_runs(), "projected")
        comparison_cols = alias_columns(
            month=self._spine.date_at("position"),
            budget=_cents_to_dollars("coalesce(budget[position], 0)"),
            projected=F.expr("coalesce(projected[position], 0) / 100"),
        )
        return (
            aggregate_monthly_totals(self._budget_runs(), "budget")
            .join(projected_df, "property_id", "full")
            .withColumn("position", F.expr(f"explode(sequence(0, {len(MONTHS) - 1}))"))
            .select("property_id", *comparison_cols)
            .withColumn(
                "budget_ratio",
                F.when(
                    round_to_cents("projected") != 0,
                    F.try_divide("budget", "projected"),
                ),
            )
        )

    @cached_property
    def _spine(self) -> MonthSpine:
        return MonthSpine(
            self.start, add_months(self.start.replace(day=1), len(MONTHS)) - ONE_DAY
        )

    @cached_property
    def _months(self) -> dict[str, range]:
        return dict(zip(MONTHS, self._spine.months(self.start, len(MONTHS))))

    @cached_property
    def _leases(self) -> DataFrame:
        is_selected = matches_filter("status", self.statuses) & matches_filter(
            "month_to_month", self.month_to_month
        )
        return self.portfolio.leases.filter(
            "status IS NOT NULL AND month_to_month IS NOT NULL"
        ).filter(is_selected)

    def _budget_runs(self) -> DataFrame:
        """Return month spans with the whole `cents` billed per month, including leases without a tenant."""
        spine = self._spine
        charges_df = (
            self.portfolio.charges.filter(
                F.col("item_id").isNotNull() & matches_filter("item_id", self.items)
            )
            .filter(is_charge_active_on(self.start))
            .join(self._leases.select("lease_id", "lease_end"), "lease_id")
            .join(units_in_scope(self.portfolio, self.scope), "unit_id")
            .select(
                "charge_id",
                "property_id",
                "lease_id",
                "item_id",
                "lease_end",
                "terminate_date",
            )
        )
        candidates_df = (
            max_amounts_per_date(
                amounts_in_scope(self.portfolio, self.scope).filter(
                    F.col("effective_date") <= spine.dates[-1]
                )
            )
            .join(charges_df, "charge_id")
            .filter(is_effective_by_lease_end())
            .withColumn("start", spine.first_from("effective_date"))
            .withColumn(
                "stop", F.least(spine.month_of("terminate_date") + 1, F.lit(len(spine)))
            )
        )
        spans_df = with_billed_days(
            resolve_overlaps(candidates_df, ["lease_id", "item_id"], amount_priority()),
            spine,
        )
        is_prorated = F.col("billed_days").isNotNull() & (
            F.month(spine.date_at("start")) != _FEBRUARY
        )
        proration_cols = {
            "parts": F.when(is_billed_annually(), 1)
            .when(is_prorated, F.col("billed_days"))
            .otherwise(1),
            "whole": F.when(is_billed_annually(), 12)
            .when(is_prorated, F.col("month_days"))
            .otherwise(1),
        }
        return spans_df.withColumns(proration_cols).withColumn(
            "cents", prorate_in_cents("amount", "parts", "whole")
        )

    def _projected_runs(self) -> DataFrame:
        """Return projected revenue as unrounded `cents`, shifted back by the lead-in month to match budget indices."""
        filters = (self.scope, self.items, self.statuses, self.month_to_month)
        spans_df = BillingProjection(
            self.portfolio, self.start, self._spine.last, *filters
        ).revenue_runs()
        shifted_df = spans_df.withColumns(
            {"start": F.col("start") - 1, "stop": F.col("stop") - 1}
        )
        return shifted_df.withColumn("cents", F.col("revenue") * 100)


def _cents_to_dollars(cents_expr: str) -> Column:
    """Convert cents to decimal dollars. Applied after aggregation, because summing cents is faster than decimals."""
    return F.expr(
        f"CAST(try_cast({cents_expr} AS decimal(18,0)) * 0.01 AS {MONEY_TYPE})"
    )
