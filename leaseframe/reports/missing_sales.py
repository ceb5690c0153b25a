"""Missing sales report: monthly sales reporting status of tenants on percentage rent."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.dates import add_months, month_label, months_since
from leaseframe.functions.entries import filter_active_entries
from leaseframe.operators.estate import (
    PROPERTY_NAME_KEYS,
    leased_units,
    leases_in_scope,
    with_lease_property,
    with_tenant,
)
from leaseframe.reports.base import LineReport
from leaseframe.selection import TextFilter, matches_filter

MONTHS_BACK = range(13)
TERM_FIELDS = (
    "overage_start_date",
    "overage_end_date",
    "months_frequency",
    "item_id",
    "sale_type",
)

# Status markers shown in the report for each month.
NOT_REQUIRED_MARKER = "   "
REPORTED_MARKER = "CER"
MISSING_MARKER = " * "
UNDETERMINED_MARKER = "Not_end"


@dataclass(frozen=True)
class MissingSales(LineReport):
    """One row per lease and percentage-rent term.

    Month 0 is the month of `as_of`, and the lookback window starts one year before `as_of`. Leases with no sales in
    that window are excluded unless `include_silent` is set. Sales are counted once per lease-unit row and per
    duplicate of the term, unless `count_sales_once` is set.
    """

    as_of: date
    lease_names: TextFilter = None
    include_silent: bool = False
    count_sales_once: bool = False

    def lines(self) -> DataFrame:
        """Return term and unit details, with `sales_<n>`, `status_<n>` and `month_<n>_name` for each month."""
        portfolio = self.portfolio
        unit_summary_df = (
            self._in_scope(leased_units(portfolio))
            .groupBy("lease_id")
            .agg(
                F.expr("count(*) AS unit_rows"),
                F.expr("max(base_area) AS area"),
                F.expr(
                    "if(count(unit_name) > 0, array_join(sort_array(collect_set(unit_name)), '/'), NULL) AS unit_names"
                ),
            )
        )
        leases_df = (
            self._in_scope(
                portfolio.leases.filter(matches_filter("lease_name", self.lease_names))
            )
            .join(
                self._monthly_sales(),
                "lease_id",
                "left" if self.include_silent else "inner",
            )
            .join(unit_summary_df, "lease_id")
        )
        multiplier_expr = (
            "1"
            if self.count_sales_once
            else "unit_rows * greatest(size(filter(terms, each -> each = term)), 1)"
        )
        lines_df = (
            with_tenant(
                with_lease_property(leases_df, portfolio, self.scope), portfolio, "left"
            )
            .withColumn(
                "terms", filter_active_entries("rent_percentages", *TERM_FIELDS)
            )
            .withColumn("term", F.explode_outer(F.array_distinct("terms")))
            .withColumn("copies", F.expr(multiplier_expr))
            .selectExpr(
                *PROPERTY_NAME_KEYS,
                "lease_id",
                "lease_name",
                "lease_start",
                "lease_end",
                *(f"term.{name} AS {name}" for name in TERM_FIELDS),
                "unit_names",
                "area",
                "tenant_name",
                *(
                    f"round(coalesce(sales_{months_ago}, 0) * copies, 2) AS sales_{months_ago}"
                    for months_ago in MONTHS_BACK
                ),
            )
        )
        status_cols = {
            f"status_{months_ago}": self._mark(months_ago) for months_ago in MONTHS_BACK
        }
        label_cols = {
            f"month_{months_ago}_name": month_label(
                add_months(self.as_of, -months_ago), "MMM"
            )
            for months_ago in MONTHS_BACK
        }
        return lines_df.withColumns(status_cols | label_cols)

    def _in_scope(self, df: DataFrame) -> DataFrame:
        return self.scope.narrow(
            df, "lease_id", leases_in_scope(self.portfolio, self.scope)
        )

    def _monthly_sales(self) -> DataFrame:
        """Pivot monthly sales to one row per lease before joining, so high-volume tenants add only scan cost."""
        lookback_start = add_months(self.as_of, -MONTHS_BACK[-1])
        return (
            self._in_scope(
                self.portfolio.sales.filter(
                    F.col("transaction_date").between(lookback_start, self.as_of)
                )
            )
            .withColumn("back", -months_since(self.as_of, "transaction_date"))
            .groupBy("lease_id")
            .agg(
                *(
                    F.expr(
                        f"sum(sales_volume) FILTER (WHERE back = {months_ago}) AS sales_{months_ago}"
                    )
                    for months_ago in MONTHS_BACK
                )
            )
        )

    def _mark(self, months_ago: int) -> Column:
        """Return the month's status marker. Reported and missing require both term dates and non-negative sales."""
        date_literal = f"DATE '{add_months(self.as_of, -months_ago)}'"
        return F.expr(f"""CASE
                WHEN {date_literal} <= overage_start_date OR {date_literal} > overage_end_date THEN '{NOT_REQUIRED_MARKER}'
                WHEN overage_start_date IS NULL OR overage_end_date IS NULL OR sales_{months_ago} < 0 THEN '{UNDETERMINED_MARKER}'
                ELSE if(sales_{months_ago} > 0, '{REPORTED_MARKER}', '{MISSING_MARKER}')
            END""")
