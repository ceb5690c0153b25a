"""Tenant performance metrics based on reported sales: occupancy cost and comparable sales."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.functions.columns import alias_columns
from leaseframe.functions.dates import ONE_DAY, add_months
from leaseframe.functions.numbers import round_to_cents, ratio_if_positive
from leaseframe.operators.estate import leases_in_scope
from leaseframe.operators.sales import aggregate_monthly_sales, reported_sales
from leaseframe.reports.rent_roll import RentRoll
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio


def compute_occupancy_cost(rent_roll: RentRoll) -> DataFrame:
    """Compare each lease's annual occupancy cost with its sales in the 12 months before the rent roll date."""
    lease_costs = (
        rent_roll.tenancies()
        .groupBy("lease_id")
        .agg(
            *alias_columns(
                annual_cost=round_to_cents(F.expr("sum(annual_rent + annual_other)")),
                area=F.sum("area"),
            )
        )
    )
    ratio_columns = {
        "cost_ratio": ratio_if_positive("annual_cost", "sales_total"),
        "sales_psf": ratio_if_positive("sales_total", "area"),
    }
    return (
        _compute_trailing_sales(rent_roll.portfolio, rent_roll.as_of)
        .join(lease_costs, "lease_id")
        .withColumns(ratio_columns)
    )


def compute_comparable_sales(
    portfolio: Portfolio,
    start_date: date,
    end_date: date,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Compute year-over-year sales growth by property and month.

    Covers full calendar months, from the month of `start_date` through the month of `end_date`. Only leases with
    positive sales in both compared months are included, so openings, closings and missing reports do not affect growth.
    """
    first_month = start_date.replace(day=1)
    is_in_date_range = F.col("transaction_date").between(
        add_months(first_month, -12), F.last_day(F.lit(end_date))
    )
    prior_year_window = (
        Window.partitionBy("lease_id")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(-12, -12)
    )
    aggregations = alias_columns(
        leases=F.count("*"),
        sales=round_to_cents(F.sum("sales_total")),
        prior_sales=round_to_cents(F.sum("prior_sales")),
    )
    return (
        aggregate_monthly_sales(portfolio.sales.filter(is_in_date_range))
        .filter("sales_total > 0")
        .withColumn("prior_sales", F.max("sales_total").over(prior_year_window))
        .filter(F.col("prior_sales").isNotNull())
        .join(leases_in_scope(portfolio, scope), "lease_id")
        .groupBy("property_id", "month")
        .agg(*aggregations)
        .withColumn("growth", F.try_divide("sales", "prior_sales") - 1)
    )


def _compute_trailing_sales(portfolio: Portfolio, as_of: date) -> DataFrame:
    """Compute each lease's total sales and number of months reported in the 12 months before `as_of`.

    The period spans at most 13 calendar months, so a bitmask can count the distinct months in the same aggregation.
    """
    start_date = add_months(as_of, -12)
    month_bit_sql = f"shiftleft(1, (year(transaction_date) - {start_date.year}) * 12 + month(transaction_date))"
    return (
        reported_sales(portfolio)
        .filter(F.col("transaction_date").between(start_date, as_of - ONE_DAY))
        .groupBy("lease_id")
        .agg(
            round_to_cents(F.sum("sales_volume")).alias("sales_total"),
            F.expr(f"bigint(bit_count(bit_or({month_bit_sql}))) AS months_reported"),
        )
    )
