"""Percentage rent owed on tenant sales above each term's breakpoints."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.billing.books import filter_portfolio_by_scope
from leaseframe.functions.columns import alias_columns
from leaseframe.functions.entries import filter_active_entries
from leaseframe.functions.numbers import to_money, zero_if_null
from leaseframe.functions.tenure import is_binding
from leaseframe.operators.ranking import first_per_group
from leaseframe.operators.sales import reported_sales
from leaseframe.operators.sizing import repartition_if_large, estimate_num_partitions
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

_TERM_KEYS = ["lease_id", "item_id"]


def percentage_rent_due(
    portfolio: Portfolio,
    first_year: int | None = None,
    last: date | None = None,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Compute `sales`, year-to-date `year_sales` and rent `earned` for each term and billing period with sales.

    Each tier applies its percentage to the year-to-date sales between its breakpoint and the next. `rent_due` is the
    period's change in year-to-date rent, so returns can make it negative. Sales are pre-aggregated by day before any
    join, so receipt-level data only adds scan cost. Sales before `first_year` or after `last` are not read.
    The partition count for the joins and running totals scales with the size of the sales data.
    """
    portfolio = filter_portfolio_by_scope(portfolio, scope)
    sales = reported_sales(portfolio)
    transaction_date = F.col("transaction_date")
    sales = (
        sales.filter(transaction_date >= date(first_year, 1, 1))
        if first_year
        else sales
    )
    sales = sales.filter(transaction_date <= last) if last else sales
    total_sales = F.sum(to_money("sales_volume")).alias("sales")
    daily_sales = sales.groupBy("lease_id", "transaction_date").agg(total_sales)
    num_partitions = estimate_num_partitions(sales)
    period_start_month = F.expr(
        "month(transaction_date) - (month(transaction_date) - 1) % period_months"
    )
    ytd_window = Window.partitionBy(*_TERM_KEYS, F.year("period_start")).orderBy(
        "period_start"
    )
    period_sales = (
        repartition_if_large(daily_sales, num_partitions, "lease_id")
        .join(_terms(portfolio), "lease_id")
        .filter(
            "transaction_date >= overage_start_date AND (transaction_date > overage_end_date) IS NOT TRUE"
        )
        .groupBy(
            *_TERM_KEYS,
            F.make_date(F.year("transaction_date"), period_start_month, F.lit(1)).alias(
                "period_start"
            )
        )
        .agg(to_money(F.sum("sales")).alias("sales"))
        .withColumn("year_sales", to_money(F.sum("sales").over(ytd_window)))
    )
    sales_in_tier = F.expr(
        "greatest(least(year_sales, next_breakpoint) - breakpoint, 0)"
    )
    return (
        repartition_if_large(period_sales, num_partitions, *_TERM_KEYS)
        .join(
            repartition_if_large(_tiers(portfolio), num_partitions, *_TERM_KEYS),
            _TERM_KEYS,
        )
        .groupBy(*period_sales.columns)
        .agg(to_money(F.sum(sales_in_tier * F.col("rate"))).alias("earned"))
        .withColumn(
            "rent_due",
            to_money(F.col("earned") - zero_if_null(F.lag("earned").over(ytd_window))),
        )
    )


def _terms(portfolio: Portfolio) -> DataFrame:
    """Return the earliest term per binding lease and item. Periods that do not divide a year default to 12 months."""
    entries = filter_active_entries(
        "rent_percentages",
        "item_id",
        "overage_start_date",
        "overage_end_date",
        "months_frequency",
    )
    terms = portfolio.leases.filter(is_binding()).select("lease_id", F.inline(entries))
    order_by = [
        "overage_start_date",
        F.desc_nulls_last("overage_end_date"),
        F.asc_nulls_last("months_frequency"),
    ]
    earliest_terms = first_per_group(
        terms.filter("overage_start_date IS NOT NULL"), _TERM_KEYS, order_by
    )
    return earliest_terms.withColumn(
        "period_months",
        F.expr("if(months_frequency IN (1, 2, 3, 4, 6), months_frequency, 12)"),
    )


def _tiers(portfolio: Portfolio) -> DataFrame:
    decimal_columns = alias_columns(
        breakpoint=F.expr("try_cast(breakpoint AS decimal(20,4))"),
        rate=F.expr("try_cast(percentage AS decimal(13,7)) * 0.01"),
    )
    valid_tiers = portfolio.tiers.select(*_TERM_KEYS, *decimal_columns).dropna()
    tiers = valid_tiers.groupBy(*_TERM_KEYS, "breakpoint").agg(
        F.max("rate").alias("rate")
    )
    breakpoint_window = Window.partitionBy(*_TERM_KEYS).orderBy("breakpoint")
    return tiers.withColumn(
        "next_breakpoint", F.lead("breakpoint").over(breakpoint_window)
    )
