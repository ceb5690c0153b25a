"""Annual operating statement for each property."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.billing.books import filter_portfolio_by_scope, get_invoice_lines
from leaseframe.billing.late_fees import late_fees
from leaseframe.billing.percentage_rent import percentage_rent_due
from leaseframe.billing.recoveries import recovery_reconciliation
from leaseframe.functions.numbers import (
    round_to_cents,
    zero_if_null,
    ratio_if_positive,
    deterministic_sum,
    sum_or_zero,
)
from leaseframe.operators.joins import splittable_join
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

INCOME_ACCOUNTS = (
    "base_rent",
    "other_charges",
    "percentage_rent",
    "late_fees",
    "recovery_balance",
)


def build_operating_statement(
    portfolio: Portfolio, year: int, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Compute each property's annual `INCOME_ACCOUNTS` totals, `expenses`, cash `collected` and net operating income.

    Lease amounts are attributed to the lease's own property. All sources are unioned as postings, so leases are joined
    only once.
    """
    portfolio = filter_portfolio_by_scope(portfolio, scope)
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)

    def to_postings(df: DataFrame, account: str, amount_col: str) -> DataFrame:
        return df.selectExpr(
            "lease_id",
            f"'{account}' AS account",
            "NULL AS item_id",
            f"double({amount_col}) AS amount",
        )

    lease_postings = [
        get_invoice_lines(portfolio, year_start, year_end).selectExpr(
            "lease_id", "'other_charges' AS account", "item_id", "amount"
        ),
        to_postings(
            percentage_rent_due(portfolio, year, year_end),
            "percentage_rent",
            "rent_due",
        ),
        to_postings(late_fees(portfolio, year_end, year_start), "late_fees", "fee"),
        to_postings(
            recovery_reconciliation(portfolio, year), "recovery_balance", "balance"
        ),
        to_postings(
            portfolio.rent_payments.filter(
                F.col("paid_date").between(year_start, year_end)
            ),
            "collected",
            "amount",
        ),
    ]
    lease_properties = portfolio.leases.selectExpr(
        "lease_id", "lease_property_id AS property_id"
    )
    postings_with_property = splittable_join(
        reduce(DataFrame.union, lease_postings), lease_properties, ["lease_id"]
    )
    charge_controls = portfolio.staging.view("stg_property_charge_controls")
    base_rent_items = (
        charge_controls.filter("base_rent")
        .select("property_id", "item_id", "base_rent")
        .distinct()
    )
    property_postings = [
        postings_with_property.join(
            base_rent_items, ["property_id", "item_id"], "left"
        ).selectExpr(
            "property_id", "if(base_rent, 'base_rent', account) AS account", "amount"
        ),
        portfolio.expenses.filter(F.col("expense_year") == year).selectExpr(
            "property_id", "'expenses'", "amount"
        ),
        portfolio.units.selectExpr("property_id", "'area'", "base_area"),
    ]
    accounts = (*INCOME_ACCOUNTS, "expenses", "collected")
    totals = (
        reduce(DataFrame.union, property_postings)
        .groupBy("property_id")
        .agg(*map(_sum_account, (*accounts, "area")))
    )
    return (
        scope.select(portfolio.properties)
        .select("property_id", "company_relation_id")
        .join(totals, "property_id", "left")
        .fillna(0.0, list(accounts))
        .withColumn(
            "net_operating_income", F.expr(f"{' + '.join(INCOME_ACCOUNTS)} - expenses")
        )
        .withColumn("income_psf", ratio_if_positive("net_operating_income", "area"))
        .drop("area")
    )


def _sum_account(account: str) -> Column:
    amount = F.when(F.col("account") == account, F.col("amount"))
    should_round = account not in ("recovery_balance", "area")
    return (
        round_to_cents(zero_if_null(deterministic_sum(amount)))
        if should_round
        else sum_or_zero(amount)
    ).alias(account)
