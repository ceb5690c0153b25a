"""Account statements: each lease's opening balance for a period, followed by its invoices and payments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.billing.books import (
    filter_portfolio_by_scope,
    get_valid_invoices,
    get_valid_payments,
)
from leaseframe.functions.numbers import to_money
from leaseframe.operators.estate import with_tenant
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.ranking import with_running_totals
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio


def build_account_statements(
    portfolio: Portfolio,
    start_date: date,
    end_date: date,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Return statement lines with a running `balance` for each lease that has a posting on or before `end_date`.

    Line 0 is the `opening` balance on `start_date`. The period's postings follow, ordered by date, then invoices before
    payments, then id. Invoices increase the balance and payments decrease it, in exact cents. Line numbers and running
    totals for a lease with a very large number of postings are computed across multiple tasks.
    """
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before it begins on {start_date}"
        )
    portfolio = filter_portfolio_by_scope(portfolio, scope)
    invoices = get_valid_invoices(portfolio).selectExpr(
        "lease_id", "'invoice'", "invoice_id", "invoice_date", "amount"
    )
    payments = get_valid_payments(portfolio).selectExpr(
        "lease_id", "'payment'", "payment_id", "paid_date", "-amount"
    )
    postings = (
        invoices.union(payments)
        .toDF("lease_id", "kind", "id", "day", "amount")
        .filter(F.col("day") <= end_date)
    )
    is_before_period = F.col("day") < start_date
    opening_balances = (
        postings.groupBy("lease_id")
        .agg(
            to_money(
                F.sum(F.when(is_before_period, F.col("amount")).otherwise(0))
            ).alias("amount")
        )
        .withColumns({"kind": F.lit("opening"), "day": F.lit(start_date)})
    )
    tenants = with_tenant(portfolio.leases, portfolio, "left").select(
        "lease_id", "tenant_name"
    )
    lines = postings.filter(~is_before_period).unionByName(
        opening_balances, allowMissingColumns=True
    )
    lines = splittable_join(lines, tenants, ["lease_id"])
    is_posting = F.col("kind") != "opening"
    running_totals = {
        "line_number": is_posting.cast("long"),
        "balance": F.col("amount"),
    }
    return with_running_totals(
        lines, "lease_id", ["day", is_posting, "kind", "id"], running_totals
    ).select(
        "lease_id",
        "line_number",
        "tenant_name",
        "kind",
        F.col("id").alias("source_id"),
        F.col("day").alias("line_date"),
        "amount",
        to_money("balance").alias("balance"),
    )
