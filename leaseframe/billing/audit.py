"""Billing audit: reconcile invoiced amounts against the amounts expected from recurring charges."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.billing.books import filter_portfolio_by_scope, get_invoice_lines
from leaseframe.functions.columns import is_true, alias_columns
from leaseframe.functions.numbers import to_money, zero_if_null
from leaseframe.functions.recurrence import explode_occurrences
from leaseframe.functions.tenure import is_binding
from leaseframe.operators.bills import build_billing_runs
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

_FINDING_EXPR = """CASE
    WHEN invoiced IS NULL THEN 'not_invoiced'
    WHEN expected IS NULL THEN 'not_agreed'
    ELSE if(invoiced < expected, 'under_billed', 'over_billed')
END"""


def find_billing_discrepancies(
    portfolio: Portfolio,
    start_date: date,
    end_date: date,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Return each lease, item and month in the inclusive date range where `invoiced` differs from `expected`.

    A binding lease is billable from its start date through the earlier of its termination and end dates. The end date
    is ignored for month-to-month leases.
    """
    portfolio = filter_portfolio_by_scope(portfolio, scope)
    leases = portfolio.leases.filter(is_binding() & F.col("lease_start").isNotNull())
    amounts = portfolio.amounts.filter(F.col("effective_date") <= end_date)
    billing_runs = build_billing_runs(
        amounts, portfolio.charges.join(leases, "lease_id")
    )
    last_billable_date = F.least(
        F.lit(end_date),
        "lease_termination",
        F.when(~is_true("month_to_month"), F.col("lease_end")),
    )
    start = F.greatest("lease_start", F.lit(start_date))
    stop = F.least("stop", F.date_add(last_billable_date, 1))
    keys = ["lease_id", "item_id", F.trunc("due_date", "month").alias("month")]
    expected_bills = explode_occurrences(billing_runs, "due_date", start, stop).select(
        *keys, F.col("amount").alias("expected")
    )
    invoice_lines = get_invoice_lines(portfolio, start_date, end_date).select(
        *keys, to_money("amount").alias("invoiced")
    )
    expected = to_money(zero_if_null("expected"))
    invoiced = to_money(zero_if_null("invoiced"))
    difference = to_money(invoiced - expected)
    output_columns = alias_columns(
        expected=expected,
        invoiced=invoiced,
        difference=difference,
        finding=F.expr(_FINDING_EXPR),
    )
    return (
        expected_bills.unionByName(invoice_lines, allowMissingColumns=True)
        .groupBy("lease_id", "item_id", "month")
        .agg(*alias_columns(expected=F.sum("expected"), invoiced=F.sum("invoiced")))
        .select("lease_id", "item_id", "month", *output_columns)
        .filter("item_id IS NOT NULL AND difference <> 0")
        .join(portfolio.leases, "lease_id", "semi")
    )
