"""Arrears aging: each lease's outstanding balance by days past due."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.billing.books import (
    filter_portfolio_by_scope,
    get_valid_invoices,
    get_valid_payments,
)
from leaseframe.functions.columns import alias_columns
from leaseframe.functions.numbers import to_money, sum_or_zero
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

# Maps each aging bucket to its SQL predicate on days past due.
_AGING_BUCKETS = {
    "not_due": "days <= 0",
    "days_1_30": "days BETWEEN 1 AND 30",
    "days_31_60": "days BETWEEN 31 AND 60",
    "days_61_90": "days BETWEEN 61 AND 90",
    "days_over_90": "days > 90",
}


def compute_arrears_aging(
    portfolio: Portfolio, as_of: date, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Compute each lease's outstanding rent by aging bucket, `unapplied` credit and net `balance` on `as_of`.

    A payment is applied to the invoice it references within the same lease. Unmatched payments, overpayments and credit
    notes are applied to the oldest invoices first. Amounts are pre-aggregated by due date, so each lease's window
    partition is bounded by the number of distinct dates.
    """
    portfolio = filter_portfolio_by_scope(portfolio, scope)
    issued_invoices = get_valid_invoices(portfolio).filter(
        F.col("invoice_date") <= as_of
    )
    received_payments = get_valid_payments(portfolio).filter(
        F.col("paid_date") <= as_of
    )
    invoices = issued_invoices.select("lease_id", "invoice_id", "due_date", "amount")
    payments = received_payments.selectExpr(
        "lease_id", "invoice_id", "NULL AS due_date", "-amount AS amount"
    )
    lease_window = Window.partitionBy("lease_id")
    credit = F.greatest(
        F.sum(F.col("unpaid") - F.col("net")).over(lease_window), F.lit(0)
    )
    unpaid_after_credit = F.greatest(
        F.sum("unpaid").over(lease_window.orderBy("due_date")) - credit, F.lit(0)
    )
    open_amount = F.col("open")
    return (
        invoices.union(payments)
        .groupBy("lease_id", "invoice_id")
        .agg(*alias_columns(due_date=F.max("due_date"), net=to_money(F.sum("amount"))))
        .groupBy("lease_id", "due_date")
        .agg(
            *alias_columns(
                net=F.sum("net"),
                unpaid=F.expr("sum(if(due_date IS NULL, 0, greatest(net, 0)))"),
            )
        )
        .withColumns(
            {
                "open": to_money(F.least("unpaid", unpaid_after_credit)),
                "days": F.datediff(F.lit(as_of), "due_date"),
            }
        )
        .groupBy("lease_id")
        .agg(
            *(
                to_money(sum_or_zero(F.when(F.expr(predicate), open_amount))).alias(
                    bucket
                )
                for bucket, predicate in _AGING_BUCKETS.items()
            ),
            *alias_columns(
                oldest_due=F.min(F.when(open_amount > 0, F.col("due_date"))),
                unapplied=to_money(F.sum(open_amount - F.col("net"))),
                balance=to_money(F.sum("net")),
            ),
        )
        .join(portfolio.leases, "lease_id", "semi")
    )
