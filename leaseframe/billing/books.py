"""Shared helpers for scoping and reading rent invoices and payments in the billing jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.numbers import to_money
from leaseframe.operators.estate import leases_in_scope
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

_LEASE_CHILD_TABLES = (
    "lease_units",
    "lease_recurring_charges",
    "sales_entry",
    "percentage_rent_tiers",
    "rent_invoices",
    "rent_payments",
)


def filter_portfolio_by_scope(portfolio: Portfolio, scope: Scope) -> Portfolio:
    """Filter the portfolio to leases whose own property is in scope, and its large tables to the related rows.

    An unfiltered scope keeps every lease, including those without a property.
    """
    if scope == UNFILTERED_SCOPE:
        return portfolio
    leases = leases_in_scope(portfolio, scope).select("lease_id")
    charges = portfolio.charges.join(leases, "lease_id", "semi")
    # A lease shares the expenses of its units' properties, regardless of who owns those properties.
    charged_properties = portfolio.units.join(charges, "unit_id", "semi").select(
        "property_id"
    )
    keys_by_table = dict.fromkeys(_LEASE_CHILD_TABLES, leases) | {
        "leases": leases.toDF("id"),
        "lease_recurring_charge_amounts": charges.selectExpr(
            "charge_id AS recurring_charge_id"
        ),
        "operating_expenses": charged_properties.union(
            scope.select(portfolio.properties).select("property_id")
        ),
    }

    def read_scoped_table(table: str) -> DataFrame:
        df = portfolio.raw(table)
        keys = keys_by_table.get(table)
        return (
            df
            if keys is None
            else scope.narrow(df, keys.columns[0], keys).select(*df.columns)
        )

    return portfolio.replace(read=read_scoped_table)


def get_valid_invoices(portfolio: Portfolio) -> DataFrame:
    """Return rent invoices with a non-null due date and `amount`, in exact cents."""
    return portfolio.rent_invoices.withColumn("amount", to_money("amount")).dropna(
        subset=["amount", "due_date"]
    )


def get_valid_payments(portfolio: Portfolio) -> DataFrame:
    """Return payments with a non-null paid date and `amount`, in exact cents. Reversed payments are negative."""
    return portfolio.rent_payments.withColumn("amount", to_money("amount")).dropna(
        subset=["amount", "paid_date"]
    )


def get_invoice_lines(
    portfolio: Portfolio, start_date: date, end_date: date
) -> DataFrame:
    """Return lines with a non-null amount for invoices due in the inclusive date range, keeping duplicates."""
    due_invoices = portfolio.rent_invoices.filter(
        F.col("due_date").between(start_date, end_date)
    )
    return due_invoices.select("lease_id", "due_date", F.inline("lines")).filter(
        "amount IS NOT NULL"
    )
