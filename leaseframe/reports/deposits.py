"""Deposit register report: billed, paid and refunded amounts for each invoiced deposit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import (
    ColumnOrName,
    is_true,
    alias_columns,
    flag_label,
)
from leaseframe.functions.numbers import round_to_cents, zero_if_null, sum_or_zero
from leaseframe.functions.tenure import is_binding
from leaseframe.functions.text import natural_key
from leaseframe.operators.deposits import (
    get_invoices_for_keys,
    parse_invoice_dates,
    unit_deposits,
)
from leaseframe.operators.estate import PROPERTY_NAME_KEYS, leases_in_scope, with_tenant
from leaseframe.operators.joins import splittable_join
from leaseframe.reports.base import LineReport, shared_rows
from leaseframe.selection import FlagFilter, TextFilter, matches_filter

_TOTAL_COLUMNS = ("original_amount", "amount_paid", "refunded", "balance")


@dataclass(frozen=True)
class DepositRegister(LineReport):
    """One row per invoiced deposit that has a unit, its own tenant and a binding lease with a property.

    Amounts are joined on invoice number, so deposits that share an invoice each show that invoice's amounts.
    """

    SECTIONS = ("detail", "property_totals")

    statuses: TextFilter = None
    lease_names: TextFilter = None
    deposit_types: TextFilter = None
    refundable: FlagFilter = None

    def register(self) -> DataFrame:
        """Return the selected deposits from the application tables, without ledger data."""
        portfolio = self.portfolio
        leases_df = leases_in_scope(portfolio, self.scope).filter(
            is_binding()
            & matches_filter("status", self.statuses)
            & matches_filter("lease_name", self.lease_names)
        )
        deposits_df = (
            portfolio.deposits.filter("invoice_number <> ''")
            .filter(
                matches_filter("deposit_type", self.deposit_types)
                & matches_filter(is_true("refundable"), self.refundable)
            )
            .withColumnRenamed("deposit_tenant_id", "tenant_id")
            .join(leases_df.drop("tenant_id"), "lease_id")
            .join(portfolio.units.drop("property_id"), "unit_id")
        )
        return with_tenant(deposits_df, portfolio).select(
            *PROPERTY_NAME_KEYS,
            "property_id",
            "deposit_id",
            "lease_id",
            "lease_name",
            "unit_name",
            "unit_location_id",
            "customer_id",
            "tenant_name",
            "deposit_type",
            flag_label("refundable", "Yes", "No").alias("refundable"),
            "invoice_number",
        )

    def lines(self) -> DataFrame:
        """Return the `register` rows enriched with each invoice's state and amounts."""
        return self._balances

    def order(self) -> list[ColumnOrName]:
        return ["property_name", natural_key("unit_name"), "deposit_id"]

    def property_totals(self) -> DataFrame:
        """Return the deposit count and amount totals per property name."""
        total_aggs = (
            round_to_cents(sum_or_zero(name)).alias(name) for name in _TOTAL_COLUMNS
        )
        return self._balances.groupBy(*PROPERTY_NAME_KEYS).agg(
            F.count("*").alias("deposits"), *total_aggs
        )

    @shared_rows
    def _balances(self) -> DataFrame:
        """Deposit balances. An invoice's refund is that of its lowest `deposit_id`, minus ledger reversals."""
        refunds_df = (
            unit_deposits(self.portfolio, self.scope)
            .groupBy("invoice_number")
            .agg(F.min_by("refunded", "deposit_id").alias("refunded"))
        )
        register_df = self.register()
        ledger_df = get_invoices_for_keys(
            self.portfolio, self.scope, "invoice_number", register_df
        )
        invoices_df = parse_invoice_dates(ledger_df).drop(
            "lease_id", "lease_name", "customer_id"
        )
        invoice_amounts_df = invoices_df.join(refunds_df, "invoice_number", "full")
        net_refunded = zero_if_null("refunded") - zero_if_null(
            F.when(F.col("is_reversed"), F.col("reversed_amount"))
        )
        return splittable_join(
            register_df, invoice_amounts_df, ["invoice_number"], "left"
        ).select(
            *register_df.columns,
            "state",
            "original_amount",
            "amount_paid",
            *alias_columns(
                paid_date=F.col("full_payment_date"),
                refunded=round_to_cents(net_refunded),
                balance=round_to_cents(zero_if_null("amount_paid") - net_refunded),
            ),
        )
