"""Data quality checks for the source tables and reconciliation against the ledger."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import alias_columns
from leaseframe.functions.numbers import round_to_cents, zero_if_null
from leaseframe.operators.estate import LEASE_UNIT_KEYS, get_lease_units, leased_units
from leaseframe.operators.joins import anti_join, splittable_join
from leaseframe.operators.lookups import classify_charges, with_refunds
from leaseframe.operators.renewals import tenancies
from leaseframe.sources.portfolio import Portfolio


def find_integrity_violations(portfolio: Portfolio) -> DataFrame:
    """Return `rule` and `row_id` for units, leases and charges that reports would silently drop or double-bill."""
    units = portfolio.units
    leases = portfolio.leases
    charges = portfolio.charges
    leases_with_units = leased_units(portfolio).select("lease_id").distinct()
    invalid_ids_by_rule = {
        "unit_without_property": units.join(
            portfolio.properties, "property_id", "anti"
        ).select("unit_id"),
        "lease_without_tenant": leases.join(
            portfolio.tenants, "tenant_id", "anti"
        ).select("lease_id"),
        "lease_without_unit": leases.join(leases_with_units, "lease_id", "anti").select(
            "lease_id"
        ),
        "lease_ends_before_start": leases.filter("lease_end < lease_start").select(
            "lease_id"
        ),
        "charge_off_lease": anti_join(
            charges, portfolio.lease_units, LEASE_UNIT_KEYS
        ).select("charge_id"),
        "charge_without_control": classify_charges(charges, portfolio)
        .filter("NOT (is_rent OR is_other)")
        .select("charge_id"),
    }
    violations = (
        ids.select(F.lit(rule), "*") for rule, ids in invalid_ids_by_rule.items()
    )
    return reduce(DataFrame.union, violations, _find_amount_violations(portfolio))


def _find_amount_violations(portfolio: Portfolio) -> DataFrame:
    """Find charges with no amounts or with conflicting amounts on the same date, in a single scan of the amounts."""
    conflict_counts = (
        portfolio.amounts.groupBy("charge_id", "effective_date")
        .agg(F.expr("min(amount) <> max(amount) AS differs"))
        .groupBy("charge_id")
        .agg(F.expr("count_if(differs AND effective_date IS NOT NULL) AS conflicts"))
    )
    return (
        portfolio.charges.join(conflict_counts, "charge_id", "left")
        .filter("conflicts IS NULL OR conflicts > 0")
        .selectExpr(
            "if(conflicts > 0, 'conflicting_amounts', 'charge_without_amount') AS rule",
            "charge_id AS row_id",
        )
    )


def find_duplicate_leases(portfolio: Portfolio) -> DataFrame:
    """Find binding leases that are likely duplicates, which cause the rent roll to double-bill their units.

    A lease is a duplicate if a lease with a lower id has the same tenant, start date, end date and at least one shared
    unit. `original_lease_id` is the lowest such id, and `repeated_units` is the number of duplicated units.
    """
    lease_terms = (
        get_lease_units(portfolio, tenancies(portfolio))
        .filter("unit_id IS NOT NULL")
        .select(
            "lease_id",
            F.struct("tenant_id", "unit_id", "lease_start", "lease_end").alias("term"),
        )
    )
    originals = lease_terms.groupBy("term").agg(
        F.min("lease_id").alias("original"), F.count("*").alias("entries")
    )
    return (
        splittable_join(lease_terms, originals.filter("entries > 1"), ["term"])
        .filter("lease_id > original")
        .groupBy("lease_id", "term.tenant_id", "term.lease_start", "term.lease_end")
        .agg(
            *alias_columns(
                original_lease_id=F.min("original"), repeated_units=F.count("*")
            )
        )
    )


def reconcile_deposits(portfolio: Portfolio) -> DataFrame:
    """Return one row per invoice number in the deposits or the ledger, with the first matching `finding`."""
    deposit_totals = (
        with_refunds(portfolio.deposits.filter("invoice_number <> ''"), portfolio)
        .groupBy("invoice_number")
        .agg(
            *alias_columns(
                deposits=F.count("*"),
                refunded=F.sum("refunded"),
                deposit_lease_id=F.min("lease_id"),
            )
        )
    )
    ledger_invoices = portfolio.invoices.filter("invoice_number <> ''").withColumn(
        "in_ledger", F.lit(True)
    )
    finding_sql = """CASE
        WHEN in_ledger IS NULL THEN 'not_in_ledger'
        WHEN deposits = 0 THEN 'no_deposit'
        WHEN deposits > 1 THEN 'shared_invoice'
        WHEN NOT deposit_lease_id <=> lease_id THEN 'lease_differs'
        WHEN app_refunded <> ledger_refunded THEN 'refund_differs'
        ELSE 'matched'
    END"""
    metric_columns = {
        "deposits": zero_if_null("deposits"),
        "app_refunded": round_to_cents(zero_if_null("refunded")),
        "ledger_refunded": round_to_cents(zero_if_null("amount_refunded")),
    }
    joined = deposit_totals.join(ledger_invoices, "invoice_number", "full").withColumns(
        metric_columns
    )
    return joined.selectExpr(
        "invoice_number", *metric_columns, f"{finding_sql} AS finding"
    )
