"""Helpers for flattening a nested export into the application's tables, using the application's column names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe import Portfolio
from leaseframe.functions.columns import get_scalar_columns
from leaseframe.sources.schemas import BILLING_SCHEMAS

# Maps each child table to (parent table, foreign key column, nested array column in the parent).
_CHILD_TABLES = {
    "property_charge_controls": ("properties", "property_id", "charge_controls"),
    "property_square_footage_items": (
        "properties",
        "property_id",
        "square_footage_items",
    ),
    "unit_square_footage_items": ("units", "unit_id", "square_footage_items"),
    "unit_utilities": ("units", "unit_id", "utilities"),
    "rent_percentages": ("leases", "lease_id", "rent_percentages"),
    "insurances": ("leases", "lease_id", "insurances"),
    "lease_late_charges": ("leases", "lease_id", "late_charges"),
    "lease_late_charge_steps": ("lease_late_charges", "lease_late_charge_id", "steps"),
    "lease_recurring_charge_cpi_controls": (
        "lease_recurring_charges",
        "lease_recurring_charge_id",
        "cpi_controls",
    ),
    "cpi_history": ("lease_recurring_charges", "recurring_charge_id", "cpi_history"),
    "recovery_control_expense_category": (
        "lease_recovery_control",
        "lease_recovery_control_id",
        "expense_categories",
    ),
    "lease_deposit_refunds": ("lease_deposits", "lease_deposit_id", "refunds"),
}
_APPLICATION_NAMES = {
    "leases": {
        "primary_tenant_id": "primaryTenantId",
        "lease_start": "start",
        "lease_end": "end",
    },
    "lease_deposits": {"deposit_type": "type"},
    "lease_options": {"lease_id": "leaseId"},
    "invoice_ledger": {
        "invoice_number": "invoiceNumber",
        "full_payment_date": "fullPaymentDate",
    },
}


def flat_table(exported: Portfolio, table: str) -> DataFrame:
    """Return one of the 23 application tables or a feed in flat form. Billing tables are returned unchanged."""
    if table in BILLING_SCHEMAS:
        return exported.raw(table)
    df = _flatten_table(exported, table)
    return df.select(*get_scalar_columns(df)).withColumnsRenamed(
        _APPLICATION_NAMES.get(table, {"sq_ft": "value"})
    )


def _flatten_table(exported: Portfolio, table: str) -> DataFrame:
    if table == "lease_recovery_control":
        charges_df = exported.raw("lease_recurring_charges").filter(
            "recovery_control IS NOT NULL"
        )
        return charges_df.selectExpr(
            "recovery_control_id AS id", "recovery_control.*"
        ).distinct()
    if table in _CHILD_TABLES:
        parent, foreign_key, array_column = _CHILD_TABLES[table]
        parent_columns = ["property_id"] if table == "insurances" else []
        return _flatten_table(exported, parent).select(
            F.col("id").alias(foreign_key), *parent_columns, F.inline(array_column)
        )
    return exported.raw(table)
