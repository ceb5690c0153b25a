"""Schemas for the application export, the two accounting feeds and the owners' billing tables.

The application has 23 tables. The export keeps ten as top-level tables and nests the other 13 inside their parent
rows as arrays of structs. Every row and nested record has a `deleted_at` timestamp, which is set on soft delete.
"""


def _record(fields: str) -> str:
    return f"{fields}, deleted_at timestamp_ntz"


def _entries(fields: str) -> str:
    return f"array<struct<{_record(fields)}>>"


_CHARGE_CONTROLS = _entries("item_id string, base_rent boolean")
_MEASUREMENTS = _entries("square_footage_type string, sq_ft double, as_of_date date")
_UTILITIES = _entries("name string, description string")
_RENT_PERCENTAGES = _entries(
    "overage_start_date date, overage_end_date date, months_frequency int, item_id string, sale_type string"
)
_INSURANCES = _entries(
    "id bigint, insurance_type string, company string, policy_number string, email_to string, email_cc string, "
    "effective_date date, expiration_date date, notification_date date, insurance_value double"
)
_LATE_CHARGE_STEPS = _entries(
    "id bigint, late_charge_type string, grace_days double, frequency string, repeat_factor int, "
    "calculation_type string, flat_amount double, percentage double, created_at timestamp_ntz"
)
_LATE_CHARGES = _entries(
    "id bigint, description string, minimum_lease_balance double, suppress_charge_under double, process_by string, "
    f"created_at timestamp_ntz, steps {_LATE_CHARGE_STEPS}"
)
_EXPENSE_CATEGORIES = _entries("manual_percent double")
_RECOVERY_CONTROL = _record(
    "name string, calculation_control_base_amount double, calculation_control_base_year string, "
    f"expense_categories {_EXPENSE_CATEGORIES}"
)
_CPI_CONTROLS = _entries(
    "next_adjustment_date date, index_1 string, area_1 string, floor_percent double"
)
_CPI_HISTORY = _entries(
    "created_at timestamp_ntz, charges_detail string, calculation_details string"
)
_REFUNDS = _entries("id bigint, amount double")

APPLICATION_SCHEMAS = {
    "properties": _record(
        "id bigint, name string, entity_id string, company_relation_id bigint, property_location_id string, "
        "department string, class_id string, status string, property_type string, "
        f"charge_controls {_CHARGE_CONTROLS}, square_footage_items {_MEASUREMENTS}"
    ),
    "units": _record(
        "id bigint, property_id bigint, unit_location_id string, name string, city string, floorplan string, "
        "unit_class string, total_square_footage double, status string, available date, actual_move_in_date date, "
        f"square_footage_items {_MEASUREMENTS}, utilities {_UTILITIES}"
    ),
    "tenants": _record(
        "id bigint, tenant_id string, vendor_id string, name string, email string, balance double"
    ),
    "leases": _record(
        "id bigint, name string, property_id bigint, company_relation_id bigint, primary_tenant_id bigint, "
        "created_at timestamp_ntz, lease_start date, lease_end date, move_in date, intended_move_out date, "
        "actual_move_out date, status string, month_to_month boolean, lease_termination date, "
        f"reason_for_termination string, rent_percentages {_RENT_PERCENTAGES}, insurances {_INSURANCES}, "
        f"late_charges {_LATE_CHARGES}"
    ),
    "lease_units": _record("lease_id bigint, unit_id bigint, move_in date"),
    "lease_recurring_charges": _record(
        "id bigint, lease_id bigint, unit_id bigint, order_entry_item_id string, recovery_control_id bigint, "
        f"terminate_date date, recovery_control struct<{_RECOVERY_CONTROL}>, cpi_controls {_CPI_CONTROLS}, "
        f"cpi_history {_CPI_HISTORY}"
    ),
    "lease_recurring_charge_amounts": _record(
        "recurring_charge_id bigint, amount double, frequency string, effective_date date"
    ),
    "lease_deposits": _record(
        "id bigint, lease_id bigint, unit_id bigint, tenant_id bigint, company_relation_id bigint, "
        "deposit_type string, refundable boolean, invoice_number string, letter_of_credit_amount double, "
        "letter_of_credit_attachment string, letter_of_credit_bank string, letter_of_credit_expiration_date date, "
        f"refunds {_REFUNDS}"
    ),
    "lease_options": _record(
        "id bigint, lease_id bigint, property_id bigint, unit_id bigint, lease_category string, "
        "notification_date date, expiration_date date, property_manager_email string, description string, "
        "note string, sent boolean, created_at timestamp_ntz"
    ),
    "sales_entry": _record(
        "lease_id bigint, transaction_date date, sales_volume double"
    ),
}

FEED_SCHEMAS = {
    "invoice_ledger": (
        "invoice_number string, lease_id bigint, lease_name string, original_amount double, amount_due double, "
        "amount_paid double, amount_refunded double, balance double, full_payment_date string, state string, "
        "customer_id string, invoice_date string, due_date string, base_currency string, is_reversed boolean, "
        "reversed_amount double"
    ),
    "unit_status_feed": (
        "name string, unit_location_id string, status string, manager_id string, manager_name string, "
        "company_relation_id bigint"
    ),
}

# The accounting service can also supply the ledger pre-aggregated by lease. It is not part of the export.
LEASE_LEDGER = "lease_ledger"
LEASE_LEDGER_SCHEMA = (
    "lease_id bigint, invoices bigint, original_amount double, amount_due double, amount_paid double, "
    "amount_refunded double, balance double"
)

BILLING_SCHEMAS = {
    "percentage_rent_tiers": _record(
        "lease_id bigint, item_id string, breakpoint double, percentage double"
    ),
    "rent_invoices": _record(
        "id bigint, lease_id bigint, invoice_date date, due_date date, amount double, "
        "lines array<struct<item_id string, amount double>>"
    ),
    "rent_payments": _record(
        "id bigint, lease_id bigint, invoice_id bigint, paid_date date, amount double"
    ),
    "operating_expenses": _record(
        "id bigint, property_id bigint, category string, expense_year int, amount double"
    ),
}

SCHEMAS = APPLICATION_SCHEMAS | FEED_SCHEMAS | BILLING_SCHEMAS
