"""Generate low-cardinality synthetic rows with frequent ties, duplicates, nulls and dangling foreign keys.

The malformed dates and JSON strings are intentional.
"""

from datetime import date, datetime, timedelta
from random import Random

import pyarrow as pa

from tests.building import ExportBuilder, arrow_schema, day

_FIRST_ID = 2**33
_NULL_RATE = 0.06

_TABLE_SIZES = {
    "properties": 9,
    "units": 60,
    "tenants": 8,
    "leases": 220,
    "lease_units": 330,
    "lease_recurring_charges": 500,
    "lease_recurring_charge_amounts": 2000,
    "lease_deposits": 160,
    "lease_options": 120,
    "sales_entry": 2500,
    "invoice_ledger": 120,
    "unit_status_feed": 50,
    "percentage_rent_tiers": 500,
    "rent_invoices": 700,
    "rent_payments": 900,
    "operating_expenses": 300,
}
_FOREIGN_KEYS = {
    "property_id": "properties",
    "unit_id": "units",
    "tenant_id": "tenants",
    "primary_tenant_id": "tenants",
    "lease_id": "leases",
    "recurring_charge_id": "lease_recurring_charges",
    "invoice_id": "rent_invoices",
}

# Boundaries of the standard queries' date ranges, plus calendar edge cases.
_EARLY_DAYS = [
    "2022-07-01",
    "2023-01-01",
    "2024-01-01",
    "2024-02-29",
    "2024-07-01",
    "2024-07-15",
    "2025-01-01",
]
_MIDDLE_DAYS = [
    "2025-01-01",
    "2025-06-01",
    "2025-07-01",
    "2025-07-15",
    "2025-12-01",
    "2026-01-01",
]
_LATE_DAYS = [
    "2026-02-14",
    "2026-03-01",
    "2026-03-29",
    "2026-07-01",
    "2027-01-01",
    "2028-02-29",
    "2030-07-01",
]
_START_DATE_COLUMNS = (
    "lease_start",
    "move_in",
    "overage_start_date",
    "transaction_date",
    "as_of_date",
)

_ITEMS = ["RENT", "RENT", "RENT", "CAM", "TAX", "rent"]
_LEDGER_DATES = [
    "2024-03-09T00:00:00",
    "2025-07-01",
    "6/1/2025 12:00:00 AM",
    "04/02/2025",
    "2025-05-02",
    "0001-01-01T00:00:00",
    "1/1/0001",
    "",
    "soon",
    "2024-02-30",
    "2024-3-9",
    "13/1/2024",
    " 2024-03-09",
    "3/9/24",
]
_TEXTS = [
    "A2",
    "A02",
    "A10",
    "a2",
    "A2 ",
    "Café",
    "Café",
    'B, "1"',
    "\U0001f3e2 7",
    "Ａ",
    "",
]
_COLUMN_VALUES = {
    "properties.status": ["Active", "Active", "Inactive", "active"],
    "units.status": ["active"] * 6 + ["inactive", "Active"],
    "unit_status_feed.status": ["active"] * 6 + ["inactive", "Active"],
    "leases.status": ["current"] * 4 + ["future", "terminated", "canceled", "Current"],
    "company_relation_id": [1, 1, 1, 2],
    "property_type": ["Retail", "Office", "Medical"],
    "floorplan": ["Open", "Corner", "Loft", "", " "],
    "unit_class": ["Shop", "Office", ""],
    "total_square_footage": [0.0, 0.5, 2.5, 800.0, 1000.0, 1234.5, 3200.0],
    "sq_ft": [0.0, 750.0, 990.25, 4000.0],
    "square_footage_type": ["Total", "Total", "Rentable", "Usable", "total"],
    "item_id": _ITEMS,
    "order_entry_item_id": _ITEMS,
    "frequency": ["Monthly"] * 5
    + [
        "Weekly",
        "Bi-weekly",
        "Quarterly",
        "Semi-annually",
        "Annually",
        "One Time",
        "?",
    ],
    "recovery_control_id": [1, 2, 3, 4],
    "floor_percent": [0.0, 2.0, 2.5, 3.25, -1.0],
    "insurance_type": ["General Liability", "General Liability", "Property"],
    "invoice_number": ["", *(f"I{number}" for number in range(130))],
    "category": _ITEMS,
    "expense_year": [2023, 2024, 2024],
    "calculation_control_base_year": [
        "2023",
        "2023",
        "2024",
        "2019",
        "FY23",
        "2023\n",
        "",
    ],
    "process_by": ["Lease", "Invoice"],
    "late_charge_type": ["Recurring", "Recurring", "One Time"],
    "invoice_ledger.invoice_date": _LEDGER_DATES,
    "invoice_ledger.due_date": _LEDGER_DATES,
    "full_payment_date": _LEDGER_DATES,
    "charges_detail": [
        '{"newChargeAmount": 1030.005, "previousChargeAmount": "1000", "finalAdjustmentAmount": 30.005}',
        '{"newChargeAmount": "n/a", "previousChargeAmount": 0, "finalAdjustmentAmount": "-2.5"}',
        '{"newChargeAmount": 123456789012, "previousChargeAmount": null}',
        '{"newChargeAmount": 1030.5, "previousCharge',
    ],
    "calculation_details": [
        '{"currentCPIDate": "2025-03-01T22:30:00-05:00", "previousCPIDate": "2024-03-01"}',
        '{"currentCPIDate": "2025-03-01T00:30:00+02:00", "previousCPIDate": "2024-03-01T23:59:59"}',
        '{"currentCPIDate": "n/a", "previousCPIDate": "2024-02-30"}',
        '{"currentCPIDate": "2025-03-01", "prev',
    ],
}
_MONEY = [0.0, -45.5, 0.06, 100.0, 100.0, 150.0, 999.99, 1234.5, 3100.0, 12000.18]
_TIMES = [
    datetime(2024, 5, 5),
    datetime(2025, 6, 30, 23, 59, 59),
    datetime(2025, 7, 1),
    datetime(2025, 8, 1, 12),
]


def populate_edge_case_rows(export: ExportBuilder, seed: int) -> None:
    """Populate every table with random rows.

    Only ids are unique. Payments that share an id and ledger rows that share an invoice number are exact duplicates.
    """
    rng = _RandomValueGenerator(seed)
    for table, size in _TABLE_SIZES.items():
        schema = arrow_schema(table)
        rows = [
            {field.name: rng.value(table, field) for field in schema}
            for _ in range(size)
        ]
        if table == "invoice_ledger":
            rows = list(
                {
                    row["invoice_number"]: row
                    for row in rows
                    if row["invoice_number"] is not None
                }.values()
            )
        if table in ("lease_recurring_charges", "lease_deposits"):
            for row in rng.sample(rows, size * 9 // 10):
                lease_unit = rng.choice(export.rows["lease_units"])
                row.update(
                    lease_id=lease_unit["lease_id"], unit_id=lease_unit["unit_id"]
                )
        if table == "rent_payments":
            for row in rng.sample(rows, size * 3 // 4):
                invoice = rng.choice(export.rows["rent_invoices"])
                row.update(lease_id=invoice["lease_id"], invoice_id=invoice["id"])
        if "id" in schema.names:
            rows = [row | {"id": _FIRST_ID + index} for index, row in enumerate(rows)]
        if "id" not in schema.names or table == "rent_payments":
            rows += rng.sample(rows, len(rows) // 8)
        export.rows[table] = rows


class _RandomValueGenerator(Random):
    def value(self, table: str, field: pa.Field):
        if field.name == "deleted_at":
            return self.choice(_TIMES) if self.random() < _NULL_RATE else None
        if self.random() < _NULL_RATE:
            return None
        if choices := _COLUMN_VALUES.get(f"{table}.{field.name}") or _COLUMN_VALUES.get(
            field.name
        ):
            return self.choice(choices)
        if pa.types.is_list(field.type):
            entries = [
                self._record(field.type.value_type) for _ in range(self.randrange(6))
            ]
            return entries + entries[: self.randrange(2)]
        if pa.types.is_struct(field.type):
            return self._record(field.type)
        if pa.types.is_date(field.type):
            return self._day(field.name)
        if pa.types.is_integer(field.type):
            parent_table = _FOREIGN_KEYS.get(field.name)
            return (
                _FIRST_ID + self.randint(0, _TABLE_SIZES[parent_table])
                if parent_table
                else self.randrange(4)
            )
        values_by_type = {
            pa.bool_(): [True, False],
            pa.float64(): _MONEY,
            pa.string(): _TEXTS,
            pa.timestamp("us"): _TIMES,
        }
        return self.choice(values_by_type[field.type])

    def _record(self, struct_type: pa.StructType) -> dict:
        return {field.name: self.value("entry", field) for field in struct_type}

    def _day(self, column_name: str) -> date:
        anchor_dates = (
            _EARLY_DAYS
            + _MIDDLE_DAYS
            + ([] if column_name in _START_DATE_COLUMNS else _LATE_DAYS)
        )
        return day(self.choice(anchor_dates)) + timedelta(
            self.choice([-31, -1, -1, 0, 0, 0, 1, 12, 30])
        )
