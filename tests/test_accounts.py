"""Tests for account statements and company-scoped billing queries."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from leaseframe import Portfolio, Scope, queries
from leaseframe.billing.accounts import build_account_statements
from leaseframe.folders import Folder
from leaseframe.operators.estate import leases_in_scope
from leaseframe.plans.report_run import find_largest_company
from leaseframe.session import run_concurrently
from leaseframe.sinks.publication import VersionedDataset
from tests.building import DELETED_AT, day
from tests.comparing import assert_same_rows, collect_dicts, run_reference_query, values

BILLING_QUERIES = (
    "lease_account_statements",
    "rent_arrears_aging",
    "late_fee_assessment",
    "percentage_rent_due",
    "rent_billing_audit",
    "recovery_reconciliation",
    "property_operating_statement",
)


def test_statement_starts_with_opening_balance_and_is_written_in_line_order(
    spark, export, tmp_path
):
    def invoice(
        invoice_id: int, invoice_date: str, amount: float, lease: int = 1, **overrides
    ) -> None:
        defaults = {
            "lease_id": lease,
            "invoice_date": day(invoice_date),
            "due_date": day(invoice_date),
            "amount": amount,
        }
        export.add("rent_invoices", id=invoice_id, **defaults | overrides)

    export.lease(1)
    export.lease(2, primary_tenant_id=None)
    export.lease(3)
    invoice(9, "2024-12-31", 100.005)
    invoice(8, "2025-01-01", 50.0)
    invoice(7, "2025-07-01", -20.0)
    invoice(6, "2024-06-01", 0.0, lease=2)
    invoice(5, "2025-07-02", 1.0, lease=3)
    invoice(4, "2025-02-01", 1.0, due_date=None)
    invoice(3, "2025-02-01", 1.0, deleted_at=DELETED_AT)
    invoice(2, "2025-02-01", 1.0, lease=404)
    for payment_id, amount in [(2, 60.0), (2, 60.0), (1, -5.0)]:
        export.add(
            "rent_payments",
            id=payment_id,
            lease_id=1,
            paid_date=day("2025-01-01"),
            amount=amount,
        )
    queries.billing.lease_account_statements(
        spark, export.write(), output=str(tmp_path / "out")
    )

    files = (
        VersionedDataset(Folder(spark, tmp_path / "out")).current().files("statements")
    )
    assert [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ] == [
        (
            1,
            0,
            "T1",
            "opening",
            None,
            day("2025-01-01"),
            Decimal("100.01"),
            Decimal("100.01"),
        ),
        (1, 1, "T1", "invoice", 8, day("2025-01-01"), 50, Decimal("150.01")),
        (1, 2, "T1", "payment", 1, day("2025-01-01"), 5, Decimal("155.01")),
        (1, 3, "T1", "payment", 2, day("2025-01-01"), -60, Decimal("95.01")),
        (1, 4, "T1", "invoice", 7, day("2025-07-01"), -20, Decimal("75.01")),
        (2, 0, None, "opening", None, day("2025-01-01"), 0, 0),
    ]
    with pytest.raises(ValueError, match="before it begins"):
        build_account_statements(
            export.portfolio(), day("2025-02-01"), day("2025-01-01")
        )


def test_company_scoped_billing_matches_filtered_full_run(spark, rough_export):
    portfolio = Portfolio.from_export(spark, rough_export)
    scope = Scope(find_largest_company(portfolio))
    lease_ids = set(values(leases_in_scope(portfolio, scope), "lease_id"))

    def assert_scoped_query_matches(query_name: str) -> None:
        all_rows = run_reference_query(rough_export, query_name)
        key, scoped_ids = (
            ("lease_id", lease_ids)
            if "lease_id" in all_rows[0]
            else ("company_relation_id", {scope.company_id})
        )
        expected_rows = [row for row in all_rows if row[key] in scoped_ids]
        assert 0 < len(expected_rows) < len(all_rows), query_name
        assert_same_rows(
            collect_dicts(
                queries.get_query_registry()[query_name](
                    spark, rough_export, scope=scope
                )
            ),
            expected_rows,
        )

    run_concurrently(spark, assert_scoped_query_matches, BILLING_QUERIES)
