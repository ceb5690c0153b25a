"""Test the billing jobs against hand-computed cases."""

from pytest import approx

from leaseframe import Portfolio
from leaseframe.billing.arrears import compute_arrears_aging
from leaseframe.billing.audit import find_billing_discrepancies
from leaseframe.billing.late_fees import late_fees
from leaseframe.billing.percentage_rent import percentage_rent_due
from leaseframe.billing.recoveries import recovery_reconciliation
from leaseframe.billing.statement import build_operating_statement
from tests.building import ExportBuilder, amount, day
from tests.comparing import (
    collect_by_key,
    max_shuffle_rows,
    collect_dicts,
    count_shuffled_rows,
    values,
)


def add_invoice(
    export: ExportBuilder,
    invoice_id: int,
    due_date: str,
    lease: int = 1,
    **item_amounts: float,
) -> None:
    line_items = [
        {"item_id": item_id, "amount": value} for item_id, value in item_amounts.items()
    ]
    dates = {"invoice_date": day(due_date).replace(day=1), "due_date": day(due_date)}
    export.add(
        "rent_invoices",
        id=invoice_id,
        lease_id=lease,
        amount=sum(item_amounts.values()),
        lines=line_items,
        **dates,
    )


def add_payment(
    export: ExportBuilder,
    payment_id: int,
    paid_date: str,
    paid_amount: float,
    invoice: int | None,
    lease: int = 1,
) -> None:
    export.add(
        "rent_payments",
        id=payment_id,
        lease_id=lease,
        invoice_id=invoice,
        paid_date=day(paid_date),
        amount=paid_amount,
    )


def add_operating_expenses(
    export: ExportBuilder, year: int, **category_amounts: float
) -> None:
    for category, value in category_amounts.items():
        export.add(
            "operating_expenses",
            property_id=1,
            category=category,
            expense_year=year,
            amount=value,
        )


def test_percentage_rent_applies_tiers_and_resets_annually(export):
    quarterly_clause = {
        "item_id": "PCT",
        "overage_start_date": day("2024-02-01"),
        "months_frequency": 3,
    }
    export.lease(1, rent_percentages=[quarterly_clause])
    for breakpoint, percentage in ((1000.0, 4.0), (1000.0, 10.0), (2000.0, 5.0)):
        export.add(
            "percentage_rent_tiers",
            lease_id=1,
            item_id="PCT",
            breakpoint=breakpoint,
            percentage=percentage,
        )
    sales = {
        "2024-01-31": 9e6,
        "2024-02-01": 1500.0,
        "2024-06-30": 1500.0,
        "2024-11-05": -600.0,
        "2025-01-01": 900.0,
    }
    for sale_date, volume in sales.items():
        export.sale(1, sale_date, volume)
    rent_due_df = percentage_rent_due(export.portfolio()).orderBy("period_start")
    expected = [(1500, 50, 50), (3000, 150, 100), (2400, 120, -30), (900, 0, 0)]
    assert values(rent_due_df, "year_sales", "earned", "rent_due") == expected


def test_late_fees_recur_on_overdue_amount_until_balance_drops_to_minimum(export):
    monthly_step = {
        "id": 2,
        "late_charge_type": "Recurring",
        "frequency": "Monthly",
        "grace_days": 5.9,
        "percentage": 10.0,
    }
    steps = [{"id": 1, "flat_amount": 25.0}, monthly_step]
    export.lease(
        1,
        late_charges=[
            {"process_by": "Lease", "minimum_lease_balance": 50.0, "steps": steps}
        ],
    )
    add_invoice(export, 1, "2025-01-25", RENT=600.0)
    add_invoice(export, 2, "2025-01-25", CAM=400.0)
    for _ in range(2):
        add_payment(export, 1, "2025-02-28", 400.0, invoice=2)
    add_payment(export, 2, "2025-04-01", 550.0, invoice=None)
    assert collect_by_key(
        late_fees(export.portfolio(), day("2025-07-01")),
        "fee_date",
        "invoice_id",
        "overdue",
        "fee",
    ) == {
        day("2025-01-26"): (1, 1000, 25),
        day("2025-01-31"): (1, 1000, 100),
        day("2025-02-28"): (1, 1000, 100),
        day("2025-03-31"): (1, 600, 60),
    }


def test_late_fees_shuffle_only_required_debts_and_balances(export):
    num_invoices = 50
    export.lease(
        1, late_charges=[{"process_by": "Lease", "steps": [{"flat_amount": 25.0}]}]
    )
    export.lease(2)
    for i in range(num_invoices):
        add_invoice(export, i, "2025-06-01", RENT=100.0)
        add_invoice(export, num_invoices + i, f"{1970 + i}-06-01", lease=2, RENT=100.0)
        add_payment(
            export, i, f"{1970 + i}-06-09", 100.0, invoice=num_invoices + i, lease=2
        )
    fees_df = late_fees(export.portfolio(), day("2025-07-01"))
    assert [(row.invoice_id, row.overdue, row.fee) for row in fees_df.collect()] == [
        (0, 100 * num_invoices, 25)
    ]
    assert 0 < max_shuffle_rows(fees_df) < num_invoices / 5


def test_payments_for_leases_without_fee_steps_are_filtered_before_deduplication(
    export, monkeypatch
):
    num_unrelated_payments = 500
    export.lease(1, late_charges=[{"steps": [{"percentage": 10.0}]}])
    export.lease(2)
    add_invoice(export, 1, "2025-06-01", RENT=100.0)
    for payment_id in (-1, -1, -2):
        add_payment(export, payment_id, "2025-06-01", 20.0, invoice=1)
    for i in range(num_unrelated_payments):
        add_payment(
            export, i, "2025-06-01", 20.0, invoice=1, lease=2 if i % 2 else None
        )
    portfolio = export.portfolio()
    as_of = day("2025-07-01")
    assert values(late_fees(portfolio, as_of), "overdue", "fee") == [(60, 6)]
    assert (
        0
        < count_shuffled_rows(lambda: late_fees(portfolio, as_of), monkeypatch)
        < num_unrelated_payments / 10
    )


def test_invoices_settled_within_grace_period_are_not_shuffled_as_debts(
    export, monkeypatch
):
    num_invoices = 200
    export.lease(
        1, late_charges=[{"steps": [{"grace_days": 5.0, "flat_amount": 25.0}]}]
    )
    for i in range(num_invoices):
        add_invoice(export, i, "2025-06-01", RENT=100.0)
        add_payment(export, i, "2025-06-06" if i else "2025-06-07", 100.0, invoice=i)
    portfolio = export.portfolio()
    as_of = day("2025-07-01")
    assert values(late_fees(portfolio, as_of), "invoice_id", "fee_date") == [
        (0, day("2025-06-07"))
    ]
    assert (
        count_shuffled_rows(lambda: late_fees(portfolio, as_of), monkeypatch)
        < 4 * num_invoices
    )


def test_lease_level_fee_keeps_settled_invoice_id_and_applies_other_payments(export):
    steps = [
        {"id": 1, "grace_days": 2.0, "flat_amount": 1.0},
        {"id": 2, "grace_days": 9.0, "flat_amount": 1.0},
    ]
    export.lease(1, late_charges=[{"process_by": "Lease", "steps": steps}])
    for invoice_id, rent in (
        (1, 100.0),
        (2, 100.0),
        (3, 100.0),
        (4, 100.0),
        (5, 100.0),
        (5, 170.0),
    ):
        add_invoice(export, invoice_id, "2025-06-01", RENT=rent)
    payments = [
        (1, 1, 60.0),
        (1, 3, 40.0),
        (2, 1, 130.0),
        (3, 4, 100.0),
        (4, 1, 100.0),
        (4, 8, -50.0),
        (5, 2, 100.0),
    ]
    for payment_id, (invoice_id, day_of_month, paid_amount) in enumerate(payments):
        add_payment(
            export,
            payment_id,
            f"2025-06-0{day_of_month}",
            paid_amount,
            invoice=invoice_id,
        )
    fees_df = late_fees(export.portfolio(), day("2025-07-01"))
    assert collect_by_key(fees_df, "step_id", "invoice_id", "overdue") == {
        1: (1, 140),
        2: (1, 90),
    }


def test_balances_below_fee_threshold_are_not_shuffled_by_block(spark, export):
    num_years = 50
    export.lease(1, late_charges=[{"steps": [{"flat_amount": 25.0}]}])
    for i in range(num_years):
        add_invoice(export, i, f"{1970 + i}-06-01", RENT=100.0)
        add_payment(export, i, f"{1970 + i}-06-09", 100.0, invoice=i)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fees_df = late_fees(
        Portfolio.from_export(session, export.write()), day("2025-07-01")
    )
    assert [row.fee for row in fees_df.collect()] == [25] * num_years
    assert 0 < max_shuffle_rows(fees_df) <= 2 * num_years


def test_minimum_balance_applies_per_policy_including_negative_and_null(export):
    min_balances = {1: -500.0, 2: None, 3: 200.0}
    steps = [{"flat_amount": 25.0}]
    export.lease(
        1,
        late_charges=[
            {"id": policy_id, "minimum_lease_balance": minimum, "steps": steps}
            for policy_id, minimum in min_balances.items()
        ],
    )
    add_payment(export, 1, "2024-12-01", 150.0, invoice=None)
    for month in range(1, 5):
        add_invoice(export, month, f"2025-0{month}-01", RENT=100.0)
    fees = values(
        late_fees(export.portfolio(), day("2025-07-01")), "policy_id", "invoice_id"
    )
    assert sorted(fees) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 2),
        (2, 3),
        (2, 4),
        (3, 4),
    ]


def test_late_fees_handle_null_keys_duplicate_ids_and_empty_input(export):
    invoice_policy = {"id": 1, "steps": [{"percentage": 10.0}]}
    lease_policy = {"id": 2, "process_by": "Lease", "steps": [{"percentage": 10.0}]}
    for lease_id, policies in {
        1: [invoice_policy, lease_policy],
        2: [invoice_policy],
        3: [lease_policy],
        4: [{"id": 3}],
        None: [invoice_policy],
    }.items():
        export.lease(lease_id, late_charges=policies)
    export.lease(2, late_charges=[invoice_policy])
    assert late_fees(export.portfolio(), day("2025-07-01")).collect() == []
    for lease_id, invoice_id in (
        (1, 1),
        (1, 1),
        (1, None),
        (2, None),
        (2, 2),
        (3, None),
        (4, 4),
        (None, 5),
    ):
        add_invoice(export, invoice_id, "2025-01-01", lease=lease_id, RENT=100.0)
    for lease_id, payment_id in ((1, 1), (1, 1), (2, 2), (None, 3)):
        add_payment(export, payment_id, "2024-12-31", 30.0, invoice=1, lease=lease_id)
    fees_df = late_fees(export.portfolio(), day("2025-07-01")).orderBy(
        "lease_id", "policy_id"
    )
    expected = [
        (1, 1, 1, 14),
        (1, 2, 1, 34),
        (2, 1, 2, 10),
        (2, 1, 2, 10),
        (3, 2, None, 20),
    ]
    assert values(fees_df, "lease_id", "policy_id", "invoice_id", "fee") == expected


def test_credits_settle_the_oldest_arrears_first(export):
    export.lease(1)
    for invoice_id, due_date in enumerate(
        ("2025-01-05", "2025-05-05", "2025-06-05", "2025-07-05", "2025-08-05"), 1
    ):
        add_invoice(export, invoice_id, due_date, RENT=100.0)
    add_payment(export, 1, "2025-06-05", 130.0, invoice=3)
    add_payment(export, 2, "2025-07-01", 90.0, invoice=None)
    add_payment(export, 3, "2025-07-02", 999.0, invoice=2)
    assert collect_dicts(
        compute_arrears_aging(export.portfolio(), day("2025-07-01"))
    ) == [
        {
            "lease_id": 1,
            "not_due": 100,
            "days_1_30": 0,
            "days_31_60": 80,
            "days_61_90": 0,
            "days_over_90": 0,
            "oldest_due": day("2025-05-05"),
            "unapplied": 0,
            "balance": 180,
        }
    ]


def test_audit_flags_missed_rent_step_missing_invoice_and_invoice_after_lease_end(
    export,
):
    export.letting(
        1, amount(100.0), amount(110.0, "2024-02-01"), lease_end=day("2024-03-31")
    )
    for month in (1, 2, 4):
        add_invoice(export, month, f"2024-0{month}-05", RENT=100.0)
    discrepancies_df = find_billing_discrepancies(
        export.portfolio(), day("2024-01-01"), day("2024-12-31")
    ).orderBy("month")
    expected = [(-10, "under_billed"), (-110, "not_invoiced"), (100, "not_agreed")]
    assert values(discrepancies_df, "difference", "finding") == expected


def test_annual_recovery_reconciliation_and_operating_statement(export):
    export.letting(1, lease_start=day("2024-07-02"))
    export.unit(2, area=3000.0)
    export.charge(2, item="CAM")
    recovery_control = {
        "calculation_control_base_year": "2020",
        "expense_categories": [{"manual_percent": 10.0}],
    }
    export.charge(3, item="TAX", recovery_control=recovery_control)
    add_operating_expenses(export, 2024, CAM=8000.0, TAX=5000.0)
    add_operating_expenses(export, 2020, TAX=3000.0)
    add_invoice(export, 1, "2024-12-31", RENT=20_000.0, CAM=900.0)
    add_payment(export, 1, "2024-12-31", 15_000.0, invoice=1)
    portfolio = export.portfolio()

    recoveries = collect_by_key(
        recovery_reconciliation(portfolio, 2024), "item_id", "owed", "balance"
    )
    assert recoveries == {"CAM": approx((1000, 100)), "TAX": approx((100, 100))}
    columns = (
        "base_rent",
        "other_charges",
        "recovery_balance",
        "collected",
        "net_operating_income",
        "income_psf",
    )
    assert values(build_operating_statement(portfolio, 2024), *columns) == [
        approx((20_000, 900, 200, 15_000, 8100, 2.025))
    ]
