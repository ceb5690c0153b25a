"""Tests for the move-in/out, expiration, sales, deposit and abstract reports against hand-computed results."""

from datetime import datetime
from decimal import Decimal

from leaseframe import Scope, reports
from tests.building import amount, day
from tests.comparing import collect_by_key, collect_dicts, values

START, END = day("2024-01-01"), day("2025-01-01")


def test_move_ins_measure_vacancy_from_previous_lease_end(export):
    def add_move_in(unit_id: int, move_in_date: str) -> None:
        export.lease(
            10 + unit_id,
            [unit_id],
            lease_start=day(move_in_date),
            move_in=day(move_in_date),
        )

    area_items = [{"square_footage_type": "Usable", "sq_ft": 900.0, "as_of_date": END}]
    export.letting(1, lease_end=day("2024-01-31"))
    export.letting(2, lease_end=day("2024-05-01"))
    export.unit(3, square_footage_items=area_items)
    export.unit(4)
    for unit_id, move_in_date in {
        1: "2024-05-01",
        2: "2024-05-01",
        3: "2024-03-01",
        4: "2025-01-01",
    }.items():
        add_move_in(unit_id, move_in_date)

    detail_df = reports.MoveIns(
        export.portfolio(), START, END, area_type="Usable"
    ).detail()
    assert values(
        detail_df, "unit_name", "area", "unit_status", "vacancy_months", "vacancy_years"
    ) == [
        ("U1", 1000, "OCCUPIED", 3, Decimal("0.25")),
        ("U2", 1000, "OCCUPIED", None, 0),
        ("U3", 900, "VACANT", 2, Decimal("0.16")),
    ]


def test_move_outs_can_span_date_range_and_ignore_lease_end(export):
    export.letting(
        10, intended_move_out=day("2023-12-01"), actual_move_out=day("2025-02-01")
    )
    export.letting(2, lease_end=day("2024-06-30"))
    export.letting(3, lease_end=END)
    portfolio = export.portfolio()
    assert values(reports.MoveOuts(portfolio, START, END).detail(), "unit_name") == [
        "U2",
        "U10",
    ]
    assert values(
        reports.MoveOuts(portfolio, START, END, ignore_end_date=True).lines(),
        "unit_name",
    ) == ["U10"]


def test_date_bounds_are_exclusive_for_clauses_and_inclusive_for_insurance(export):
    expiration_dates = [START, day("2024-06-01"), day("2024-07-01"), END, None]
    policies = [
        {"id": n, "expiration_date": expiry, "insurance_type": "Fire"}
        for n, expiry in enumerate(expiration_dates)
    ]
    export.letting(
        1,
        insurances=[
            *policies,
            {"id": 9, "expiration_date": START, "insurance_type": "Flood"},
        ],
    )
    for clause_id, expiry in enumerate(expiration_dates):
        export.add(
            "lease_options",
            id=clause_id,
            lease_id=1,
            expiration_date=expiry,
            lease_category=f"Kind {9 - clause_id}",
        )
    portfolio = export.portfolio()

    def get_expiring_policy_ids(**options) -> list[int]:
        report = reports.ExpiringInsurance(
            portfolio, START, END, insurance_types=["Fire"], **options
        )
        return sorted(values(report.lines(), "insurance_id"))

    assert values(
        reports.ExpiringClauses(portfolio, START, END).detail(), "clause_id"
    ) == [2, 1]
    assert get_expiring_policy_ids() == [0, 1, 2, 3]
    assert get_expiring_policy_ids(ignore_end_date=True) == [0, 1, 2, 3, 4]


def test_lease_list_and_expirations_filter_by_unit_property_and_status(export):
    export.property(2, property_type="Office")
    export.unit(1, area=125.0, property_id=2)
    export.unit(2, area=99_875.0, property_id=2)
    export.lease(1, [1], lease_end=END)
    export.lease(2, [2], lease_end=END, status="future")
    export.letting(3, lease_end=END)
    portfolio = export.portfolio()
    filters = {"statuses": ["current"], "scope": Scope(1, property_types=["Office"])}
    assert values(
        reports.LeaseList(portfolio, **filters).lines(), "lease_id", "property_name"
    ) == [(1, "P2")]
    assert values(
        reports.LeaseExpirations(portfolio, START, END, **filters).schedule(),
        "pct_of_property",
    ) == [0.12]


def test_missing_sales_counts_per_unit_and_omits_non_reporting_tenants_by_default(
    export,
):
    terms = [{"overage_start_date": day("2023-01-01"), "overage_end_date": END}]
    export.unit(1)
    export.unit(2)
    export.lease(1, [1, 2], rent_percentages=terms)
    export.lease(2, [2], rent_percentages=terms)
    export.lease(3, [2], rent_percentages=terms)
    export.sale(1, "2024-07-02", 100.0)
    portfolio = export.portfolio()
    as_of = day("2024-07-15")

    columns = (
        "lease_id",
        "unit_names",
        "month_0_name",
        "sales_0",
        "status_0",
        "status_1",
    )
    assert values(reports.MissingSales(portfolio, as_of).lines(), *columns) == [
        (1, "U1/U2", "Jul", 200, "CER", " * ")
    ]
    full_report = reports.MissingSales(
        portfolio, as_of, ["L1", "L2"], include_silent=True, count_sales_once=True
    )
    assert collect_by_key(full_report.lines(), "lease_id", "sales_0", "status_0") == {
        1: (100, "CER"),
        2: (0, " * "),
    }


def test_reversal_offsets_deposit_refunds(export):
    export.letting(1)
    export.deposit(1, refunds=[200.0, 100.0], deposit_type="Cash")
    export.deposit(2, deposit_type="Cash")
    export.deposit(3, deposit_type="Cash", refundable=True)
    export.deposit(4, deposit_type="Bond")
    for _ in range(2):
        export.invoice(
            1,
            amount_paid=1000.0,
            is_reversed=True,
            reversed_amount=100.0,
            full_payment_date="1/1/0001",
        )
    detail_df = reports.DepositRegister(
        export.portfolio(), deposit_types=["Cash"], refundable=[False]
    ).detail()
    assert values(
        detail_df, "deposit_id", "amount_paid", "paid_date", "refunded", "balance"
    ) == [
        (1, 1000, None, 200, 800),
        (2, None, None, 0, 0),
    ]


def test_abstract_arrays_are_sorted_and_do_not_fan_out(export):
    export.unit(1, area=0.0)
    export.unit(2)
    steps = [
        {"id": 2, "grace_days": None},
        {"id": 3, "grace_days": 5.0, "frequency": "Monthly", "repeat_factor": 2},
    ]
    export.lease(
        1, [1, 2], late_charges=[{"id": 1, "steps": steps}], move_in=day("2020-02-01")
    )
    export.lease(2, [2])
    export.charge(
        1, amount(600.0, "2026-01-01"), amount(500.0, "2023-01-01"), amount(400.0)
    )
    export.invoice(1, amount_paid=50.0, amount_refunded=20.0)

    [document] = collect_dicts(
        reports.LeaseAbstract(export.portfolio(), START, lease_names=["L1"]).documents()
    )
    assert [
        (charge["unit_id"], charge["charge_status"], charge["annual_psf"])
        for charge in document["charges"]
    ] == [
        (1, "Historical", 4800),
        (1, "Current", 6000),
        (1, "Future", 7200),
        (2, None, None),
    ]
    assert [charge["frequency_label"] for charge in document["late_charges"]] == [
        "Monthly: 2",
        None,
    ]
    assert document["invoices"] == [
        {"invoice_number": "I1", "amount_paid": 50, "amount_refunded": 20}
    ]
    assert (document["move_in"], document["deposits"], document["clauses"]) == (
        day("2020-02-01"),
        [],
        [],
    )


def test_historical_abstract_includes_records_deleted_on_or_after_as_of_date(export):
    export.letting(1)
    export.charge(2, item="CAM", deleted_at=datetime(2024, 1, 1))
    export.charge(3, item="TAX", deleted_at=datetime(2023, 12, 31, 23, 59, 59))
    documents_df = reports.HistoricalLeaseAbstract(
        export.portfolio(), START
    ).documents()
    assert values(documents_df, "item_ids", "clause_ids") == [(["CAM", "RENT"], [])]
