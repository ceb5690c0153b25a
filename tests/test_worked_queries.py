"""Tests for analytics and audit queries against hand-calculated results, as of the default reporting date (2025-07-01)."""

from decimal import Decimal

from pytest import approx

from leaseframe.queries import leases, month_end, occupancy, rent_rolls, revenue
from tests.building import amount, day
from tests.comparing import collect_by_key, values


def test_critical_dates_exclude_price_changes_after_fixed_term_ends(spark, export):
    rent_steps = (amount(110.0, "2025-08-01"), amount(120.0, "2025-10-01"))
    export.letting(1, *rent_steps, lease_end=day("2025-08-31"))
    export.charge(
        3, item="CAM", cpi_controls=[{"next_adjustment_date": day("2025-09-01")}]
    )
    export.letting(2, *rent_steps, lease_end=day("2025-01-31"), month_to_month=True)
    assert sorted(
        values(
            leases.critical_dates(spark, export.write()), "lease_id", "due_on", "event"
        )
    ) == [
        (1, day("2025-08-01"), "price_step"),
        (1, day("2025-08-31"), "lease_end"),
        (2, day("2025-08-01"), "price_step"),
        (2, day("2025-10-01"), "price_step"),
    ]


def test_deposit_aging_uses_balances_as_of_reporting_date(spark, export):
    export.lease(1)
    export.invoice(
        1,
        original_amount=500.0,
        amount_due=200.0,
        invoice_date="2025-01-01",
        due_date="2025-01-31",
    )
    export.invoice(
        2,
        original_amount=70.0,
        amount_due=0.0,
        due_date="6/30/2025",
        full_payment_date="2025-07-02",
    )
    export.invoice(
        3,
        original_amount=9.0,
        amount_due=0.0,
        due_date="6/30/2025",
        full_payment_date="2025-07-01",
    )
    export.invoice(4, original_amount=9.0, amount_due=9.0, invoice_date="2025-07-02")
    aging_df = month_end.deposit_aging(spark, export.write())
    assert values(
        aging_df, "open_invoices", "total_due", "days_1_to_30", "days_over_90"
    ) == [(2, 270, 70, 200)]


def test_deposit_reconciliation_classifies_each_ledger_mismatch(spark, export):
    for deposit_id in (1, 2, 3, 4):
        export.deposit(deposit_id, refunds=[10.0])
    export.invoice(1, amount_refunded=10.0)
    export.invoice(2, amount_refunded=5.0)
    export.invoice(3, lease_id=2)
    export.invoice(5)
    assert collect_by_key(
        month_end.deposit_reconciliation(spark, export.write()),
        "invoice_number",
        "finding",
    ) == {
        "I1": "matched",
        "I2": "refund_differs",
        "I3": "lease_differs",
        "I4": "not_in_ledger",
        "I5": "no_deposit",
    }


def test_insurance_coverage_gaps_count_days_between_policies(spark, export):
    periods = (
        ("2020-01-01", "2025-02-28"),
        ("2024-01-01", "2025-03-10"),
        ("2025-03-21", "2030-01-01"),
    )
    policies = [
        {
            "insurance_type": "General Liability",
            "effective_date": day(start),
            "expiration_date": day(end),
        }
        for start, end in periods
    ]
    export.lease(1, insurances=policies)
    gaps_df = leases.insurance_coverage_gaps(spark, export.write())
    assert values(gaps_df, "uncovered_days", "first_uncovered") == [
        (10, day("2025-03-11"))
    ]


def test_gap_between_leases_counts_as_vacancy_and_lowers_occupancy(spark, export):
    export.letting(1, lease_end=day("2024-02-10"))
    export.lease(2, [1], lease_start=day("2024-04-01"))
    export.unit(3, area=3000.0)
    export.lease(3, [3])
    export_path = export.write()
    vacancies_df = occupancy.vacancy_spells(spark, export_path)
    assert values(vacancies_df, "unit_id", "first_day", "days") == [
        (1, day("2024-02-11"), 50)
    ]
    assert collect_by_key(
        occupancy.occupancy_trend(spark, export_path).filter("occupancy < 1"),
        "month",
        "occupancy",
    ) == {day("2024-03-01"): 0.75}


def test_area_reconciliation_compares_property_area_with_unit_total(spark, export):
    measurements = [("2020-01-01", 1200.0), ("2025-07-02", 9000.0)]
    area_items = [
        {"square_footage_type": "Total", "as_of_date": day(as_of), "sq_ft": area}
        for as_of, area in measurements
    ]
    export.property(2, square_footage_items=area_items)
    export.unit(1, property_id=2)
    areas_df = occupancy.area_reconciliation(spark, export.write())
    assert collect_by_key(areas_df, "property_id", "difference", "load_factor") == {
        1: (None, None),
        2: (200, 1.2),
    }


def test_rent_steps_merge_equal_prices_and_cpi_floors_compound_with_cent_rounding(
    spark, export
):
    export.lease(1, lease_end=day("2027-12-31"))
    prices = (amount(80.0), amount(80.0, "2021-01-01"), amount(100.10, "2022-01-01"))
    export.charge(
        1,
        *prices,
        cpi_controls=[{"next_adjustment_date": day("2026-01-01"), "floor_percent": 5.0}]
    )
    export_path = export.write()
    assert collect_by_key(
        revenue.rent_step_history(spark, export_path),
        "valid_from",
        "valid_to",
        "step_ratio",
    ) == {
        day("2020-01-01"): (day("2021-12-31"), None),
        day("2022-01-01"): (None, approx(1.25125)),
    }
    floor_amounts = collect_by_key(
        revenue.cpi_floor_projection(spark, export_path), "step", "amount"
    )
    assert floor_amounts == {1: Decimal("105.11"), 2: Decimal("110.37")}


def test_budget_includes_expired_leases_excluded_from_projection(spark, export):
    export.letting(1, amount(300.0))
    export.letting(2, amount(100.0), lease_end=day("2024-12-31"))
    variance_df = revenue.budget_projection_variance(spark, export.write())
    assert (
        values(variance_df, "budget", "projected", "budget_ratio")
        == [(400, 300, approx(4 / 3))] * 12
    )


def test_tenant_concentration_weighted_lease_term_and_occupancy_cost(spark, export):
    export.tenant(2)
    export.letting(1, amount(100.0), lease_end=day("2026-06-30"))
    export.letting(2, amount(300.0), lease_end=day("2029-07-01"), primary_tenant_id=2)
    export.charge(3, amount(50.0), item="CAM")
    for sale_date in ("2024-06-30", "2024-07-01", "2025-06-30"):
        export.sale(1, sale_date, 9000.0)
    export_path = export.write()
    rent_shares = collect_by_key(
        rent_rolls.tenant_concentration(spark, export_path),
        "tenant_id",
        "tenant_rank",
        "rent_share",
    )
    assert rent_shares == {2: (1, 0.75), 1: (2, 0.25)}
    weighted_term = values(
        rent_rolls.weighted_lease_term(spark, export_path),
        "weighted_years",
        "rent_at_risk",
    )
    assert weighted_term == [approx((0.25 * 364 / 365.25 + 0.75 * 4, 1200))]
    cost_ratios_df = rent_rolls.occupancy_cost_ratio(spark, export_path)
    assert collect_by_key(cost_ratios_df, "lease_id", "cost_ratio", "sales_psf") == {
        1: (0.1, 18)
    }
