"""Tests for the three rent rolls and the occupancy report against hand-computed results."""

from pytest import approx

from leaseframe import Scope
from leaseframe.reports import DetailedRentRoll, OccupiedArea, RentIncreases, RentRoll
from tests.building import ExportBuilder, amount, day
from tests.comparing import collect_by_key, get_physical_plan, values

AS_OF = day("2024-07-01")


def add_boundary_date_leases(export: ExportBuilder) -> None:
    past_date = day("2024-01-31")
    export.letting(1, lease_end=AS_OF)
    export.letting(
        2, lease_end=day("2024-07-02"), lease_termination=past_date, status="terminated"
    )
    export.letting(3, lease_end=past_date, month_to_month=True)
    export.letting(4, lease_end=past_date, month_to_month=True, lease_termination=AS_OF)
    export.letting(5, status="canceled")
    export.letting(6, lease_start=day("2024-07-02"))


def test_active_lease_criteria_differ_by_rent_roll(export):
    add_boundary_date_leases(export)
    portfolio = export.portfolio()
    assert set(values(RentRoll(portfolio, AS_OF).tenancies(), "lease_id")) == {2, 3}
    assert set(
        values(RentRoll(portfolio, AS_OF, ignore_end_date=True).tenancies(), "lease_id")
    ) == {1, 3, 4}
    assert set(values(DetailedRentRoll(portfolio, AS_OF).lines(), "lease_id")) == {
        2,
        3,
        4,
        5,
        None,
    }


def test_current_rent_keeps_ties_and_excludes_expired_one_time_amounts(export):
    export.letting(1, amount(100.0), amount(100.0), amount(150.0))
    export.letting(2, amount(120.0, frequency="Weekly"))
    export.letting(3, amount(10.0), amount(500.0, "2024-06-01", "One Time"))
    export.letting(4, amount(10.0), amount(500.0, "2024-05-31", "One Time"))
    export.letting(5, amount(10.0), amount(500.0, "2024-07-01", "One Time"))
    export.letting(6, amount(10.0), amount(99.0, "2024-01-01", "Hourly"))
    export.unit(7)
    df = RentRoll(export.portfolio(), AS_OF).tenancies_and_vacancies()
    assert collect_by_key(df, "unit_id", "monthly_rent", "annual_rent") == {
        1: (250, 3000),
        2: (520, 6240),
        3: (500, 500),
        4: (10, 120),
        5: (10, 120),
        6: (0, 0),
        7: (None, None),
    }


def test_floor_plan_filter_applies_before_area_allocation_and_feed_status_filter_after(
    export,
):
    export.unit(1, area=1000.0, floorplan="Open")
    export.unit(2, area=3000.0, floorplan="Open", feed="inactive")
    export.unit(3, area=6000.0, floorplan="Loft")
    export.unit(10, area=0.0)
    export.lease(1, [1])
    export.lease(2, [1, 1, 10])
    export.lease(3, [1], month_to_month=True)
    export.charge(1, amount(500.0), lease=2, unit=10)
    export.deposit(1, refunds=[200.0], lease_id=2, unit_id=10, refundable=True)
    export.deposit(2, refunds=[100.0], lease_id=2, refundable=False)
    export.invoice(1, lease_id=2, amount_paid=1000.0)

    detail_df = RentRoll(
        export.portfolio(), AS_OF, floor_plans=["Open", " "], month_to_month=[False]
    ).detail()
    columns = (
        "unit_name",
        "lease_id",
        "allocated_area",
        "allocated_pct",
        "rent_psf",
        "refundable",
        "deposit_held",
    )
    assert values(detail_df, *columns) == [
        ("U1", 1, 500, 12.5, 0, "NO", None),
        ("U1", 2, 500, 12.5, 0, "MANY", None),
        ("U10", 2, 0, 0, 0, "MANY", 700),
    ]


def test_detailed_rent_roll_repeats_charge_per_step_and_invoice(export):
    export.letting(
        2, amount(300.0), amount(330.0, "2025-01-01"), amount(360.0, "2026-01-01")
    )
    export.charge(3, amount(50.0), lease=2, unit=2, item="CAM")
    export.letting(10, amount(70.0), status="future")
    export.unit(11, status="inactive")
    export.deposit(1, unit_id=2)
    export.deposit(2, unit_id=2)
    portfolio = export.portfolio()

    filters = {"statuses": ["current"], "items": ["RENT"]}
    detail_df = DetailedRentRoll(
        portfolio, AS_OF, **filters, with_invoices=False
    ).detail()
    assert values(
        detail_df,
        "unit_name",
        "tenant_name",
        "amount",
        "next_amount",
        "amount_fix",
        "annual_psf",
    ) == [
        ("U2", "T1", 300, 330, 150, approx(3.6)),
        ("U2", "T1", 300, 360, 150, approx(3.6)),
        ("U10", "Vacant", None, None, None, None),
    ]
    totals = DetailedRentRoll(portfolio, AS_OF, **filters).sections(
        ["charge_totals", "property_totals"]
    )
    assert collect_by_key(
        totals["charge_totals"], "unit_id", "detail_rows", "amount_total"
    ) == {2: (4, 600), 10: (1, None)}
    assert values(
        totals["property_totals"], "property_name", "unit_occupancy", "billed_total"
    ) == [("P1", 0.5, 350)]


def test_long_step_list_joins_each_charge_exactly_once(export):
    export.letting(
        1,
        amount(1.0),
        amount(2.0),
        *(amount(float(step), "2025-01-01") for step in range(350))
    )
    export.charge(2, amount(3.0), amount(350.0, "2026-01-01"))
    lines_df = DetailedRentRoll(export.portfolio(), AS_OF).lines()
    assert sorted(values(lines_df, "amount", "next_amount")) == [
        (current, step) for current in (1, 2, 3) for step in range(351)
    ]


def test_rent_increases_are_allocated_by_max_step_count_per_unit(export):
    steps = [amount(600.0), amount(660.0, "2025-01-01"), amount(720.0, "2026-01-01")]
    export.letting(1, *steps, month_to_month=True)
    export.lease(2, [1], month_to_month=True)
    export.charge(2, amount(100.0), amount(110.0, "2025-06-01"), lease=2)
    export.unit(2)
    detail_df = RentIncreases(export.portfolio(), AS_OF, month_to_month=[True]).detail()
    assert values(
        detail_df, "lease_id", "step_amount", "step_count", "rent_fix", "area_fix"
    ) == [
        (1, 660, 2, 300, 250),
        (2, 110, 2, 50, 250),
        (1, 720, 2, 300, 250),
    ]


def test_occupancy_keeps_percentages_under_class_filter_and_double_counts_rent_with_mixed_deposits(
    export,
):
    export.unit(2, area=1000.0, unit_class="Shop")
    export.unit(10, area=1000.0, unit_class="Shop")
    export.unit(11, area=2000.0, unit_class="Office")
    export.lease(1, [2])
    export.charge(1, amount(1000.0, frequency="Weekly"), unit=2)
    export.deposit(1, refundable=True)
    export.deposit(2, refundable=None)
    portfolio = export.portfolio()

    detail_df = OccupiedArea(portfolio, AS_OF, unit_classes=["Shop"]).detail()
    assert values(detail_df, "unit_name", "occupied_pct", "vacant_pct", "rent") == [
        ("U2", 25, 0, 2000),
        ("U10", 0, 25, None),
    ]
    deduplicated_df = OccupiedArea(portfolio, AS_OF, dedupe_deposits=True).summary()
    assert collect_by_key(deduplicated_df, "unit_name", "rent") == {
        "U2": 1000,
        "U10": None,
        "U11": None,
    }


def test_scope_filters_on_lease_property_name_only_in_detailed_reports(export):
    export.property(2)
    export.property(3, name="P1", company_relation_id=2)
    export.letting(1, property_id=2)
    export.letting(2, property_id=3)
    export.unit(3, property_id=3)
    portfolio = export.portfolio()
    scope = Scope(1, ["P1"])
    assert collect_by_key(
        RentRoll(portfolio, AS_OF, scope=scope).unit_rents(), "unit_id", "lease_id"
    ) == {1: 1, 2: 2}
    assert collect_by_key(
        RentIncreases(portfolio, AS_OF, scope=scope).lines(), "unit_id", "lease_id"
    ) == {1: None, 2: 2}


def test_charges_count_once_per_distinct_move_in_up_to_as_of_date(export):
    export.letting(1, amount(100.0))
    for move_in in ("2020-01-01", "2021-05-01", "2021-05-01", "2024-07-02"):
        export.add("lease_units", lease_id=1, unit_id=1, move_in=day(move_in))
    portfolio = export.portfolio()
    assert values(RentRoll(portfolio, AS_OF).annual_charges(), "annual_rent") == [2400]
    assert values(
        RentRoll(portfolio, AS_OF, count_charges_once=True).annual_charges(),
        "annual_rent",
    ) == [1200]


def test_detailed_rent_roll_assigns_deposit_balance_to_unit_of_first_deposit(export):
    export.unit(1)
    export.unit(2)
    export.lease(1, [1, 2])
    export.deposit(1, refunds=[100.0], unit_id=2)
    export.deposit(2, unit_id=1)
    export.invoice(1, amount_paid=500.0)
    rent_roll = DetailedRentRoll(export.portfolio(), AS_OF)
    lines_df = rent_roll.lines()
    for df in (lines_df, rent_roll.headings()):
        assert collect_by_key(df, "unit_id", "deposit_held") == {1: 0, 2: 400}
    assert "amount_paid" not in get_physical_plan(lines_df.drop("deposit_held"))
