"""Tests for portfolio scope filters and the pick lists of available filter values."""

import pytest

from leaseframe import Portfolio, Scope
from leaseframe.reports.pick_lists import PickLists
from leaseframe.selection import matches_filter
from tests.building import ExportBuilder, day
from tests.comparing import values


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory) -> Portfolio:
    export = ExportBuilder(spark, tmp_path_factory.mktemp("choices"))
    export.property(1, name="Mall", entity_id="E1", property_type="Retail")
    export.property(
        2, name="Mall", entity_id="E2", property_type="Medical", status="Inactive"
    )
    export.property(3, name="Tower", entity_id="E2", property_type="Office")
    export.property(
        4,
        name="Mall",
        entity_id="E3",
        property_type="Industrial",
        company_relation_id=2,
    )
    export.property(5, name=None)
    export.tenant(1)
    export.unit(
        1,
        floorplan="Open",
        unit_class="Shop",
        square_footage_items=[{"square_footage_type": "Usable"}],
    )
    export.unit(2, area=500.0)
    export.unit(3, property_id=4, floorplan="Loft")
    expiration_dates = {"Fire": day("2025-12-31"), "Flood": day("2026-01-01")}
    policies = [
        {"insurance_type": policy_type, "expiration_date": expiry}
        for policy_type, expiry in expiration_dates.items()
    ]
    export.lease(1, [1], month_to_month=None, insurances=policies)
    export.lease(
        2, [2], status="terminated", lease_end=day("2024-01-01"), month_to_month=True
    )
    export.lease(3, [3], status="future", property_id=4)
    export.charge(1)
    export.charge(2, lease=2, unit=2, item="CAM", terminate_date=day("2024-01-01"))
    export.deposit(1, deposit_type="Cash", refundable=True)
    export.deposit(2, deposit_type="Bond", company_relation_id=2)
    return export.portfolio()


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (Scope(), [1, 2, 3, 4, 5]),
        (Scope(1), [1, 2, 3, 5]),
        (Scope(1, property_names=[]), []),
        (Scope(1, property_names=["Tower", None]), [3, 5]),
        (Scope(1, property_types=["Retail"]), [1, 2]),
        (Scope(1, entities=["E2"]), [1, 2, 3]),
        (Scope(1, entities=["E2"], active_only=True), [3]),
        (Scope(entities=["E3"]), [4]),
    ],
)
def test_scope_selects_all_company_properties_sharing_a_matched_name(
    portfolio, scope, expected
):
    assert sorted(values(scope.select(portfolio.properties), "property_id")) == expected


def test_matches_filter_rejects_bare_string(spark):
    with pytest.raises(TypeError, match="list of values"):
        matches_filter("status", "current")


@pytest.mark.parametrize(
    ("name", "arguments", "expected"),
    [
        ("entities", {}, ["E1", "E2", None]),
        ("property_names", {}, ["Mall", "Tower", None]),
        ("property_types", {}, ["Office", "Retail", None]),
        ("property_areas", {}, [("Mall", 1500.0)]),
        ("lease_statuses", {"labels": True}, ["Current", "Terminated"]),
        ("lease_statuses", {"with_end_only": True}, ["terminated"]),
        ("month_to_month", {}, ["False", "True"]),
        ("month_to_month", {"spelling": "YES/NO"}, ["YES", None]),
        ("lease_names", {}, ["L1", "L2"]),
        ("lease_names_with_charge", {}, ["L2", "L1"]),
        ("lease_names_with_deposit", {}, ["L1"]),
        ("items", {"as_of": day("2024-01-02")}, ["RENT"]),
        ("floor_plans", {}, [" ", "Open"]),
        ("area_types", {"with_class": True}, [("Usable", "Shop"), (None, None)]),
        ("deposit_types", {}, [("Cash", "YES")]),
        (
            "insurance_types",
            {"start": day("2025-01-01"), "end": day("2025-12-31")},
            ["Fire"],
        ),
    ],
)
def test_pick_lists_are_sorted_and_scoped_to_company(
    portfolio, name, arguments, expected
):
    options_df = getattr(PickLists(portfolio, Scope(1)), name)(**arguments)
    assert values(options_df, *options_df.columns) == expected
