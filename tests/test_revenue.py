"""Tests for revenue projections, budgets and CPI adjustments against hand-calculated results."""

import csv
from datetime import datetime
from decimal import Decimal

import pytest

from leaseframe.folders import Folder
from leaseframe.functions.columns import numbered_column_names
from leaseframe.plans.exports import export_budget
from leaseframe.reports import (
    AnnualBudget,
    CpiAdjustments,
    FiveYearRevenue,
    ProjectedRevenue,
)
from leaseframe.sinks.publication import VersionedDataset
from tests.building import amount, day
from tests.comparing import collect_by_key, values

START, END = day("2024-01-01"), day("2024-12-31")
SPRING_MONTH_COLUMNS = numbered_column_names("month", 5)[1:]


def test_projected_months_are_prorated(export):
    export.letting(1, amount(3100.0), amount(6200.0, "2024-03-11"), name="raised")
    export.letting(2, amount(2900.0), lease_end=day("2024-02-15"), name="ending")
    export.letting(
        3,
        amount(12000.0, None, "Annually"),
        amount(24000.0, "2024-04-16", "Annually"),
        name="annual",
    )
    export.letting(
        4, amount(3100.0, "2024-03-11"), lease_start=day("2024-03-11"), name="starting"
    )
    export.letting(
        5, amount(100.0), amount(900.0, "2024-03-01", "One Time"), name="one-time"
    )
    export.letting(
        6,
        amount(3100.0),
        lease_end=day("2024-03-10"),
        month_to_month=True,
        name="rolling",
    )
    detail_df = ProjectedRevenue(export.portfolio(), START, END).detail()
    assert values(detail_df, "lease_name", "month_2_name", *SPRING_MONTH_COLUMNS) == [
        ("annual", "Feb, 24", 1000, 1000, 2500, 2000),
        ("ending", "Feb, 24", 1500, 0, 0, 0),
        ("one-time", "Feb, 24", 100, 900, 100, 100),
        ("raised", "Feb, 24", 3100, 5200, 6200, 6200),
        ("rolling", "Feb, 24", 3100, 1000, 3100, 3100),
        ("starting", "Feb, 24", 0, 0, 3100, 3100),
    ]


def test_five_year_revenue_uses_calendar_years_and_applies_options(export):
    export.letting(1, amount(100.0), lease_end=day("2023-12-31"))
    export.charge(9, amount(7.0), item="CAM")
    export.letting(2, amount(100.0), month_to_month=True)
    options = {
        "items": ["RENT"],
        "statuses": ["current"],
        "month_to_month": [False],
        "ignore_end_date": True,
    }
    detail_df = FiveYearRevenue(
        export.portfolio(), day("2024-10-01"), day("2027-02-01"), **options
    ).detail()
    assert values(
        detail_df,
        "lease_name",
        "first_month_name",
        "year_5_name",
        *numbered_column_names("year", 5),
        "five_year_total",
    ) == [("L1", "Oct, 2024", 2028, 300, 1200, 1200, 200, 0, 2900)]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            "budget",
            {
                1: (2900, 2900, 2900, 2900),
                2: (3100, 1000, 3100, 3100),
                3: (Decimal("0.01"),) * 4,
            },
        ),
        (
            "projection",
            {1: (1500, 0, 0, 0), 2: (3100, 1000, 0, 0), 3: (Decimal("0.01"),) * 4},
        ),
    ],
)
def test_budget_bills_past_lease_end_unless_using_projection_rules(
    export, rules, expected
):
    export.letting(1, amount(2900.0), lease_end=day("2024-02-15"))
    export.letting(2, amount(3100.0), lease_end=day("2024-03-10"))
    export.letting(3, amount(0.06, frequency="Annually"))
    export.letting(4, amount(100.0), month_to_month=None)
    assert (
        collect_by_key(
            AnnualBudget(export.portfolio(), START, rules=rules).lines(),
            "lease_id",
            *SPRING_MONTH_COLUMNS,
        )
        == expected
    )


def test_budget_rejects_unknown_rules(export):
    with pytest.raises(ValueError, match="rules must be"):
        AnnualBudget(export.portfolio(), START, rules="forecast")


def test_budget_export_writes_one_csv_per_company_and_preserves_special_characters(
    spark, export, tmp_path
):
    lease_name = ' Joe\'s "Deli", Inc.\n\\'
    export.letting(1, amount(1234.5), name=lease_name)
    export.property(
        2,
        company_relation_id=2,
        department="D",
        property_location_id="LOC",
        class_id="C",
    )
    export.unit(2, property_id=2)
    export.charge(2, amount(5.0), unit=2, item="CAM")
    export_budget(
        AnnualBudget(export.portfolio(), START), Folder(spark, tmp_path / "budget")
    )

    def read_import_file(company_id: int) -> list[list[str]]:
        [path] = (
            VersionedDataset(Folder(spark, tmp_path / "budget"))
            .current()
            .files("import", parts=[company_id])
        )
        with open(path, newline="", encoding="utf-8") as csv_file:
            return list(csv.reader(csv_file))

    header, data_row = read_import_file(2)
    assert header[:11] == [
        "DONOTIMPORT",
        "BUDGET_ID",
        "ACCT_NO",
        "DEPT_ID",
        "LOCATION_ID",
        "GLDIMLEASE",
        "CUSTOMERID",
        "VENDORID",
        "ITEMID",
        "CLASSID",
        "Month Ended January 2024",
    ]
    assert header[-1] == "Month Ended December 2024"
    assert data_row == [
        "",
        "to fill*",
        "to fill*",
        "D",
        "LOC",
        lease_name,
        "",
        "",
        "CAM",
        "C",
        *["5.00"] * 12,
    ]
    assert [row[-1] for row in read_import_file(1)[1:]] == ["1234.50"]


def test_lists_latest_cpi_adjustment_including_terminated_month_to_month_charges(
    export,
):
    def make_adjustment(year: int, previous_amount: int) -> dict:
        detail = f'{{"previousChargeAmount": "{previous_amount}", "finalAdjustmentAmount": 30}}'
        return {"created_at": datetime(year, 1, 1), "charges_detail": detail}

    cpi_fields = {
        "cpi_controls": [{"floor_percent": 2.0}],
        "cpi_history": [make_adjustment(2030, 1000), make_adjustment(2022, 600)],
    }
    export.letting(1)
    export.lease(2, [1], month_to_month=True)
    export.charge(11, **cpi_fields)
    export.charge(12, cpi_controls=cpi_fields["cpi_controls"])
    export.charge(13, terminate_date=day("2023-12-31"), **cpi_fields)
    export.charge(14, terminate_date=day("2023-12-31"), lease=2, **cpi_fields)
    export.charge(15, item="CAM", **cpi_fields)
    adjustments_df = CpiAdjustments(export.portfolio(), START, items=["RENT"]).lines()
    assert collect_by_key(adjustments_df, "charge_id", "rate") == {11: 0.03, 14: 0.03}
