"""Lookups on flat tables never collect a hot parent's child rows (a third of the total) into one array."""

from datetime import datetime, timedelta
from functools import partial

from leaseframe import Portfolio, reports
from leaseframe.operators.lookups import with_area_types
from tests.building import DELETED_AT, DEFAULT_START_DATE, amount, day
from tests.comparing import collect_by_key, max_shuffle_rows, get_physical_plan, values
from tests.flattening import flat_table

AS_OF = day("2025-07-01")
PARENTS = 21
HOT_ENTRIES = 1500


def test_rent_roll_and_cpi_report_aggregate_child_rows_before_shuffle(spark, export):
    for parent_id in range(2, 2 + PARENTS):
        steps = range(HOT_ENTRIES if parent_id == 2 else HOT_ENTRIES // 10)
        controls = [{"item_id": "RENT", "base_rent": True}] * len(steps) + [
            {"item_id": "RENT", "deleted_at": DELETED_AT}
        ]
        area_items = [
            {
                "square_footage_type": "Total",
                "sq_ft": i,
                "as_of_date": DEFAULT_START_DATE + timedelta(i),
            }
            for i in steps
        ]
        history = [
            {
                "created_at": datetime(2020, 1, 1) + timedelta(step),
                "charges_detail": f'{{"newChargeAmount": {step}}}',
            }
            for step in steps
        ]
        export.property(parent_id, charge_controls=controls)
        export.unit(parent_id, property_id=parent_id, square_footage_items=area_items)
        export.lease(parent_id, [parent_id])
        cpi_fields = {"cpi_history": history, "cpi_controls": [{"index_1": "CPI-U"}]}
        export.charge(
            parent_id, amount(10.0), lease=parent_id, unit=parent_id, **cpi_fields
        )
    portfolio = Portfolio.from_application(partial(flat_table, export.portfolio()))
    latest_by_id = dict.fromkeys(range(2, 2 + PARENTS), HOT_ENTRIES // 10 - 1) | {
        2: HOT_ENTRIES - 1
    }

    charges_df = reports.RentRoll(portfolio, AS_OF).annual_charges()
    adjustments_df = reports.CpiAdjustments(portfolio, AS_OF).lines()
    assert {row.unit_id: row[3:] for row in charges_df.collect()} == {
        unit_id: (area, 120, 0) for unit_id, area in latest_by_id.items()
    }
    assert {
        row.charge_id: row.new_amount for row in adjustments_df.collect()
    } == latest_by_id
    for df in (charges_df, adjustments_df):
        assert (
            "collect_list" not in get_physical_plan(df)
            and max_shuffle_rows(df) < 3 * PARENTS
        )


def test_rent_roll_sums_deposit_refunds_without_collect_list(export):
    export.letting(1, amount(10.0))
    export.deposit(1, refunds=[0.5] * HOT_ENTRIES)
    export.invoice(1, amount_paid=1000.0)
    lines_df = reports.RentRoll(
        Portfolio.from_application(partial(flat_table, export.portfolio())), AS_OF
    ).lines()
    assert collect_by_key(lines_df, "unit_id", "deposit_held") == {
        1: 250
    } and "collect_list" not in get_physical_plan(lines_df)


def test_area_types_match_on_nested_and_flat_tables(export):
    area_items = [{"square_footage_type": "Total"}] * 2 + [
        {},
        {"square_footage_type": "Usable", "deleted_at": DELETED_AT},
    ]
    export.unit(1, square_footage_items=area_items)
    export.unit(2)
    nested_portfolio = export.portfolio()
    for portfolio in (
        nested_portfolio,
        Portfolio.from_application(partial(flat_table, nested_portfolio)),
    ):
        area_types = values(
            with_area_types(portfolio.units, portfolio), "unit_id", "area_type"
        )
        assert sorted(area_types, key=repr) == [(1, "Total"), (1, None), (2, None)]
