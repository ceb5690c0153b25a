"""Backtests of the rent forecast against the rent rolls of held-out quarters."""

from collections import Counter

import pytest
from pytest import approx

from leaseframe import Portfolio
from leaseframe.models.rollover import forecast_rollover
from leaseframe.queries.estimates import rollover_rent_forecast
from leaseframe.queries.statements import statement
from tests.building import amount, day
from tests.comparing import run_duckdb_sql, values

ORIGIN = day("2024-01-01")


def get_rent_roll_totals(
    export_path: str, as_of: object, lease_filter: str = "true"
) -> Counter:
    rent_roll_sql = statement("rent_roll").replace("2025-07-01", str(as_of))
    totals_sql = f"""
        SELECT property_id, coalesce(sum(annual_rent), 0) AS rent
        FROM ({rent_roll_sql}) WHERE lease_id IN (SELECT id FROM leases WHERE {lease_filter}) GROUP BY ALL
    """
    return Counter(
        {
            row["property_id"]: row["rent"]
            for row in run_duckdb_sql(export_path, totals_sql)
        }
    )


@pytest.fixture(scope="module")
def forecast(spark, rough_export) -> list:
    return rollover_rent_forecast(spark, rough_export).collect()


def test_actual_and_contracted_rents_match_rent_roll(rough_export, forecast):
    property_ids = {
        row["property_id"]
        for row in run_duckdb_sql(rough_export, statement("rent_roll"))
    }
    quarters = sorted({row.quarter_start for row in forecast})
    assert (quarters[0], quarters[-1]) == (day("2024-04-01"), day("2025-07-01"))
    assert Counter(row.property_id for row in forecast) == dict.fromkeys(
        property_ids, 6
    )
    for quarter in quarters:
        actual = get_rent_roll_totals(rough_export, quarter)
        contracted = get_rent_roll_totals(
            rough_export, quarter, f"(lease_start >= DATE '{ORIGIN}') IS NOT TRUE"
        )
        for row in (row for row in forecast if row.quarter_start == quarter):
            expected = actual[row.property_id], contracted[row.property_id]
            assert (row.actual, row.contracted) == approx(expected, abs=0.0051)


def test_future_leases_do_not_leak_into_forecast(spark, rough_export, forecast):
    full_portfolio = Portfolio.from_export(spark, rough_export)
    past_leases_df = (
        full_portfolio.raw("leases")
        .filter(f"(lease_start >= DATE '{ORIGIN}') IS NOT TRUE")
        .repartition(3)
    )
    forecast_df = forecast_rollover(
        Portfolio(
            lambda table: (
                past_leases_df if table == "leases" else full_portfolio.raw(table)
            )
        ),
        ORIGIN,
    )
    expected = sorted(
        (row.property_id, row.quarter_start, row.forecast) for row in forecast
    )
    assert (
        sorted(values(forecast_df, "property_id", "quarter_start", "forecast"))
        == expected
    )


def test_forecast_outperforms_last_rent_roll_and_contracted_rent_baselines(
    spark, sample_exports
):
    export_path = str(sample_exports / "sf0.1")
    rows = rollover_rent_forecast(spark, export_path).collect()
    last_rent_roll = get_rent_roll_totals(export_path, "2023-12-31")
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error < 0.95 * sum(
        abs(last_rent_roll[row.property_id] - row.actual) for row in rows
    )
    assert total_abs_error < 0.6 * sum(abs(row.contracted - row.actual) for row in rows)


def test_forecast_falls_back_to_contracted_rent_without_history(export):
    export.letting(
        1, amount(100.0), lease_start=day("2023-12-01"), lease_end=day("2024-07-01")
    )
    export.property(2)
    export.unit(2, property_id=2)
    rows = values(
        forecast_rollover(export.portfolio(), ORIGIN, quarters=2),
        "property_id",
        "actual",
        "forecast",
    )
    assert sorted(rows) == [(1, 0, 0), (1, 1200, 1200), (2, 0, 0), (2, 0, 0)]
