"""Test portfolio analytics against hand-computed cases and approximate aggregates against exact values."""

import math

import pytest
from pytest import approx

from leaseframe.analytics import audits, income, rent_paths, tenancies, trading
from leaseframe.queries import leases, month_end, rent_rolls
from leaseframe.reports import RentRoll
from tests.building import amount, day
from tests.comparing import collect_by_key, collect_dicts, run_reference_query, values


def test_clean_data_has_no_integrity_violations(export):
    export.letting(1, amount(100.0), amount(100.0))
    assert audits.find_integrity_violations(export.portfolio()).isEmpty()


def test_duplicate_leases_reference_the_original(export):
    for lease_id in (1, 2, 3):
        export.lease(lease_id, [1, 2, 2])
    export.lease(4, [1], lease_end=day("2030-01-01"))
    export.lease(5, [3])
    duplicates_df = audits.find_duplicate_leases(export.portfolio())
    assert collect_by_key(
        duplicates_df, "lease_id", "original_lease_id", "repeated_units"
    ) == {2: (1, 2), 3: (1, 2)}


def test_rent_bridge_reconciles_opening_to_closing_rent(export):
    export.letting(1, amount(100.0), amount(110.0, "2024-03-01"))
    export.letting(2, amount(200.0), amount(195.0, "2024-03-01"))
    export.letting(3, amount(300.0), lease_end=day("2024-03-01"))
    export.letting(4, amount(400.0), lease_start=day("2024-03-01"))
    portfolio = export.portfolio()
    opening = RentRoll(portfolio, day("2024-01-01"))
    closing = RentRoll(portfolio, day("2024-07-01"))
    [bridge] = collect_dicts(income.compute_rent_bridge(opening, closing))
    assert bridge == {
        "property_id": 1,
        "opening_rent": 7200,
        "new_rent": 4800,
        "ended_rent": 3600,
        "raised_rent": 120,
        "lowered_rent": 60,
        "closing_rent": 8460,
    }


def test_initial_rent_free_period_accrues_deferred_rent(export):
    weekly_rent = amount(100.0, "2024-01-15", "Weekly")
    export.letting(
        1,
        amount(0.0),
        weekly_rent,
        lease_start=day("2024-01-01"),
        lease_end=day("2024-02-11"),
    )
    straight_line_df = rent_paths.compute_straight_line_rent(
        export.portfolio(), day("2024-01-22")
    )
    assert values(
        straight_line_df, "total_rent", "billed", "recognized", "deferred_rent"
    ) == [approx((400, 100, 200, 100))]


def test_straight_line_rent_amortizes_concessions_and_excludes_leases_ended_early(
    export,
):
    term = {"lease_start": day("2025-01-01"), "lease_end": day("2025-12-31")}
    export.letting(
        1,
        amount(1000.0, "2025-01-01"),
        amount(-3000.0, "2025-01-01", "One Time"),
        **term
    )
    export.letting(2, amount(1000.0), lease_termination=day("2025-06-30"), **term)
    export.letting(3, amount(1000.0), actual_move_out=day("2025-03-31"), **term)
    straight_line_df = rent_paths.compute_straight_line_rent(
        export.portfolio(), day("2025-07-01")
    )
    expected = (9000, 3000, 9000 * 181 / 365 - 3000)
    assert collect_by_key(
        straight_line_df, "lease_id", "total_rent", "billed", "deferred_rent"
    ) == {1: approx(expected)}


def test_retention_excludes_duplicate_leases_and_counts_holdovers(export):
    for lease_id in (1, 2):
        export.lease(lease_id, [1], lease_end=day("2023-06-30"))
    export.letting(3, lease_end=day("2023-06-30"), month_to_month=True)
    retention_df = tenancies.compute_tenant_retention(
        export.portfolio(), day("2023-01-01"), day("2023-12-31")
    )
    assert values(
        retention_df, "expired_leases", "renewed_leases", "holdover_leases"
    ) == [(2, 0, 1)]


def test_renewal_spread_covers_only_retained_units(export):
    export.letting(
        1, amount(80.0), amount(100.0, "2023-01-01"), lease_end=day("2023-12-31")
    )
    export.letting(2, amount(999.0), lease_start=day("2024-01-31"))
    export.add("lease_units", lease_id=2, unit_id=1)
    export.charge(3, amount(105.0, "2024-01-31"), amount(120.0, "2025-01-31"), lease=2)
    export.letting(4, lease_end=day("2023-12-31"))
    export.lease(5, [4], lease_start=day("2024-02-01"))
    portfolio = export.portfolio()

    spreads_df = tenancies.compute_renewal_spreads(portfolio)
    assert values(spreads_df, "lease_id", "previous_lease_id", "units", "spread") == [
        (2, 1, 1, approx(0.05))
    ]
    retention_df = tenancies.compute_tenant_retention(
        portfolio, day("2023-01-01"), day("2023-12-31")
    )
    assert values(retention_df, "end_year", "expired_leases", "area_retention") == [
        (2023, 2, 0.5)
    ]


def test_comparable_sales_exclude_new_stores(export):
    export.lease(1)
    export.lease(2)
    export.sale(1, "2023-03-31", 100.0)
    export.sale(1, "2024-03-01", 60.0)
    export.sale(1, "2024-03-31", 50.0)
    export.sale(2, "2024-03-15", 500.0)
    growth_df = trading.compute_comparable_sales(
        export.portfolio(), day("2024-03-20"), day("2024-03-20")
    )
    assert values(growth_df, "month", "leases", "growth") == [
        (day("2024-03-01"), 1, approx(0.1))
    ]


@pytest.mark.parametrize(
    ("query", "exact", "rank_error"),
    [
        (rent_rolls.approx_rent_percentiles, "exact_rent_rates", 0.01),
        (month_end.approx_sales_percentiles, "exact_sales_figures", 0.005),
    ],
)
def test_approx_percentiles_are_within_rank_error(
    spark, rough_export, query, exact, rank_error
):
    groups = {
        tuple(group): observed
        for *group, observed in map(
            dict.values, run_reference_query(rough_export, exact)
        )
    }
    estimates_df = query(spark, rough_export)
    quantiles = [int(name.removeprefix("p")) / 100 for name in estimates_df.columns[3:]]
    rows = estimates_df.collect()
    assert {tuple(row[:2]): row[2] for row in rows} == {
        group: len(observed) for group, observed in groups.items()
    }
    for first_key, second_key, count, *percentiles in rows:
        observed = groups[first_key, second_key]
        for quantile, estimate in zip(quantiles, percentiles):
            lower_bound = observed[
                max(math.floor((quantile - rank_error) * count), 1) - 1
            ]
            upper_bound = observed[
                min(math.ceil((quantile + rank_error) * count), count - 1)
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_approx_distinct_counts_are_within_five_percent(spark, rough_export):
    exact_counts = map(
        dict.values, run_reference_query(rough_export, "exact_portfolio_counts")
    )
    approx_counts = {
        row[:3]: row[3:]
        for row in leases.approx_portfolio_counts(spark, rough_export).collect()
    }
    assert approx_counts == {
        tuple(group): (
            row_count,
            approx(tenant_count, rel=0.05, abs=2),
            approx(unit_count, rel=0.05, abs=2),
        )
        for *group, row_count, tenant_count, unit_count in exact_counts
    }
