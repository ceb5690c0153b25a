"""Tests for the models: holdout accuracy, no data leakage from the holdout period, and save/load round trips."""

import math
from statistics import mean, median

import pytest
from pytest import approx

from leaseframe import Portfolio
from leaseframe.folders import Folder
from leaseframe.functions.dates import add_months
from leaseframe.models.market_rent import (
    PRIOR_PSF,
    MarketRentModel,
    estimate_market_rent,
    opening_rents,
)
from leaseframe.models.renewal import RenewalModel, build_expiry_features
from leaseframe.models.sales_forecast import forecast_sales
from leaseframe.models.underreporting import flag_underreporting
from leaseframe.queries import estimates
from tests.building import ExportBuilder, amount, day
from tests.comparing import collect_by_key, collect_dicts, run_reference_query

CUTOFF = day("2024-01-01")


def add_monthly_sales(
    export: ExportBuilder, lease_id: int, start_date: str, volumes: list[float]
) -> None:
    for offset, volume in enumerate(volumes):
        export.sale(lease_id, add_months(day(start_date), offset).isoformat(), volume)


def test_renewal_model_meets_auc_threshold_and_scores_identically_after_reload(
    spark, sample_export, tmp_path
):
    scored_rows = collect_dicts(
        estimates.renewal_likelihood(spark, sample_export, output=str(tmp_path))
    )
    renewed_ids = {
        row["previous_lease_id"]
        for row in run_reference_query(sample_export, "successions")
    }
    labeled_rows = [row for row in scored_rows if row["renewed"] is not None]
    assert len(labeled_rows) >= 200
    assert all(
        row["renewed"] == (row["lease_id"] in renewed_ids) for row in labeled_rows
    )

    pos_scores, neg_scores = (
        [row["probability"] for row in labeled_rows if row["renewed"] is label]
        for label in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert auc >= 0.68

    model = RenewalModel.load(Folder(spark, tmp_path / "model"))
    reloaded_scores = collect_by_key(
        model.score(build_expiry_features(Portfolio.from_export(spark, sample_export))),
        "lease_id",
        "probability",
    )
    assert all(
        reloaded_scores[row["lease_id"]] == row["probability"] for row in scored_rows
    )


def test_renewal_probability_defaults_to_half_without_training_data(spark, export):
    export.letting(1, lease_end=day("2024-06-30"))
    export.lease(
        2,
        [1],
        lease_start=day("2024-07-01"),
        lease_end=day("2026-06-30"),
        month_to_month=None,
    )
    export.lease(3, lease_start=day("2025-01-01"), lease_end=day("2024-01-01"))
    scored_df = estimates.renewal_likelihood(spark, export.write())
    assert collect_by_key(scored_df, "lease_id", "renewed", "probability") == {
        1: (True, 0.5),
        2: (None, 0.5),
        3: (False, 0.5),
    }


def test_market_rent_halves_median_baseline_error(spark, sample_export):
    initial_rents = run_reference_query(sample_export, "opening_rents")
    baseline_psf = median(
        row["actual_psf"] for row in initial_rents if row["opened_on"] < CUTOFF
    )
    actuals = {
        row["charge_id"]: row["actual_psf"]
        for row in initial_rents
        if row["opened_on"] >= CUTOFF
    }
    predictions = collect_by_key(
        estimates.market_rent_estimate(spark, sample_export),
        "charge_id",
        "actual_psf",
        "estimated_psf",
    )

    assert {charge_id: psf for charge_id, (psf, _) in predictions.items()} == approx(
        actuals
    )
    error = mean(
        abs(math.log(estimate / psf)) for psf, estimate in predictions.values()
    )
    assert error <= 0.5 * mean(
        abs(math.log(baseline_psf / psf)) for psf in actuals.values()
    )


def test_market_rent_ignores_holdout_amounts_and_handles_unseen_categories(
    spark, export, tmp_path
):
    for unit_id in range(1, 21):
        export.unit(
            unit_id,
            area=1200.0,
            city="Dear" if unit_id % 2 else "Cheap",
            unit_class="Shop",
            property_id=None,
        )
        export.charge(
            unit_id,
            amount(4000.0 if unit_id % 2 else 1000.0),
            amount(9e6, "2024-01-01"),
            unit=unit_id,
        )
    for unit_id, city in {21: "Dear", 22: "Cheap", 23: "Unseen", 24: None}.items():
        export.unit(unit_id, area=1200.0, city=city, unit_class=city)
        export.charge(unit_id, amount(9e6, "2024-01-01"), unit=unit_id)
    portfolio = export.portfolio()
    model_folder = Folder(spark, tmp_path / "model")

    predictions = collect_by_key(
        estimate_market_rent(portfolio, CUTOFF, model_folder),
        "charge_id",
        "estimated_psf",
    )
    assert predictions == approx({21: 40, 22: 10, 23: 20, 24: 20}, rel=0.15)
    reloaded_predictions = collect_by_key(
        MarketRentModel.load(model_folder).score(opening_rents(portfolio)),
        "charge_id",
        "estimated_psf",
    )
    assert predictions.items() <= reloaded_predictions.items()


def test_market_rent_falls_back_to_prior_without_training_data(spark, export, tmp_path):
    assert estimate_market_rent(
        export.portfolio(), CUTOFF, Folder(spark, tmp_path / "empty")
    ).isEmpty()
    export.letting(1, amount(9e6, "2024-01-01"))
    predictions_df = estimate_market_rent(
        export.portfolio(), CUTOFF, Folder(spark, tmp_path / "new")
    )
    assert collect_by_key(predictions_df, "charge_id", "estimated_psf") == approx(
        {1: PRIOR_PSF}
    )


@pytest.mark.parametrize(
    ("model", "estimate"),
    [(MarketRentModel, "estimated_psf"), (RenewalModel, "probability")],
)
def test_rarest_category_keeps_its_effect_regardless_of_partitioning(
    spark, model, estimate
):
    def fit_and_score(num_partitions: int) -> dict:
        constant_features = "years log_area term_size area_size lacks_area lacks_unit rolls_monthly is_renewal".split()
        train_df = spark.range(0, 5999, 1, num_partitions).selectExpr(
            "id",
            "string(id % 1500) AS class_level",
            "id % 1500 = 1499 OR id % 1500 < 700 AS renewed",
            "if(renewed, 80D, 10D) AS actual_psf",
            "'Town' AS city",
            "1L AS property_id",
            *(f"1D AS {name}" for name in constant_features),
        )
        return collect_by_key(
            model.fit(train_df).score(train_df.filter("id < 1500")), "id", estimate
        )

    single_partition_scores = fit_and_score(1)
    assert single_partition_scores[1499] > 1.3 * single_partition_scores[1498]
    assert single_partition_scores == fit_and_score(7)


def test_forecast_beats_prior_year_mean_baseline(spark, sample_export):
    prior_year_sales = {}
    for row in run_reference_query(sample_export, "stream_monthly_sales"):
        if row["month"].year == 2024 and row["sales_total"] > 0:
            prior_year_sales.setdefault(row["lease_id"], {})[row["month"].month] = row[
                "sales_total"
            ]
    eligible_ids = [
        lease_id
        for lease_id, months in prior_year_sales.items()
        if 12 in months and len(months) >= 6
    ]
    forecasts = collect_dicts(estimates.tenant_sales_forecast(spark, sample_export))
    assert sorted(row["lease_id"] for row in forecasts) == sorted(eligible_ids * 6)

    labeled_rows = [row for row in forecasts if (row["actual"] or 0) > 0]
    error = median(abs(row["forecast"] / row["actual"] - 1) for row in labeled_rows)
    baseline_error = median(
        abs(mean(prior_year_sales[row["lease_id"]].values()) / row["actual"] - 1)
        for row in labeled_rows
    )
    assert error <= 0.8 * baseline_error


def test_forecast_captures_seasonality_and_ignores_sales_after_cutoff(export):
    seasonal_sales = [50.0, *[100.0] * 10, 200.0]
    add_monthly_sales(
        export, 1, "2022-01-31", [*seasonal_sales, *seasonal_sales, 9999.0]
    )
    add_monthly_sales(
        export, 2, "2023-06-30", [300.0, 300.0, -5.0, 300.0, 300.0, 300.0, 600.0]
    )
    add_monthly_sales(export, 3, "2023-01-31", [*seasonal_sales[:11], 0.0])
    add_monthly_sales(export, None, "2023-01-31", seasonal_sales)
    forecasts = (
        forecast_sales(export.portfolio(), CUTOFF, months=2)
        .orderBy("lease_id", "month")
        .collect()
    )
    assert [(row.lease_id, row.actual, row.forecast) for row in forecasts] == [
        (1, 9999, approx(50, rel=0.01)),
        (1, None, approx(100, rel=0.01)),
        (2, None, approx(150, rel=0.01)),
        (2, None, approx(300, rel=0.01)),
    ]


def test_underreporting_flags_only_sales_that_are_low_relative_to_market(export):
    sudden_drop, always_low, one_bad_month = 1, 2, 3
    for lease_id in range(1, 31):
        export.letting(lease_id, rent_percentages=[{"item_id": "PCT"}])
        volumes = [
            (10_000 + 100 * lease_id) * (0.7 if month >= 18 else 1)
            for month in range(24)
        ]
        if lease_id == sudden_drop:
            volumes[18:] = [volume / 2 for volume in volumes[18:]]
        if lease_id == always_low:
            volumes = [volume / 5 for volume in volumes]
        if lease_id == one_bad_month:
            volumes[20] = -50.0
        add_monthly_sales(export, lease_id, "2022-01-15", volumes)
    export.lease(31, rent_percentages=[{"item_id": "PCT"}])
    export.sale(31, "2023-12-31", 1.0)

    ranked_rows = collect_dicts(
        flag_underreporting(export.portfolio(), CUTOFF).orderBy("audit_rank")
    )
    assert [row["audit_rank"] for row in ranked_rows] == list(range(1, 32))
    assert [row["flagged"] for row in ranked_rows] == [True] * 2 + [False] * 29
    assert {row["lease_id"]: row["history_ratio"] for row in ranked_rows[:2]} == approx(
        {1: 0.5, 2: 1}, abs=0.01
    )


def test_underreporting_avoids_false_positives_and_ranks_halved_sales_first(export):
    def add_store(
        lease_id: int,
        unit_class: str,
        recent_ratios: list[float],
        term: dict | None = None,
        **columns,
    ) -> None:
        export.unit(lease_id, unit_class=unit_class)
        export.lease(
            lease_id,
            [lease_id],
            rent_percentages=[term or {"item_id": "PCT"}],
            **columns,
        )
        add_monthly_sales(
            export,
            lease_id,
            "2022-01-15",
            [10_000.0 * ratio for ratio in (*[1] * 18, *recent_ratios)],
        )

    halved, partial_month, expired, mild_drop, single_month = range(1, 6)
    add_store(halved, "Shop", [0.5] * 6)
    add_store(partial_month, "Shop", [1, 0.1], actual_move_out=day("2023-08-03"))
    add_store(expired, "Shop", [0.1] * 6, {"overage_end_date": day("2023-06-30")})
    add_store(mild_drop, "Cinema", [0.85] * 6)
    add_store(single_month, "Shop", [0.75])
    for lease_id in range(10, 60):
        add_store(
            lease_id, *(("Kiosk", [0.8] * 6) if lease_id < 20 else ("Shop", [1] * 6))
        )

    ranked_rows = collect_dicts(
        flag_underreporting(export.portfolio(), CUTOFF).orderBy("audit_rank")
    )
    assert (
        [row["lease_id"] for row in ranked_rows if row["flagged"]]
        == [ranked_rows[0]["lease_id"]]
        == [halved]
    )
    assert expired not in {row["lease_id"] for row in ranked_rows}


def test_audit_scores_are_finite_and_non_negative_on_dirty_data(spark, rough_export):
    scores = collect_by_key(
        estimates.sales_underreporting_flags(spark, rough_export), "lease_id", "score"
    )
    assert scores and all(0 <= score < math.inf for score in scores.values())
