"""Forecast rent per property, including expected renewals and re-lettings that have no signed lease yet.

For a given forecast *origin*, a unit's future rent is the contracted rent of leases that started before the origin plus
the rent of later leases. The latter is forecast as the unit's *price* (its area at the property's latest rents) times a
rate. Rates are estimated from historical origins as later rent per dollar of price, for units with the same vacancy
duration and forecast horizon. A single rate therefore captures leasing probability, downtime and rent growth.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.functions.columns import is_true, alias_columns
from leaseframe.functions.dates import add_months
from leaseframe.functions.numbers import round_to_cents, zero_if_null, deterministic_sum
from leaseframe.operators.charges import annual_rents_on
from leaseframe.operators.estate import units_in_scope
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.sizing import repartition_if_large, estimate_num_partitions
from leaseframe.sources.portfolio import Portfolio

# Offsets are in quarters relative to the forecast origin, so historical origins are negative.
_PAST_ORIGIN_OFFSETS = (-18, -15, -12, -9, -6, -3)
_MAX_VACANT_QUARTERS = 8
# Prior weight: each rate is shrunk towards its group's rate by adding this many average units as pseudo-observations.
_PRIOR_UNITS = 20
_GROUP_KEYS = ["ahead", "is_free"]
_STATE_KEYS = [*_GROUP_KEYS, "quarters_free"]


def forecast_rollover(
    portfolio: Portfolio, origin: date, quarters: int = 6
) -> DataFrame:
    """Forecast annual rent per property with units, at each `quarter_start` after the origin's quarter.

    `contracted` covers leases that start before `origin`, and `forecast` adds the expected rent of later leases. Only
    `actual` uses the real later leases, for evaluating the forecast. Without history, `forecast` equals `contracted`.
    """
    first_quarter = _PAST_ORIGIN_OFFSETS[0] - _MAX_VACANT_QUARTERS
    quarter_dates = [
        add_months(origin, 3 * quarter)
        for quarter in range(first_quarter, quarters + 1)
    ]
    rents = annual_rents_on(portfolio, quarter_dates).withColumn(
        "quarter", F.col("position") + first_quarter
    )
    horizons = materialize(
        _build_unit_horizons(portfolio, materialize(rents, "rents"), origin, quarters),
        "outlooks",
    )
    # Safe to broadcast: there is at most one rate per state, regardless of portfolio size.
    with_rates = horizons.filter("origin = 0").join(
        F.broadcast(_estimate_rent_rates(horizons.filter("origin < 0"))),
        _STATE_KEYS,
        "left",
    )
    amount_exprs = {
        "actual": "contracted + later",
        "contracted": "contracted",
        "forecast": "contracted + coalesce(rate * price, 0)",
    }
    total_aggs = (
        round_to_cents(zero_if_null(deterministic_sum(F.expr(expr)))).alias(name)
        for name, expr in amount_exprs.items()
    )
    return with_rates.groupBy(
        "property_id", _quarter_start(origin, "ahead").alias("quarter_start")
    ).agg(*total_aggs)


def _quarter_start(origin: date, offset_col: str) -> Column:
    return F.add_months(F.lit(origin), 3 * F.col(offset_col))


def _explode_origins(df: DataFrame) -> DataFrame:
    return df.withColumn("origin", F.explode(F.lit([*_PAST_ORIGIN_OFFSETS, 0])))


def _paths(rents: DataFrame, origin: date, quarters: int) -> DataFrame:
    """Build a `path` map per unit and `origin`, from quarter offset to `contracted` and `later` rent.

    To avoid data leakage, historical origins exclude leases that start on or after the forecast origin.
    """
    is_later = is_true(F.col("lease_start") >= _quarter_start(origin, "origin"))
    rent_conditions = {"contracted": ~is_later, "later": is_later}
    return (
        _explode_origins(rents)
        .filter(f"origin = 0 OR (lease_start >= DATE '{origin}') IS NOT TRUE")
        .withColumn("ahead", F.expr("quarter - origin"))
        .filter(F.col("ahead").between(-_MAX_VACANT_QUARTERS, quarters))
        .groupBy("unit_id", "origin", "ahead")
        .agg(
            *(
                deterministic_sum(F.when(condition, F.col("rent"))).alias(name)
                for name, condition in rent_conditions.items()
            )
        )
        .groupBy("unit_id", "origin")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("ahead", F.struct(*rent_conditions)))
            ).alias("path")
        )
    )


def _build_unit_horizons(
    portfolio: Portfolio, rents: DataFrame, origin: date, quarters: int
) -> DataFrame:
    """Return the vacancy state, `price`, and contracted and later rent per unit, `origin` and horizon (`ahead`).

    Historical horizons end before the forecast origin. `quarters_free` is -1 if the unit was not leased in the lookback.
    """
    last_leased_quarter = F.expr(
        "array_max(filter(map_keys(path), at -> at <= ahead AND path[at].contracted > 0))"
    )
    num_partitions = estimate_num_partitions(
        portfolio.units,
        times=(len(_PAST_ORIGIN_OFFSETS) + 1) * (_MAX_VACANT_QUARTERS + 1 + quarters),
    )
    rent_paths = _paths(
        repartition_if_large(rents, num_partitions, "unit_id"), origin, quarters
    )
    horizons = (
        repartition_if_large(
            _explode_origins(units_in_scope(portfolio)),
            num_partitions,
            "unit_id",
            "origin",
        )
        .join(rent_paths, ["unit_id", "origin"], "left")
        .withColumn("ahead", F.expr(f"explode(sequence(1, {quarters}))"))
        .filter("origin = 0 OR origin + ahead < 0")
        .withColumn("last_let", last_leased_quarter)
        .selectExpr(
            "property_id",
            "origin",
            "ahead",
            "coalesce(path[ahead].contracted, 0) AS contracted",
            "coalesce(path[ahead].later, 0) AS later",
            "path[last_let].contracted AS last_rent",
            "if(base_area > 0, base_area, NULL) AS area",
            "coalesce(ahead - last_let, -1) AS quarters_free",
            "NOT last_let <=> ahead AS is_free",
        )
    )
    is_comparable = F.expr("last_rent IS NOT NULL AND area IS NOT NULL")
    total_rent, total_area = (
        deterministic_sum(F.when(is_comparable, F.col(name)))
        for name in ("last_rent", "area")
    )
    benchmark_aggs = alias_columns(
        psf=F.try_divide(total_rent, total_area),
        mean_rent=F.try_divide(deterministic_sum("last_rent"), F.count("last_rent")),
    )
    join_keys = ["property_id", "origin", "ahead"]
    with_benchmarks = splittable_join(
        horizons, horizons.groupBy(*join_keys).agg(*benchmark_aggs), join_keys
    )
    return with_benchmarks.withColumn(
        "price", F.expr("coalesce(psf * area, last_rent, mean_rent)")
    )


def _estimate_rent_rates(history: DataFrame) -> DataFrame:
    """Estimate the `rate` of later rent per dollar of price for each horizon and vacancy state."""
    aggs = alias_columns(
        units=F.count("*"),
        later=deterministic_sum("later"),
        price=deterministic_sum("price"),
    )
    state_totals = history.filter("price > 0").groupBy(*_STATE_KEYS).agg(*aggs)
    group_window = Window.partitionBy(*_GROUP_KEYS)
    smoothed_rent, smoothed_price = (
        F.col(name)
        + _PRIOR_UNITS
        * F.sum(F.round(name)).over(group_window)
        / F.sum("units").over(group_window)
        for name in ("later", "price")
    )
    return state_totals.select(
        *_STATE_KEYS,
        F.greatest(F.try_divide(smoothed_rent, smoothed_price), F.lit(0.0)).alias(
            "rate"
        ),
    )
