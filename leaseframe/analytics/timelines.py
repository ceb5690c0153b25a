"""Unit occupancy over time: occupancy trends, vacancy periods and overlapping leases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.area import area_on, measurement_history
from leaseframe.functions.columns import is_true, alias_columns
from leaseframe.functions.dates import to_epoch_day
from leaseframe.functions.spans import UNBOUNDED, span
from leaseframe.functions.tenure import (
    is_binding,
    effective_end_date,
    occupancy_start_date,
)
from leaseframe.operators.estate import get_lease_units, units_in_scope
from leaseframe.operators.periods import MonthSpine
from leaseframe.operators.spans import (
    explode_span,
    find_overlapping_pairs,
    split_spans,
    subtract_spans,
)
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio


def compute_occupancy_trend(
    portfolio: Portfolio,
    start_date: date,
    end_date: date,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Compute each property's occupied units and area at monthly intervals from `start_date` through `end_date`.

    A unit's state changes only when a lease or measurement starts or ends, so it is evaluated once per segment
    between change points rather than once per month.
    """
    spine = MonthSpine(start_date, end_date)
    leased_intervals = (
        _get_binding_lease_units(portfolio)
        .select(
            "unit_id",
            *alias_columns(
                start=spine.first_from(occupancy_start_date()),
                stop=spine.first_from(effective_end_date()),
            ),
        )
        .filter("start < stop")
    )
    units = units_in_scope(portfolio, scope).join(
        _collect_intervals_by_unit(leased_intervals), "unit_id", "left"
    )
    measurement_months = F.transform(
        measurement_history().as_of_date,
        lambda measured_on: spine.first_from(measured_on),
    )
    change_points = F.flatten(
        F.array_compact(F.array("let.start", "let.stop", measurement_months))
    )
    is_occupied = F.exists(
        "let",
        lambda interval: (interval.start <= F.col("start"))
        & (F.col("start") < interval.stop),
    )
    segments = split_spans(
        units.withColumns({"start": F.lit(0), "stop": F.lit(len(spine))}), change_points
    ).select(
        "property_id",
        "start",
        "stop",
        *alias_columns(
            area=area_on(spine.date_at("start")), occupied=is_true(is_occupied)
        ),
    )
    return (
        explode_span(segments, "month")
        .groupBy("property_id", "month")
        .agg(
            F.expr("count(*) AS units"),
            F.expr("count_if(occupied) AS occupied_units"),
            F.expr("coalesce(sum(area), 0) AS total_area"),
            F.expr("coalesce(sum(area) FILTER (WHERE occupied), 0) AS occupied_area"),
        )
        .withColumns(
            {
                "month": spine.date_at("month"),
                "occupancy": F.try_divide("occupied_area", "total_area"),
            }
        )
    )


def find_vacancy_periods(
    portfolio: Portfolio,
    start_date: date,
    end_date: date,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Find each unit's maximal vacancy periods from `start_date` through `end_date`. Lease end dates are inclusive."""
    start = F.lit(to_epoch_day(start_date))
    stop = F.lit(to_epoch_day(end_date) + 1)
    leased_intervals = (
        _get_binding_lease_units(portfolio)
        .filter(occupancy_start_date().isNotNull())
        .select(
            "unit_id",
            *alias_columns(
                start=F.greatest(F.unix_date(occupancy_start_date()), start),
                stop=F.least(F.unix_date(effective_end_date()) + 1, stop),
            ),
        )
        .filter("start < stop")
    )
    units = units_in_scope(portfolio, scope).join(
        _collect_intervals_by_unit(leased_intervals), "unit_id", "left"
    )
    return subtract_spans(
        units.withColumns({"start": start, "stop": stop}), "let"
    ).selectExpr(
        "unit_id",
        "property_id",
        "date_from_unix_date(start) AS first_day",
        "date_from_unix_date(stop - 1) AS last_day",
        "stop - start AS days",
    )


def find_overlapping_leases(portfolio: Portfolio) -> DataFrame:
    """Find pairs of binding leases that overlap on the same unit. `overlap_end` is exclusive, or null if open-ended."""
    leased_intervals = (
        get_lease_units(portfolio, portfolio.leases.filter(is_binding()))
        .join(portfolio.units.select("unit_id"), "unit_id")
        .select(
            "unit_id",
            "lease_id",
            "tenant_id",
            *alias_columns(
                start=F.unix_date("held_since"),
                stop=F.coalesce(F.unix_date(effective_end_date()), F.lit(UNBOUNDED)),
            ),
        )
    )
    return find_overlapping_pairs(leased_intervals, "unit_id", "lease_id").selectExpr(
        "unit_id",
        "least(earlier.lease_id, later.lease_id) AS lease_a",
        "greatest(earlier.lease_id, later.lease_id) AS lease_b",
        "date_from_unix_date(later.start) AS overlap_start",
        f"date_from_unix_date(nullif(least(earlier.stop, later.stop), {UNBOUNDED})) AS overlap_end",
        "(earlier.tenant_id = later.tenant_id) IS TRUE AS same_tenant",
    )


def _get_binding_lease_units(portfolio: Portfolio) -> DataFrame:
    return portfolio.lease_units.join(portfolio.leases.filter(is_binding()), "lease_id")


def _collect_intervals_by_unit(intervals: DataFrame) -> DataFrame:
    """Collect each unit's intervals into the array column `let`.

    Only the longest interval per start is kept, so the array size is bounded by the length of the reporting period.
    """
    longest_intervals = intervals.groupBy("unit_id", "start").agg(
        F.max("stop").alias("stop")
    )
    return longest_intervals.groupBy("unit_id").agg(
        F.collect_list(span("start", "stop")).alias("let")
    )
