"""Enrich units with their areas and leases to build the base rows for rent rolls and occupancy reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.area import TOTAL_AREA_TYPE
from leaseframe.functions.columns import alias_columns
from leaseframe.functions.numbers import zero_if_null, ratio_or_zero
from leaseframe.functions.tenure import is_current
from leaseframe.operators.joins import join_children, splittable_join
from leaseframe.operators.lookups import with_area
from leaseframe.operators.ranking import first_per_group
from leaseframe.selection import UNFILTERED_SCOPE, Scope, TextFilter, matches_filter
from leaseframe.sources.portfolio import Portfolio

ACTIVE_STATUS = "active"
_FEED_JOIN_KEYS = ["company_relation_id", "unit_name"]


def units_with_area(
    portfolio: Portfolio, as_of: date, area_type: str = TOTAL_AREA_TYPE
) -> DataFrame:
    """Return all units with their `area` as of a date."""
    return with_area(portfolio.units, portfolio, as_of, area_type)


def with_property_share(
    units: DataFrame, portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Filter units to the scope and add their property's columns and `pct_of_property`.

    The percentage is relative to `property_area`, the total `area` of the input units in the same property.
    """
    properties = scope.select(portfolio.properties)
    units = scope.narrow(units, "property_id", properties)
    totals = units.groupBy("property_id").agg(F.sum("area").alias("property_area"))
    joined = splittable_join(
        units, properties.join(totals, "property_id"), ["property_id"]
    )
    return joined.withColumn("pct_of_property", _percent_of_property("area"))


def with_lease_count(units: DataFrame, lease_units: DataFrame) -> DataFrame:
    """Add `leases`, the number of `lease_units` rows for each unit."""
    counts = lease_units.groupBy("unit_id").agg(F.count("*").alias("leases"))
    return units.join(counts, "unit_id", "left").withColumn(
        "leases", zero_if_null("leases")
    )


def with_allocation(units: DataFrame, lease_units: DataFrame) -> DataFrame:
    """Add `leases` to the output of `with_property_share`, and split each unit's area and share evenly among them.

    Summing `allocated_area` or `allocated_pct` over a unit's report rows counts the unit once, even if it is vacant.
    """
    allocated = with_lease_count(units, lease_units).withColumn(
        "allocated_area", F.expr("area / greatest(leases, 1)")
    )
    return allocated.withColumn("allocated_pct", _percent_of_property("allocated_area"))


def join_units_to_leases(
    portfolio: Portfolio, units: DataFrame, lease_rows: DataFrame
) -> DataFrame:
    """Join units, which must have a `leases` count, to their lease rows. A vacant unit gets one null-padded row."""
    return join_children(
        units,
        lease_rows,
        ["unit_id"],
        childless=F.col("leases") == 0,
        all_keys=portfolio.units,
    )


def aggregate_per_unit(
    units: DataFrame, lease_units: DataFrame, *amount_cols: str
) -> DataFrame:
    """Return one row per unit with the sums of `amount_cols` and `current_area`, the area under current leases.

    Summaries build on this to avoid allocating a unit's area to its leases only to aggregate it again.
    """
    per_unit = lease_units.groupBy("unit_id").agg(
        F.avg(is_current().cast("double")).alias("current_share"),
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    # A null area stays null only if the unit is fully allocated to current leases; otherwise it counts as 0.
    current_area = F.expr(
        "CASE WHEN current_share = 1 THEN area ELSE coalesce(area * current_share, 0) END"
    )
    return units.join(per_unit, "unit_id", "left").withColumn(
        "current_area", current_area
    )


def occupancy_aggs() -> list[Column]:
    """Return aggregates over `aggregate_per_unit`: unit count, total, occupied and vacant area, and occupancy rate."""
    total_area = F.sum("area")
    occupied_area = F.sum("current_area")
    return alias_columns(
        units=F.count("*"),
        area=total_area,
        current_area=occupied_area,
        vacant_area=F.round(total_area - occupied_area, 6),
        occupancy=F.try_divide(occupied_area, total_area),
    )


def with_feed_status(
    units: DataFrame, portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Left-join the first status feed row per company and unit name. A company's same-named units share that row."""
    order_by = [F.asc_nulls_last("feed_location_id"), F.asc_nulls_last("feed_status")]
    feed = portfolio.status_feed.filter(scope.owned()).select(
        *_FEED_JOIN_KEYS, "feed_location_id", "feed_status"
    )
    return splittable_join(
        units, first_per_group(feed, _FEED_JOIN_KEYS, order_by), _FEED_JOIN_KEYS, "left"
    )


def filter_by_feed_status(
    units: DataFrame, portfolio: Portfolio, statuses: TextFilter, scope: Scope
) -> DataFrame:
    """Return the units whose feed status matches `statuses`. The feed is not read if `statuses` is None."""
    if statuses is None:
        return units
    return with_feed_status(units, portfolio, scope).filter(
        matches_filter("feed_status", statuses)
    )


def _percent_of_property(area_col: str) -> Column:
    return ratio_or_zero(F.col(area_col) * 100, "property_area")
