"""Unit analytics: sort order, area reconciliation against properties, and groups of linked units."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.functions.area import area_on, latest_measurement
from leaseframe.functions.columns import alias_columns
from leaseframe.functions.numbers import zero_if_null
from leaseframe.functions.tenure import is_binding
from leaseframe.functions.text import natural_key
from leaseframe.operators.estate import LEASE_UNIT_KEYS, get_lease_units, units_in_scope
from leaseframe.operators.graphs import connected_components
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.ranking import with_row_number
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio


def compute_unit_sort_order(
    portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Compute each unit's `sort_position` within its company, in natural sort order of name (nulls last), then id."""
    columns = ["unit_id", "company_relation_id", "unit_name"]
    keyed_units = units_in_scope(portfolio, scope).select(
        *columns, natural_key("unit_name").alias("name_key")
    )
    order_by = [F.asc_nulls_last("name_key"), F.asc("unit_id")]
    return with_row_number(
        keyed_units, "company_relation_id", order_by, "sort_position"
    ).drop("name_key")


def reconcile_areas(
    portfolio: Portfolio, as_of: date, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Compare each property's measured area with the total area of its units."""
    unit_areas = (
        portfolio.units.withColumn("area", area_on(as_of))
        .groupBy("property_id")
        .agg(*alias_columns(units=F.count("*"), unit_area=F.sum("area")))
    )
    measured_area = latest_measurement(
        as_of, measurements="property_measurements"
    ).sq_ft
    return (
        scope.select(portfolio.properties)
        .withColumn("measured_area", measured_area)
        .join(unit_areas, "property_id", "left")
        .select("property_id", "units", "measured_area", "unit_area")
        .withColumns(
            {"units": zero_if_null("units"), "unit_area": zero_if_null("unit_area")}
        )
        .withColumn("difference", F.expr("round(measured_area - unit_area, 2)"))
        .withColumn("load_factor", F.try_divide("measured_area", "unit_area"))
    )


def find_linked_unit_groups(portfolio: Portfolio) -> DataFrame:
    """Group units that are connected, directly or transitively, by shared binding leases of any date.

    Each lease links its units only to its lowest unit id, which yields the same connected components as all pairs.
    """
    lease_units = (
        get_lease_units(portfolio, portfolio.leases.filter(is_binding()))
        .join(portfolio.units, "unit_id")
        .select(*LEASE_UNIT_KEYS)
    )
    anchors = lease_units.groupBy("lease_id").agg(F.min("unit_id").alias("anchor"))
    links = materialize(
        splittable_join(lease_units, anchors, ["lease_id"])
        .groupBy("unit_id", "anchor")
        .agg(F.count("*").alias("leases")),
        "unit-links",
    )
    edges = links.filter("unit_id <> anchor").selectExpr(
        "unit_id AS node", "anchor AS neighbor"
    )
    components = connected_components(edges)
    anchor_lease_counts = links.filter("unit_id = anchor")
    units = materialize(
        portfolio.units.join(
            components.withColumnRenamed("node", "unit_id"), "unit_id", "left"
        )
        .join(anchor_lease_counts, "unit_id", "left")
        .selectExpr(
            "unit_id",
            "coalesce(component, unit_id) AS component",
            "coalesce(leases, 0) AS leases",
        ),
        "unit-groups",
    )
    groups = units.groupBy("component").agg(
        *alias_columns(
            group_id=F.min("unit_id"),
            group_units=F.count("*"),
            group_leases=F.sum("leases"),
        )
    )
    return splittable_join(units, groups, ["component"]).drop("component", "leases")
