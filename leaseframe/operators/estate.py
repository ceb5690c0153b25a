"""Joins and filters that relate units and leases to their properties, their tenants and each other."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import is_true, alias_columns
from leaseframe.functions.numbers import deterministic_sum
from leaseframe.functions.tenure import is_in_term, is_unexpired_on
from leaseframe.selection import (
    UNFILTERED_SCOPE,
    FlagFilter,
    Scope,
    TextFilter,
    matches_filter,
)
from leaseframe.sources.portfolio import Portfolio

LEASE_UNIT_KEYS = ["lease_id", "unit_id"]

# Report footers group by property name, so properties with the same name within a company share their totals.
PROPERTY_NAME_KEYS = ["company_relation_id", "property_name"]


def units_in_scope(portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE) -> DataFrame:
    """Return the units whose property is in scope, with the property's columns."""
    return with_property(portfolio.units, portfolio, scope)


def with_property(
    units: DataFrame, portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Inner join `units` to the properties in scope."""
    return units.join(scope.select(portfolio.properties), "property_id")


def leases_in_scope(portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE) -> DataFrame:
    """Return the leases whose own property is in scope, with the property's columns."""
    return with_lease_property(portfolio.leases, portfolio, scope)


def with_lease_property(
    df: DataFrame, portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Inner join `df` to the properties in scope on `lease_property_id`."""
    return df.join(
        scope.select(portfolio.properties), F.expr("lease_property_id = property_id")
    )


def leases_by_property_name(
    portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the leases whose own property matches a selected name, regardless of the owning company."""
    matching_properties = scope.namesakes(portfolio.properties)
    return portfolio.leases.join(
        matching_properties, F.expr("lease_property_id = property_id"), "semi"
    )


def with_tenant(df: DataFrame, portfolio: Portfolio, how: str = "inner") -> DataFrame:
    """Add the tenant columns by joining on `tenant_id`."""
    return df.join(portfolio.tenants, "tenant_id", how)


def leased_units(portfolio: Portfolio) -> DataFrame:
    """Inner join lease-unit rows to their units, keeping duplicates and omitting the unit's `property_id`."""
    return portfolio.lease_units.join(portfolio.units.drop("property_id"), "unit_id")


def filter_by_unit_scope(
    df: DataFrame, portfolio: Portfolio, scope: Scope
) -> DataFrame:
    """Filter a large table by `unit_id` to the units in scope, ahead of its first aggregation."""
    return scope.narrow(df, "unit_id", units_in_scope(portfolio, scope))


def get_lease_units(
    portfolio: Portfolio, leases: DataFrame, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return one row per lease and unit ID, with the lease's columns, distinct `move_ins` and the earliest as `held_since`.

    A null move-in date defaults to the lease start date.
    """
    lease_units = (
        filter_by_unit_scope(portfolio.lease_units, portfolio, scope)
        .groupBy(*LEASE_UNIT_KEYS)
        .agg(
            F.expr("min(unit_move_in) AS held_since"),
            F.expr("collect_set(unit_move_in) AS move_ins"),
            F.expr("bool_or(unit_move_in IS NULL) AS from_lease_start"),
        )
    )
    default_move_in = F.when(F.col("from_lease_start"), F.col("lease_start"))
    date_cols = {
        "held_since": F.least("held_since", default_move_in),
        "move_ins": F.array_union("move_ins", F.array(default_move_in)),
    }
    return (
        lease_units.join(leases, "lease_id")
        .withColumns(date_cols)
        .drop("from_lease_start")
    )


def filter_unexpired_leases(
    leases: DataFrame,
    as_of: date,
    month_to_month: FlagFilter = None,
    ignore_end_date: bool = False,
) -> DataFrame:
    """Return the leases unexpired on `as_of` that match `month_to_month`. A null month-to-month flag is treated as false."""
    return leases.filter(
        is_unexpired_on(as_of, ignore_end_date)
        & matches_filter(is_true("month_to_month"), month_to_month)
    )


def lease_units_in_force(
    portfolio: Portfolio,
    as_of: date,
    month_to_month: FlagFilter = None,
    ignore_end_date: bool = False,
    leases: DataFrame | None = None,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Return the lease units of unexpired leases with a move-in by `as_of`. `move_ins` is the count up to that date."""
    unexpired_leases = filter_unexpired_leases(
        portfolio.leases if leases is None else leases,
        as_of,
        month_to_month,
        ignore_end_date,
    )
    move_in_count = F.size(F.filter("move_ins", lambda move_in: move_in <= as_of))
    return (
        get_lease_units(portfolio, unexpired_leases, scope)
        .withColumn("move_ins", move_in_count)
        .filter("move_ins > 0")
    )


def lease_units_in_term(
    portfolio: Portfolio,
    as_of: date,
    scope: Scope = UNFILTERED_SCOPE,
    statuses: TextFilter = None,
    month_to_month: FlagFilter = None,
) -> DataFrame:
    """Return the lease units of leases in term on `as_of`. This rule is specific to the detailed rent roll."""
    is_selected = (
        is_in_term(as_of)
        & matches_filter("status", statuses)
        & matches_filter(is_true("month_to_month"), month_to_month)
    )
    leases = leases_by_property_name(portfolio, scope).filter(is_selected)
    return get_lease_units(portfolio, leases, scope).filter("unit_id IS NOT NULL")


def lease_unit_activity_flags(portfolio: Portfolio, as_of: date) -> DataFrame:
    """Return the lease units in force on `as_of` with or without `ignore_end_date`, with a flag for each case."""
    flags = alias_columns(
        in_force=is_true(is_unexpired_on(as_of)),
        in_force_ignoring_end=is_true(is_unexpired_on(as_of, ignore_end_date=True)),
    )
    leases = portfolio.leases.select("lease_id", "lease_start", *flags).filter(
        "in_force OR in_force_ignoring_end"
    )
    return get_lease_units(portfolio, leases).filter(
        F.col("unit_id").isNotNull() & (F.col("held_since") <= as_of)
    )


def get_lease_premises(portfolio: Portfolio) -> DataFrame:
    """For each lease with a unit, return the total base `area` of its distinct units and the largest one's `unit_class`."""
    return (
        portfolio.lease_units.select(*LEASE_UNIT_KEYS)
        .distinct()
        .join(portfolio.units, "unit_id")
        .groupBy("lease_id")
        .agg(
            *alias_columns(
                area=deterministic_sum("base_area"),
                unit_class=F.expr("max(struct(base_area, unit_class)).unit_class"),
            )
        )
    )
