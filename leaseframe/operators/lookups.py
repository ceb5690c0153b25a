"""Lookups for measurements, charge controls, price-index history and refunds.

The export nests these as arrays in their parent rows, where they are read without a join. The application stores them
as flat tables, which are pruned before the shuffle and then joined, so a parent may have any number of entries.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.area import TOTAL_AREA_TYPE, area_on
from leaseframe.functions.columns import is_true, alias_columns
from leaseframe.functions.entries import filter_active_entries
from leaseframe.operators.joins import splittable_join
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

_ADJUSTMENT_COLUMNS = ("charges_detail", "calculation_details")
INDEX_TERM_COLUMNS = ("next_adjustment_date", "index_1", "area_1", "floor_percent")


def with_area(
    units: DataFrame,
    portfolio: Portfolio,
    as_of: date,
    area_type: str = TOTAL_AREA_TYPE,
) -> DataFrame:
    """Add each unit's `area` as of a date: its latest measurement, or its base area if that is missing or null."""
    if not portfolio.is_flat:
        return units.withColumn("area", area_on(as_of, area_type))
    latest = (
        portfolio.staging.view("stg_unit_square_footage_items")
        .filter(
            (F.col("square_footage_type") == area_type) & (F.col("as_of_date") <= as_of)
        )
        .groupBy("unit_id")
        .agg(
            F.expr("max(struct(as_of_date, unit_sq_ft_value)).unit_sq_ft_value AS area")
        )
    )
    return units.join(latest, "unit_id", "left").withColumn(
        "area", F.coalesce("area", "base_area")
    )


def with_area_types(units: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Return one row per unit and measured `area_type`. A unit without measurements gets one row with a null type."""
    if portfolio.is_flat:
        types = portfolio.staging.view("stg_unit_square_footage_items").select(
            "unit_id", "square_footage_type"
        )
        return units.join(
            types.toDF("unit_id", "area_type").distinct(), "unit_id", "left"
        )
    type_array = filter_active_entries(
        "measurements", "square_footage_type"
    ).square_footage_type
    return units.withColumn("area_type", F.explode_outer(F.array_distinct(type_array)))


def classify_charges(
    charges: DataFrame, portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the charges on units in scope, with `is_rent` and `is_other` from the property's charge controls.

    A null `base_rent` counts as other. An item with both kinds of control gets both flags; one with none gets neither.
    """
    units = portfolio.units.select("unit_id", "property_id")
    properties = scope.select(portfolio.properties)
    if portfolio.is_flat:
        controls = scope.narrow(
            portfolio.staging.view("stg_property_charge_controls"),
            "property_id",
            properties,
        )
        flags = alias_columns(
            is_rent=F.bool_or("base_rent"), is_other=F.bool_or(~is_true("base_rent"))
        )
        lookup = controls.groupBy("property_id", "item_id").agg(*flags)
        scoped = charges.join(units.join(properties, "property_id", "semi"), "unit_id")
        return splittable_join(
            scoped, lookup, ["property_id", "item_id"], "left"
        ).fillna(False, ["is_rent", "is_other"])
    controls = filter_active_entries("charge_controls", "item_id", "base_rent")
    items = properties.select(
        "property_id",
        F.filter(controls, lambda control: control.base_rent).item_id.alias(
            "rent_items"
        ),
        F.filter(controls, lambda control: ~is_true(control.base_rent)).item_id.alias(
            "other_items"
        ),
    )
    flags = {
        "is_rent": F.expr("array_contains(rent_items, item_id) IS TRUE"),
        "is_other": F.expr("array_contains(other_items, item_id) IS TRUE"),
    }
    joined = charges.join(units.join(items, "property_id"), "unit_id")
    return joined.withColumns(flags).drop("rent_items", "other_items")


def with_latest_adjustments(charges: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Return one row per entry of each charge's latest adjustment, with `adjusted_at` and the two JSON columns."""
    if portfolio.is_flat:
        history = portfolio.staging.view("stg_cpi_history").selectExpr(
            "recurring_charge_id AS charge_id",
            "cpi_history_created_at AS adjusted_at",
            *_ADJUSTMENT_COLUMNS,
        )
        latest = charges.join(
            history.groupBy("charge_id").agg(F.max("adjusted_at").alias("adjusted_at")),
            "charge_id",
        )
        return splittable_join(history, latest, ["charge_id", "adjusted_at"])
    return (
        charges.withColumn(
            "history",
            filter_active_entries("cpi_history", "created_at", *_ADJUSTMENT_COLUMNS),
        )
        .withColumn("adjusted_at", F.array_max("history.created_at"))
        .withColumn(
            "entry",
            F.explode(
                F.filter(
                    "history", lambda entry: entry.created_at == F.col("adjusted_at")
                )
            ),
        )
        .select(
            *charges.columns,
            "adjusted_at",
            *(f"entry.{name}" for name in _ADJUSTMENT_COLUMNS),
        )
    )


def with_index_terms(charges: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Expand each charge row to one row per price-index control of that charge, adding `INDEX_TERM_COLUMNS`."""
    if not portfolio.is_flat:
        return charges.select(
            "*", F.inline(filter_active_entries("cpi_controls", *INDEX_TERM_COLUMNS))
        ).drop("deleted_at")
    controls = portfolio.staging.view("stg_lease_recurring_charge_cpi_controls")
    terms = controls.selectExpr(
        "lease_recurring_charge_id AS charge_id", *INDEX_TERM_COLUMNS
    )
    return splittable_join(charges, terms, ["charge_id"])


def with_refunds(deposits: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Add `refunded`, the sum of a deposit's refunds, or null if none has an amount."""
    if portfolio.is_flat:
        refunds = (
            portfolio.staging.view("stg_lease_deposit_refunds")
            .groupBy("lease_deposit_id")
            .sum("amount")
        )
        return deposits.join(
            refunds.toDF("deposit_id", "refunded"), "deposit_id", "left"
        )
    amounts = filter_active_entries("refunds", "amount").amount
    initial_value = F.lit(None).cast("double")
    total = F.aggregate(
        amounts,
        initial_value,
        lambda acc, amount: F.coalesce(acc + amount, acc, amount),
    )
    return deposits.withColumn("refunded", total)
