"""Year-end reconciliation of the operating expenses recovered from tenants."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.billing.books import filter_portfolio_by_scope, get_invoice_lines
from leaseframe.functions.entries import filter_active_entries
from leaseframe.functions.numbers import round_to_cents, zero_if_null, deterministic_sum
from leaseframe.functions.tenure import is_binding, effective_end_date
from leaseframe.operators.estate import LEASE_UNIT_KEYS, get_lease_units, units_in_scope
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.ranking import first_per_group
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

_EXPENSE_POOL_KEYS = ["property_id", "item_id"]


def recovery_reconciliation(
    portfolio: Portfolio, year: int, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Compute the year's `owed`, `billed` and `balance` amounts per lease and item that matches an expense category.

    Each unit owes its share of the property's expenses above its recovery control's base, prorated by the days the
    lease covered the unit. The share is the control's largest manual percentage, falling back to the unit's pro rata
    share of the property's area.
    """
    portfolio = filter_portfolio_by_scope(portfolio, scope)
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    expenses = portfolio.expenses.groupBy(
        "property_id", F.col("category").alias("item_id"), "expense_year"
    ).agg(_sum_amount_as("expenses"))
    base_year_expenses = expenses.withColumnsRenamed(
        {"expense_year": "base_year", "expenses": "base_expenses"}
    )
    property_areas = portfolio.units.groupBy("property_id").agg(
        deterministic_sum("base_area").alias("property_area")
    )
    expense_pools = expenses.filter(F.col("expense_year") == year).join(
        property_areas, "property_id"
    )
    charges_with_pools = splittable_join(
        _get_recoverable_charges(portfolio, year_start, year_end),
        expense_pools,
        _EXPENSE_POOL_KEYS,
    )

    recoverable_amount = F.expr(
        "greatest(expenses - coalesce(base_amount, base_expenses, 0), 0)"
    )
    share = F.expr(
        "coalesce(manual_percent / 100, try_divide(base_area, property_area), 0)"
    )
    billed_totals = (
        get_invoice_lines(portfolio, year_start, year_end)
        .groupBy("lease_id", "item_id")
        .agg(_sum_amount_as("billed"))
    )
    return (
        splittable_join(
            charges_with_pools,
            base_year_expenses,
            [*_EXPENSE_POOL_KEYS, "base_year"],
            "left",
        )
        .groupBy("lease_id", "item_id")
        .agg(
            F.sum(
                recoverable_amount
                * share
                * F.col("days")
                / ((year_end - year_start).days + 1)
            ).alias("owed")
        )
        .join(billed_totals, ["lease_id", "item_id"], "left")
        .withColumn("billed", zero_if_null("billed"))
        .withColumn("balance", F.expr("owed - billed"))
    )


def _sum_amount_as(name: str) -> Column:
    return round_to_cents(zero_if_null(deterministic_sum("amount"))).alias(name)


def _get_recoverable_charges(
    portfolio: Portfolio, start_date: date, end_date: date
) -> DataFrame:
    """Return the first charge per lease, unit and item, with its recovery control terms and the `days` leased."""
    control = "recovery_control"
    terms = {
        "base_amount": F.col(f"{control}.calculation_control_base_amount"),
        "base_year": F.regexp_extract(
            f"{control}.calculation_control_base_year", r"\A[0-9]{4}\z", 0
        ).try_cast("int"),
        "manual_percent": F.array_max(
            filter_active_entries(
                f"{control}.expense_categories", "manual_percent"
            ).manual_percent
        ),
    }
    active_terms = (
        F.when(F.isnull(f"{control}.deleted_at"), term).alias(name)
        for name, term in terms.items()
    )
    charges = portfolio.charges.select(
        "charge_id", *LEASE_UNIT_KEYS, "item_id", *active_terms
    )
    leased_days = (
        F.datediff(
            F.least(effective_end_date(), "lease_termination", F.lit(end_date)),
            F.greatest("held_since", F.lit(start_date)),
        )
        + 1
    )
    lease_units = get_lease_units(
        portfolio, portfolio.leases.filter(is_binding())
    ).filter("held_since IS NOT NULL")
    return (
        first_per_group(charges, [*LEASE_UNIT_KEYS, "item_id"], ["charge_id"])
        .join(
            lease_units.select(*LEASE_UNIT_KEYS, leased_days.alias("days")).filter(
                "days > 0"
            ),
            LEASE_UNIT_KEYS,
        )
        .join(
            units_in_scope(portfolio).select("unit_id", "property_id", "base_area"),
            "unit_id",
        )
    )
