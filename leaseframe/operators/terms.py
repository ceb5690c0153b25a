"""Lease terms included in lease abstracts: header, late fees, clauses, expense recoveries and utilities.

A `leases` argument holds the leases to include, joined with their own property's columns (see `leases_in_scope`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import alias_columns
from leaseframe.functions.entries import filter_active_entries
from leaseframe.functions.numbers import currency_text
from leaseframe.operators.estate import units_in_scope, with_tenant
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio

# Placeholders shown in an abstract when a recovery's base year or base amount is null.
NO_BASE_YEAR = "  "
NO_BASE_AMOUNT = " "

HEADER_FIELDS = (
    "lease_name",
    "status",
    "lease_start",
    "lease_end",
    "move_in",
    "intended_move_out",
    "actual_move_out",
    "tenant_name",
    "tenant_email",
    "tenant_balance",
)
_POLICY_FIELDS = (
    "description",
    "minimum_lease_balance",
    "suppress_charge_under",
    "process_by",
)
_STEP_FIELDS = (
    "id",
    "late_charge_type",
    "grace_days",
    "frequency",
    "repeat_factor",
    "calculation_type",
    "flat_amount",
    "percentage",
)


def lease_headers(portfolio: Portfolio, leases: DataFrame) -> DataFrame:
    """Return the status, dates and tenant details of each lease that has a tenant."""
    return with_tenant(leases, portfolio).select("lease_id", *HEADER_FIELDS)


def late_charge_terms(leases: DataFrame) -> DataFrame:
    """Return one row per late-fee policy and step, or a single row for a policy without steps.

    `fee` is the flat amount, falling back to the percentage.
    """
    policies = filter_active_entries("late_charges", "id", *_POLICY_FIELDS, "steps")
    return (
        leases.select("lease_id", F.explode(policies).alias("policy"))
        .withColumn(
            "step",
            F.explode_outer(filter_active_entries("policy.steps", *_STEP_FIELDS)),
        )
        .selectExpr(
            "lease_id",
            "policy.id AS policy_id",
            *(f"policy.{name} AS {name}" for name in _POLICY_FIELDS),
            "step.id AS step_id",
            "step.late_charge_type AS late_charge_type",
            "step.grace_days AS grace_days",
            "concat(step.frequency, ': ', step.repeat_factor) AS frequency_label",
            "step.calculation_type AS calculation_type",
            "coalesce(step.flat_amount, step.percentage) AS fee",
        )
    )


def unit_clauses(portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE) -> DataFrame:
    """Return the clauses linked to a unit in scope, with their full text. `property_id` comes from the clause."""
    return portfolio.clauses.join(
        units_in_scope(portfolio, scope), "unit_id"
    ).selectExpr(
        "clause_id",
        "lease_id",
        "clause_property_id AS property_id",
        "unit_name",
        "lease_category",
        "notification_date",
        "expiration_date",
        "description",
        "note",
    )


def recovery_terms(portfolio: Portfolio, leases: DataFrame) -> DataFrame:
    """Return one row per charge and recovery control expense category where a base year, amount or percent is set.

    Leases with a null `month_to_month` flag are excluded.
    """
    eligible_leases = leases.filter("month_to_month IS NOT NULL").select("lease_id")
    return recovery_terms_for_charges(
        portfolio.charges.join(eligible_leases, "lease_id")
    )


def recovery_terms_for_charges(charges: DataFrame) -> DataFrame:
    """Return the `recovery_terms` rows for the given charges, without filtering by lease."""
    base_year = F.col("recovery_control.calculation_control_base_year")
    base_amount = F.col("recovery_control.calculation_control_base_amount")
    manual_percents = filter_active_entries(
        "recovery_control.expense_categories", "manual_percent"
    ).manual_percent
    return (
        charges.filter(
            "recovery_control IS NOT NULL AND recovery_control.deleted_at IS NULL"
        )
        .withColumn("manual_percent", F.explode_outer(manual_percents))
        .filter(
            base_year.isNotNull()
            | base_amount.isNotNull()
            | F.col("manual_percent").isNotNull()
        )
        .select(
            "lease_id",
            "charge_id",
            "recovery_control_id",
            "item_id",
            *alias_columns(
                control_name=F.col("recovery_control.name"),
                base_year=F.coalesce(base_year, F.lit(NO_BASE_YEAR)),
                base_amount=F.coalesce(
                    currency_text(base_amount), F.lit(NO_BASE_AMOUNT)
                ),
            ),
            "manual_percent",
        )
    )


def lease_utilities(portfolio: Portfolio, leases: DataFrame) -> DataFrame:
    """Return one row per lease-unit record and unit utility, excluding leases with a null `month_to_month` flag."""
    lease_units = portfolio.lease_units.join(
        leases.filter("month_to_month IS NOT NULL"), "lease_id"
    )
    return with_utilities(lease_units, portfolio).select(
        "lease_id",
        "unit_id",
        "lease_name",
        "property_name",
        "unit_name",
        "utility_name",
        "utility_description",
    )


def with_utilities(df: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Join each row to every utility of its unit, adding `unit_name`, `utility_name` and `utility_description`."""
    utility_columns = F.inline(
        filter_active_entries("utilities", "name", "description")
    )
    utilities = portfolio.units.select("unit_id", "unit_name", utility_columns)
    renames = {"name": "utility_name", "description": "utility_description"}
    return df.join(utilities.withColumnsRenamed(renames), "unit_id")
