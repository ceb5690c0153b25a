"""Lease renewal analytics: renewal chains, tenant retention and renewal rent spreads."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.analytics.audits import find_duplicate_leases
from leaseframe.folders import materialize
from leaseframe.functions.columns import alias_columns
from leaseframe.functions.frequency import is_recurring, to_roll_annual
from leaseframe.functions.numbers import round_to_cents, sum_or_zero
from leaseframe.functions.tenure import (
    is_charge_active_on,
    is_vacated_before,
    is_unexpired_on,
)
from leaseframe.operators.charges import RENT_ITEM, max_amounts_per_date
from leaseframe.operators.estate import LEASE_UNIT_KEYS, get_lease_premises
from leaseframe.operators.graphs import find_chain_roots
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.renewals import (
    find_predecessors,
    tenancies,
    with_renewed_flag,
)
from leaseframe.sources.portfolio import Portfolio

# Maps each rent used in the renewal spread to the lease date column it is evaluated on.
_RENT_DATE_COLUMNS = {"closing_rent": "lease_end", "opening_rent": "lease_start"}


def build_renewal_chains(portfolio: Portfolio) -> DataFrame:
    """Return each lease with its predecessor, the root lease of its chain and the number of renewals since the root."""
    leases = tenancies(portfolio)
    chains = find_chain_roots(
        find_predecessors(portfolio).selectExpr(
            "lease_id AS node", "previous_lease_id AS parent"
        )
    )
    leases_with_roots = leases.join(
        chains.withColumnRenamed("node", "lease_id"), "lease_id", "left"
    ).selectExpr(
        "lease_id",
        "parent AS previous_lease_id",
        "coalesce(root, lease_id) AS root_lease_id",
        "coalesce(distance, 0) AS renewals",
    )
    tenancy_starts = leases.selectExpr(
        "lease_id AS root_lease_id", "lease_start AS tenancy_start"
    )
    return leases_with_roots.join(tenancy_starts, "root_lease_id").select(
        *leases_with_roots.columns, "tenancy_start"
    )


def compute_tenant_retention(
    portfolio: Portfolio, start_date: date, end_date: date
) -> DataFrame:
    """Compute lease and area retention by property id and year, for leases ending from `start_date` through `end_date`.

    Duplicate leases are excluded. `holdover_leases` counts leases that were not renewed but are still running
    month-to-month on `end_date`.
    """
    expired_leases = tenancies(portfolio).filter(
        F.col("lease_end").between(start_date, end_date)
    )
    expired_leases = expired_leases.join(
        find_duplicate_leases(portfolio), "lease_id", "anti"
    )
    aggregations = alias_columns(
        expired_leases=F.count("*"),
        renewed_leases=F.count_if("renewed"),
        holdover_leases=F.count_if(
            ~F.col("renewed") & is_unexpired_on(end_date) & ~is_vacated_before(end_date)
        ),
        expired_area=sum_or_zero("area"),
        renewed_area=sum_or_zero(F.when(F.col("renewed"), F.col("area"))),
    )
    return (
        with_renewed_flag(expired_leases, portfolio)
        .join(get_lease_premises(portfolio), "lease_id", "left")
        .groupBy(
            *alias_columns(
                property_id=F.col("lease_property_id"), end_year=F.year("lease_end")
            )
        )
        .agg(*aggregations)
        .withColumn("lease_retention", F.try_divide("renewed_leases", "expired_leases"))
        .withColumn("area_retention", F.try_divide("renewed_area", "expired_area"))
    )


def compute_renewal_spreads(
    portfolio: Portfolio, item_id: str = RENT_ITEM
) -> DataFrame:
    """Compare each renewal's annual rent on its start date with the previous lease's annual rent on its end date.

    A spread of 0.05 is a 5% increase. Only units with positive rent under both leases are included, so expansions and
    contractions do not count as price changes.
    """
    rents = _get_opening_and_closing_rents(portfolio, item_id)
    opening_rents = rents.filter("opening_rent > 0").select(
        *LEASE_UNIT_KEYS, "opening_rent"
    )
    closing_rents = rents.filter("closing_rent > 0").selectExpr(
        "lease_id AS previous_lease_id", "unit_id", "closing_rent"
    )
    return (
        splittable_join(opening_rents, find_predecessors(portfolio), ["lease_id"])
        .join(closing_rents, ["previous_lease_id", "unit_id"])
        .groupBy("lease_id", "previous_lease_id")
        .agg(
            F.count("*").alias("units"),
            *(round_to_cents(F.sum(name)).alias(name) for name in _RENT_DATE_COLUMNS)
        )
        .withColumn("spread", F.try_divide("opening_rent", "closing_rent") - 1)
    )


def _get_opening_and_closing_rents(portfolio: Portfolio, item_id: str) -> DataFrame:
    """Return the annual rent per lease and unit on each date in `_RENT_DATE_COLUMNS`.

    The result is materialized because it is read twice.
    """
    charges = portfolio.charges.filter(F.col("item_id") == item_id).join(
        tenancies(portfolio), "lease_id"
    )
    amounts = max_amounts_per_date(
        portfolio.amounts.filter(is_recurring() & F.col("amount").isNotNull())
    )
    rents = (
        splittable_join(
            amounts.withColumn("annual", to_roll_annual()), charges, ["charge_id"]
        )
        .groupBy(*LEASE_UNIT_KEYS, "charge_id")
        .agg(
            *(
                _annual_amount_on(date_column).alias(name)
                for name, date_column in _RENT_DATE_COLUMNS.items()
            )
        )
        .groupBy(*LEASE_UNIT_KEYS)
        .agg(*(round_to_cents(F.sum(name)).alias(name) for name in _RENT_DATE_COLUMNS))
    )
    return materialize(rents, "lease-rents")


def _annual_amount_on(date_column: str) -> Column:
    """Aggregate a charge's amounts to the latest annual amount as of `date_column`, breaking ties by largest amount.

    The result is null if the charge has ended by that date.
    """
    is_effective = (
        F.col("effective_date") <= F.col(date_column)
    ) & is_charge_active_on(F.col(date_column))
    return F.max(F.when(is_effective, F.struct("effective_date", "annual"))).annual
