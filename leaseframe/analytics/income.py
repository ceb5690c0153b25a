"""Rental income risk metrics: tenant concentration, weighted average lease term and rent bridge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.functions.columns import alias_columns
from leaseframe.functions.dates import DAYS_PER_YEAR, add_months
from leaseframe.functions.numbers import round_to_cents, sum_or_zero
from leaseframe.operators.estate import LEASE_UNIT_KEYS
from leaseframe.reports.rent_roll import RentRoll


def compute_tenant_concentration(rent_roll: RentRoll, top_n: int = 10) -> DataFrame:
    """Return each company's top tenants by annual rent, with their share of the company's total rent.

    The company total is ranked in the same window as its tenants and sorts first. This computes both in one pass over
    the rent roll and lets Spark apply the per-company row limit before the window shuffle.
    """
    company = F.col("company_relation_id")
    tenant_columns = [F.col("tenant_id"), F.col("tenant_name")]
    tenant_totals = (
        rent_roll.tenancies()
        .groupBy(company, "tenant_id")
        .agg(
            *alias_columns(
                leases=F.count_distinct("lease_id"), annual_rent=F.sum("annual_rent")
            )
        )
    )
    known_tenants = rent_roll.portfolio.tenants.withColumn("is_tenant", F.lit(True))
    rent_totals = (
        tenant_totals.join(known_tenants, "tenant_id", "left")
        .groupingSets([[company, *tenant_columns], [company]], company, *tenant_columns)
        .agg(
            *alias_columns(
                is_total=F.grouping("tenant_id") == 1,
                is_tenant=F.bool_or("is_tenant"),
                leases=F.sum("leases"),
                annual_rent=round_to_cents(F.sum("annual_rent")),
            )
        )
    )
    rank_window = Window.partitionBy(company).orderBy(
        F.desc("is_total"), F.desc("annual_rent"), "tenant_id"
    )
    return (
        rent_totals.filter("is_total OR is_tenant")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n + 1)
        .withColumn(
            "rent_share",
            F.try_divide("annual_rent", F.first("annual_rent").over(rank_window)),
        )
        .filter("NOT is_total")
        .select(
            company,
            *tenant_columns,
            (F.col("position") - 1).alias("tenant_rank"),
            "leases",
            "annual_rent",
            "rent_share"
        )
    )


def compute_weighted_lease_term(rent_roll: RentRoll) -> DataFrame:
    """Compute each property's rent-weighted remaining lease term in years and its rent expiring within 12 months.

    Only paying leases with an end date are included.
    """
    remaining_years = (
        F.greatest(F.datediff("lease_end", F.lit(rent_roll.as_of)), F.lit(0))
        / DAYS_PER_YEAR
    )
    rent = F.col("annual_rent")
    return (
        rent_roll.tenancies()
        .filter(F.col("lease_end").isNotNull() & (round_to_cents(rent) > 0))
        .groupBy("property_id")
        .agg(
            *alias_columns(
                leases=F.count_distinct("lease_id"),
                annual_rent=F.sum(rent),
                weighted_years=F.sum(rent * remaining_years) / F.sum(rent),
                rent_at_risk=sum_or_zero(
                    F.when(F.col("lease_end") < add_months(rent_roll.as_of, 12), rent)
                ),
            )
        )
    )


def compute_rent_bridge(opening_roll: RentRoll, closing_roll: RentRoll) -> DataFrame:
    """Break down each property's change in annual rent: opening + new - ended + raised - lowered = closing.

    A renewal is a new lease, so it appears as both ended and new rent.
    """
    join_keys = ["property_id", *LEASE_UNIT_KEYS]
    opening_rents = opening_roll.tenancies().selectExpr(
        *join_keys, "round(annual_rent, 2) AS old_rent"
    )
    closing_rents = closing_roll.tenancies().selectExpr(
        *join_keys, "round(annual_rent, 2) AS rent"
    )
    bridge_exprs = {
        "opening_rent": "old_rent",
        "new_rent": "if(old_rent IS NULL, rent, 0)",
        "ended_rent": "if(rent IS NULL, old_rent, 0)",
        "raised_rent": "greatest(rent - old_rent, 0)",
        "lowered_rent": "greatest(old_rent - rent, 0)",
        "closing_rent": "rent",
    }
    aggregations = (
        round_to_cents(sum_or_zero(F.expr(expr))).alias(name)
        for name, expr in bridge_exprs.items()
    )
    return (
        opening_rents.join(closing_rents, join_keys, "full")
        .groupBy("property_id")
        .agg(*aggregations)
    )
