"""Portfolio-wide benchmarks computed with mergeable sketches, so memory per group is independent of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName
from leaseframe.functions.numbers import round_to_cents
from leaseframe.functions.tenure import is_binding
from leaseframe.operators.estate import leases_in_scope, units_in_scope
from leaseframe.operators.sales import reported_sales
from leaseframe.reports.rent_roll import RentRoll
from leaseframe.sources.portfolio import Portfolio

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
HLL_PRECISION_BITS = 14


def compute_rent_percentiles(rent_roll: RentRoll) -> DataFrame:
    """Compute percentiles of annual rent per square foot for paying leases, by city and unit class."""
    paying_tenancies = rent_roll.tenancies().filter(
        (F.col("area") > 0) & (round_to_cents("annual_rent") > 0)
    )
    rent_psf = F.try_divide("annual_rent", "area")
    return _aggregate_percentiles(
        paying_tenancies.groupBy("city", "unit_class"),
        rent_psf,
        "observations",
        (10, 50, 90),
    )


def compute_sales_percentiles(portfolio: Portfolio) -> DataFrame:
    """Compute percentiles of individual sales entries by property type and month, for setting outlier thresholds."""
    sales = (
        reported_sales(portfolio)
        .filter("transaction_date IS NOT NULL")
        .join(leases_in_scope(portfolio), "lease_id")
    )
    grouped = sales.groupBy(
        "property_type", F.trunc("transaction_date", "month").alias("month")
    )
    return _aggregate_percentiles(grouped, "sales_volume", "entries", (50, 90, 99))


def compute_portfolio_counts(
    portfolio: Portfolio, first_year: int, last_year: int
) -> DataFrame:
    """Count lease-unit rows and approximate distinct tenants and units per year, by company and overall."""
    year_bounds = {
        "first_year": F.expr(f"greatest(year(lease_start), {first_year})"),
        "last_year": F.expr(f"least(year(lease_end), {last_year})"),
    }
    leases = (
        portfolio.leases.filter(is_binding())
        .filter("lease_start IS NOT NULL")
        .withColumns(year_bounds)
    )
    sketch_columns = {"tenants": "tenant_id", "units": "unit_id"}
    sketches = [
        F.hll_sketch_agg(key, HLL_PRECISION_BITS).alias(name)
        for name, key in sketch_columns.items()
    ]
    year = F.col("year")
    company = F.col("company_relation_id")
    return (
        portfolio.lease_units.join(leases.filter("first_year <= last_year"), "lease_id")
        .join(units_in_scope(portfolio), "unit_id")
        .withColumn("year", F.explode(F.sequence("first_year", "last_year")))
        .groupBy(year, company)
        .agg(F.count("*").alias("rows"), *sketches)
        .groupingSets([[year, company], [year]], year, company)
        .agg(
            (F.grouping(company) == 1).alias("all_companies"),
            F.sum("rows").alias("lease_unit_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
        .select(year, "all_companies", company, "lease_unit_rows", *sketch_columns)
    )


def _aggregate_percentiles(
    grouped: GroupedData,
    value: ColumnOrName,
    count_alias: str,
    percentiles: Sequence[int],
) -> DataFrame:
    quantiles = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    summary = grouped.agg(F.count("*").alias(count_alias), quantiles.alias("quantiles"))
    percentile_columns = {
        f"p{percentile}": F.col("quantiles")[index]
        for index, percentile in enumerate(percentiles)
    }
    return summary.withColumns(percentile_columns).drop("quantiles")
