"""Forecast monthly sales per reporting tenant as its own level times portfolio-wide seasonality and growth.

A single tenant has too little history to estimate seasonality, so it is pooled across tenants. All three components are
medians on the log scale, which makes them robust to missing, duplicated or partially reported months.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.functions.columns import alias_columns
from leaseframe.functions.dates import add_months, months_since
from leaseframe.functions.numbers import round_to_cents, median_log
from leaseframe.operators.sales import aggregate_monthly_sales, reported_sales
from leaseframe.sources.portfolio import Portfolio

# Minimum number of months with positive sales needed to estimate a tenant's level for a year.
MIN_MONTHS = 6


def forecast_sales(portfolio: Portfolio, cutoff: date, months: int = 6) -> DataFrame:
    """Forecast `months` months starting with the month of `cutoff`, using only earlier sales. `actual` is for evaluation.

    Covers leases with positive sales in the preceding month and in at least `MIN_MONTHS` of the last twelve.
    """
    start_month = cutoff.replace(day=1)
    sales = reported_sales(portfolio).filter(
        F.col("transaction_date") < add_months(start_month, months)
    )
    monthly_totals = materialize(
        aggregate_monthly_sales(sales).select("lease_id", "month", "sales_total"),
        "monthly-sales",
    )
    history = monthly_totals.filter(
        (F.col("month") < start_month) & (F.col("sales_total") > 0)
    ).select(
        "lease_id",
        *alias_columns(
            offset=months_since(start_month, "month"),
            season=F.month("month"),
            log_sales=F.log("sales_total"),
        ),
    )
    # Safe to broadcast: one row per calendar month, so at most twelve.
    seasonality = F.broadcast(_estimate_seasonality(history))
    log_adjustment = F.expr(
        "coalesce(lift, 0) + coalesce(growth, 0) * if(offset < 0, 0, 1 + offset div 12)"
    )
    levels = (
        history.filter("offset >= -12")
        .join(seasonality, "season", "left")
        .groupBy("lease_id")
        .agg(
            *alias_columns(
                level=median_log(F.col("log_sales") - log_adjustment),
                months=F.count("*"),
                latest=F.max("offset"),
            )
        )
        .filter(f"latest = -1 AND months >= {MIN_MONTHS}")
    )
    return (
        levels.withColumn("offset", F.explode(F.lit(list(range(months)))))
        .withColumn("month", F.add_months(F.lit(start_month), "offset"))
        .withColumn("season", F.month("month"))
        .join(seasonality, "season", "left")
        .join(
            monthly_totals.filter(F.col("month") >= start_month),
            ["lease_id", "month"],
            "left",
        )
        .select(
            "lease_id",
            "month",
            *alias_columns(
                actual=F.col("sales_total"),
                forecast=round_to_cents(F.exp(F.col("level") + log_adjustment)),
            ),
        )
    )


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each calendar month's `lift` over a tenant's median month and its year-over-year `growth`."""
    month_window = Window.partitionBy("lease_id").orderBy("offset")
    year_window = Window.partitionBy("lease_id", F.floor(F.col("offset") / 12))
    with_baselines = history.withColumn(
        "year_before", F.max("log_sales").over(month_window.rangeBetween(-12, -12))
    ).withColumns(
        {
            "usual": F.median("log_sales").over(year_window),
            "months": F.count("*").over(year_window),
        }
    )
    return (
        with_baselines.filter(F.col("months") >= MIN_MONTHS)
        .groupBy("season")
        .agg(
            *alias_columns(
                lift=median_log(F.expr("log_sales - usual")),
                growth=median_log(F.expr("log_sales - year_before")),
            )
        )
    )
