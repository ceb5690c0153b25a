"""Filter and aggregate tenant-reported sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import alias_columns
from leaseframe.functions.numbers import round_to_cents, zero_if_null, deterministic_sum
from leaseframe.sources.portfolio import Portfolio


def aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    """Return the entry count, total and latest sale date per lease and calendar month, for batch or streaming input."""
    return (
        sales.filter("lease_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("lease_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(
            *alias_columns(
                entries=F.count("*"),
                sales_total=round_to_cents(
                    zero_if_null(deterministic_sum("sales_volume"))
                ),
                last_sale=F.max("transaction_date"),
            )
        )
    )


def reported_sales(portfolio: Portfolio) -> DataFrame:
    """Return the sales rows with a non-null volume, including zero and negative values."""
    return portfolio.sales.filter("sales_volume IS NOT NULL")
