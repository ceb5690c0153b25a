"""Streaming job that updates monthly sales totals as tenants report sales."""

from pyspark.sql import DataFrame

from leaseframe.operators.sales import aggregate_monthly_sales
from leaseframe.sources.portfolio import Portfolio
from leaseframe.streaming.base import TableStream


class MonthlySalesStream(TableStream):
    """Tracks entry count, total and last sale date per lease and calendar month. A backdated row updates its month."""

    SCHEMA = "lease_id bigint, month date, entries bigint, sales_total double, last_sale date"
    KEYS = ["lease_id", "month"]

    def updates(self, source: Portfolio) -> DataFrame:
        return aggregate_monthly_sales(source.sales)
