"""Streaming job that updates each charge's recurring amount as new and backdated amounts arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseframe.functions.frequency import is_recurring
from leaseframe.sources.portfolio import Portfolio
from leaseframe.streaming.base import TableStream


class LatestAmountStream(TableStream):
    """Tracks each charge's latest recurring amount as of `as_of`, breaking ties by larger amount, then by frequency.

    State holds only the latest record per charge for that date, so a different date needs a separate output folder.
    """

    SCHEMA = "charge_id bigint, effective_date date, amount double, frequency string"
    KEYS = ["charge_id"]

    def __init__(
        self,
        spark: SparkSession,
        export: str,
        output: str,
        as_of: date,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, export, output, files_per_batch)
        self.output.reserve_for(as_of)
        self.as_of = as_of

    def updates(self, source: Portfolio) -> DataFrame:
        return (
            source.amounts.filter(
                is_recurring() & (F.col("effective_date") <= self.as_of)
            )
            .filter("charge_id IS NOT NULL AND amount IS NOT NULL")
            .groupBy("charge_id")
            .agg(
                F.expr(
                    "min(struct(-unix_date(effective_date), -amount, frequency, effective_date, amount)) AS best"
                )
            )
            .select("charge_id", "best.effective_date", "best.amount", "best.frequency")
        )
