"""Standard queries that run a streaming job over all available export data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from leaseframe.folders import resolve_output_folder
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.streaming.charges import LatestAmountStream
from leaseframe.streaming.deposits import DepositCollectionsStream
from leaseframe.streaming.sales import MonthlySalesStream


def stream_monthly_sales(
    spark: SparkSession, export: str, output: str | None = None
) -> DataFrame:
    """Return monthly sales totals per lease."""
    return MonthlySalesStream(
        spark, export, resolve_output_folder(spark, output, "monthly-sales").path
    ).catch_up()


def stream_latest_charge_amount(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Return each charge's recurring amount as of the reporting date."""
    output_folder = resolve_output_folder(spark, output, "latest-amounts")
    return LatestAmountStream(
        spark, export, output_folder.path, calendar.as_of
    ).catch_up()


def stream_deposit_collections(
    spark: SparkSession, export: str, output: str | None = None
) -> DataFrame:
    """Return deposit billing and collection totals per property."""
    return DepositCollectionsStream(
        spark, export, resolve_output_folder(spark, output, "collections").path
    ).catch_up()
