"""Standard queries for models trained on portfolio history. Recent periods are held out for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from leaseframe.folders import resolve_output_folder
from leaseframe.models import (
    market_rent,
    renewal,
    rollover,
    sales_forecast,
    underreporting,
)
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.sources.portfolio import Portfolio


def renewal_likelihood(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Predict the renewal probability of leases expiring last year, this year or next year.

    Uses a saved model trained on earlier expirations.
    """
    return renewal.predict_renewal_likelihood(
        Portfolio.from_export(spark, export),
        cutoff=calendar.latest_years(2).first,
        last=calendar.next_years(1).last,
        as_of=calendar.as_of,
        model_folder=resolve_output_folder(spark, output, "renewal") / "model",
    )


def market_rent_estimate(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Return estimated market rent and actual rent for units leased since the start of last year.

    Uses a saved model trained on earlier leases.
    """
    return market_rent.estimate_market_rent(
        Portfolio.from_export(spark, export),
        cutoff=calendar.latest_years(2).first,
        model_folder=resolve_output_folder(spark, output, "market-rent") / "model",
    )


def rollover_rent_forecast(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast each property's annual rent for six quarters, including renewals and re-leasing.

    The forecast origin is the start of last year.
    """
    return rollover.forecast_rollover(
        Portfolio.from_export(spark, export), origin=calendar.latest_years(2).first
    )


def tenant_sales_forecast(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast each reporting tenant's monthly sales for the first half of this year, based on prior years."""
    return sales_forecast.forecast_sales(
        Portfolio.from_export(spark, export), calendar.this_year.first
    )


def sales_underreporting_flags(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Rank percentage-rent leases by how low their sales are relative to their own history and to peer tenants."""
    return underreporting.flag_underreporting(
        Portfolio.from_export(spark, export), calendar.as_of
    )
