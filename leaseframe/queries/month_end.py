"""Standard queries for the month-end close: deposits, tenant sales and the report pack."""

from pyspark.sql import DataFrame, SparkSession

from leaseframe.analytics import audits, benchmarks, deadlines, obligations, trading
from leaseframe.folders import resolve_output_folder
from leaseframe.operators import deposits
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.plans.month_end import run_month_end
from leaseframe.reports import DepositRegister, MissingSales
from leaseframe.reports.missing_sales import MONTHS_BACK, TERM_FIELDS
from leaseframe.sources.portfolio import Portfolio


def month_end_report_pack(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Write six reports for all companies, or resume an interrupted run, and return the manifest's row counts."""
    return run_month_end(
        spark,
        export,
        resolve_output_folder(spark, output, "month-end").path,
        calendar.as_of,
    )


def deposit_report(spark: SparkSession, export: str, **choices) -> DataFrame:
    """Return each invoiced deposit with its billed, paid and refunded amounts and the balance held."""
    report = DepositRegister(Portfolio.from_export(spark, export), **choices)
    return report.detail().select(
        "deposit_id",
        "lease_id",
        "property_id",
        "unit_name",
        "tenant_name",
        "deposit_type",
        "refundable",
        "invoice_number",
        "state",
        "original_amount",
        "amount_paid",
        "paid_date",
        "refunded",
        "balance",
    )


def deposit_totals(spark: SparkSession, export: str, **choices) -> DataFrame:
    """Return total deposits billed, paid, refunded and held, grouped by property name."""
    return DepositRegister(
        Portfolio.from_export(spark, export), **choices
    ).property_totals()


def deposit_held(spark: SparkSession, export: str) -> DataFrame:
    """Return the deposit balance held for each lease and the unit it is reported under in rent rolls."""
    return deposits.deposits_held(Portfolio.from_export(spark, export)).selectExpr(
        "lease_id",
        "first_deposit_id",
        "deposit_unit_name AS unit_name",
        "paid",
        "refunded",
        "held",
    )


def deposit_flags(spark: SparkSession, export: str) -> DataFrame:
    """Return flags indicating whether each lease has a deposit and whether it is refundable."""
    portfolio = Portfolio.from_export(spark, export)
    leases_with_flags = deposits.with_deposit_flags(portfolio.leases, portfolio)
    return leases_with_flags.select("lease_id", "deposits", "has_deposit", "refundable")


def deposit_reconciliation(spark: SparkSession, export: str) -> DataFrame:
    """Reconcile the application's deposits against the ledger and classify each discrepancy."""
    return audits.reconcile_deposits(Portfolio.from_export(spark, export))


def deposit_aging(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each property's unpaid deposit amounts by aging bucket."""
    return deadlines.compute_deposit_aging(
        Portfolio.from_export(spark, export), calendar.as_of
    )


def missing_sales_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return thirteen months of tenant sales per percentage-rent term, with missing months flagged."""
    report = MissingSales(
        Portfolio.from_export(spark, export), calendar.sales_due, **choices
    )
    month_columns = (
        f"{prefix}_{offset}" for prefix in ("sales", "status") for offset in MONTHS_BACK
    )
    return report.detail().select(
        "lease_id", *TERM_FIELDS, "unit_names", "area", "tenant_name", *month_columns
    )


def sales_reporting_gaps(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the ranges of consecutive months in the last three years for which a tenant's sales are unreported."""
    return obligations.find_sales_reporting_gaps(
        Portfolio.from_export(spark, export), *calendar.closed_months(36)
    )


def comparable_sales(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each property's sales growth over the last twelve months, for tenants with prior-year sales."""
    return trading.compute_comparable_sales(
        Portfolio.from_export(spark, export), *calendar.closed_months(12)
    )


def approx_sales_percentiles(spark: SparkSession, export: str) -> DataFrame:
    """Return approximate percentiles of reported sales per property type and month."""
    return benchmarks.compute_sales_percentiles(Portfolio.from_export(spark, export))
