"""Standard queries over billing data: amounts due, arrears and the prior year's close."""

from pyspark.sql import DataFrame, SparkSession

from leaseframe.billing import (
    arrears,
    audit,
    late_fees,
    percentage_rent,
    recoveries,
    statement,
)
from leaseframe.folders import resolve_output_folder
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.plans.exports import export_statements
from leaseframe.reports import AccountStatements
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio


def percentage_rent_due(
    spark: SparkSession, export: str, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the percentage rent owed per period on sales above each term's breakpoints."""
    return percentage_rent.percentage_rent_due(
        Portfolio.from_export(spark, export), scope=scope
    )


def late_fee_assessment(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Return the late fees incurred on overdue rent as of the reporting date."""
    return late_fees.late_fees(
        Portfolio.from_export(spark, export), calendar.as_of, scope=scope
    )


def rent_arrears_aging(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Return each lease's outstanding rent, net of payments and credits, by aging bucket."""
    return arrears.compute_arrears_aging(
        Portfolio.from_export(spark, export), calendar.as_of, scope
    )


def lease_account_statements(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
    **choices
) -> DataFrame:
    """Write each lease's year-to-date statement: opening balance, invoices, payments and running balance."""
    default_period = {"start": calendar.this_year.first, "end": calendar.as_of}
    statements = AccountStatements(
        Portfolio.from_export(spark, export), **default_period | choices
    )
    return export_statements(
        statements, resolve_output_folder(spark, output, "statements")
    )


def rent_billing_audit(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Return the months since the start of last year in which a lease's invoices differ from its scheduled charges."""
    portfolio = Portfolio.from_export(spark, export)
    return audit.find_billing_discrepancies(
        portfolio, calendar.latest_years(2).first, calendar.this_month.last, scope
    )


def recovery_reconciliation(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Reconcile each tenant's share of last year's operating expenses against the amount billed."""
    return recoveries.recovery_reconciliation(
        Portfolio.from_export(spark, export), calendar.as_of.year - 1, scope
    )


def property_operating_statement(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Return each property's income, expenses, net operating income and cash collected for the prior calendar year."""
    return statement.build_operating_statement(
        Portfolio.from_export(spark, export), calendar.as_of.year - 1, scope
    )
