"""Standard queries for lease starts, expirations, renewals, clauses and insurance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseframe.analytics import benchmarks, deadlines, obligations, tenancies
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.reports import (
    ExpiringClauses,
    ExpiringInsurance,
    LeaseExpirations,
    LeaseList,
    MoveIns,
    MoveOuts,
)
from leaseframe.sources.portfolio import Portfolio


def move_in_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return the leases with a move-in this year, with the duration of each unit's preceding vacancy."""
    report = MoveIns(
        Portfolio.from_export(spark, export), *_move_year_bounds(calendar), **choices
    )
    return report.detail().select(
        "lease_id",
        "unit_id",
        "tenant_name",
        "move_in",
        "previous_end",
        "unit_status",
        "vacancy_months",
        "vacancy_years",
    )


def move_out_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return the leases that end or have a move-out this year, with the vacated area and termination reason."""
    report = MoveOuts(
        Portfolio.from_export(spark, export), *_move_year_bounds(calendar), **choices
    )
    return report.detail().select(
        "lease_id",
        "unit_id",
        "property_id",
        "lease_name",
        "status",
        "tenant_name",
        "unit_name",
        "area",
        "actual_move_out",
        "intended_move_out",
        "lease_end",
        "reason_for_termination",
    )


def move_counts(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return summary counts of this year's move-ins and move-outs per company."""
    portfolio = Portfolio.from_export(spark, export)
    move_ins = (
        MoveIns(portfolio, *_move_year_bounds(calendar), **choices)
        .counts()
        .withColumn("direction", F.lit("in"))
    )
    move_outs = (
        MoveOuts(portfolio, *_move_year_bounds(calendar), **choices)
        .counts()
        .withColumn("direction", F.lit("out"))
    )
    return move_ins.union(move_outs).select(
        "company_relation_id", "direction", "lease_names", "moves_in_year"
    )


def lease_list_report(spark: SparkSession, export: str, **choices) -> DataFrame:
    """Return all leases with their units, tenants and dates."""
    report = LeaseList(Portfolio.from_export(spark, export), **choices)
    return report.detail().select(
        "lease_id",
        "unit_id",
        "property_id",
        "lease_name",
        "status",
        "lease_start",
        "lease_end",
        "unit_name",
        "city",
        "total_square_footage",
        "tenant_name",
        "property_name",
    )


def lease_list_counts(spark: SparkSession, export: str, **choices) -> DataFrame:
    """Count each company's distinct property, tenant, unit and lease names, per lease status and overall."""
    return LeaseList(Portfolio.from_export(spark, export), **choices).counts()


def lease_expiration_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return the leased space expiring within five years, with its share of the property's area."""
    report = LeaseExpirations(
        Portfolio.from_export(spark, export), *calendar.coming_months(60), **choices
    )
    return report.detail().select(
        "lease_id",
        "unit_id",
        "property_id",
        "property_name",
        "lease_name",
        "tenant_name",
        "lease_end",
        "end_year",
        "area",
        "property_area",
        "pct_of_property",
    )


def expiration_schedule(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return the leased area expiring within five years, grouped by property name and year."""
    return LeaseExpirations(
        Portfolio.from_export(spark, export), *calendar.coming_months(60), **choices
    ).schedule()


def expiring_clauses_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return the lease clauses that expire between the first and last day of this year."""
    report = ExpiringClauses(
        Portfolio.from_export(spark, export), *calendar.this_year, **choices
    )
    return report.detail().select(
        "clause_id",
        "lease_id",
        "lease_category",
        "notification_date",
        "expiration_date",
        "sent",
        "description",
        "property_manager_email",
        "property_name",
        "tenant_name",
        "unit_name",
        "lease_status",
    )


def expiring_insurance_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return the tenant insurance policies that expire this year, per leased unit."""
    report = ExpiringInsurance(
        Portfolio.from_export(spark, export), *calendar.this_year, **choices
    )
    return report.detail().select(
        "insurance_id",
        "lease_id",
        "unit_id",
        "insurance_type",
        "insurer",
        "policy_number",
        "effective_date",
        "expiration_date",
        "insurance_value",
        "email_to",
        "lease_name",
        "unit_name",
        "property_name",
        "tenant_name",
    )


def critical_dates(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the lease events due within six months: moves, lease ends, notices, expirations and price changes."""
    return deadlines.get_critical_dates(
        Portfolio.from_export(spark, export), *calendar.coming_months(6)
    )


def insurance_coverage_gaps(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the current leases with a gap in liability insurance coverage during the last twelve months."""
    return obligations.find_insurance_gaps(
        Portfolio.from_export(spark, export), *calendar.past_months(12)
    )


def renewal_chains(spark: SparkSession, export: str) -> DataFrame:
    """Trace each lease back through its renewals to the start of the tenancy."""
    return tenancies.build_renewal_chains(Portfolio.from_export(spark, export))


def renewal_spreads(spark: SparkSession, export: str) -> DataFrame:
    """Return the rent change at each renewal for the units the tenant retained."""
    return tenancies.compute_renewal_spreads(Portfolio.from_export(spark, export))


def tenant_retention(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return renewal rates by lease count and area for the last five years' expirations, per property and year."""
    return tenancies.compute_tenant_retention(
        Portfolio.from_export(spark, export), *calendar.past_months(60)
    )


def approx_portfolio_counts(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return approximate tenant and leased-unit counts for this year and the previous ten, per company and overall."""
    year = calendar.as_of.year
    return benchmarks.compute_portfolio_counts(
        Portfolio.from_export(spark, export), year - 10, year
    )


def _move_year_bounds(calendar: ReportingCalendar) -> tuple[date, date]:
    """Return the start and exclusive end of the reporting year, as the move reports expect."""
    return calendar.this_year.first, calendar.next_years(1).first
