"""Standard queries that load, stage and validate the sources and build the filter pick lists."""

from pyspark.sql import DataFrame, SparkSession

from leaseframe.analytics import audits, units
from leaseframe.folders import resolve_output_folder
from leaseframe.operators import deposits, space
from leaseframe.operators.estate import units_in_scope
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.plans.exports import export_findings
from leaseframe.plans.report_run import most_frequent_value, find_largest_company
from leaseframe.reports.pick_lists import PickLists
from leaseframe.selection import Scope
from leaseframe.sources.company_store import CompanyStore
from leaseframe.sources.portfolio import Portfolio


def staging_layer(spark: SparkSession, export: str) -> DataFrame:
    """Publish the 23 staging views for SQL users and return each view's included and excluded row counts."""
    staging = Portfolio.from_export(spark, export).staging
    staging.publish()
    return staging.counts()


def company_store_build(
    spark: SparkSession, export: str, output: str | None = None
) -> DataFrame:
    """Publish the export partitioned by company and return the stored row counts per company and table."""
    store = CompanyStore(resolve_output_folder(spark, output, "company-store"))
    store.build(Portfolio.from_export(spark, export))
    return store.row_counts()


def invoice_ledger_load(spark: SparkSession, export: str) -> DataFrame:
    """Load the deposit ledger as one typed row per invoice, counting unparseable dates instead of failing."""
    return deposits.parse_invoice_dates(
        Portfolio.from_export(spark, export).invoices
    ).select(
        "invoice_number",
        "lease_id",
        "state",
        "original_amount",
        "amount_paid",
        "amount_refunded",
        "is_reversed",
        "reversed_amount",
        *deposits.LEDGER_DATE_COLUMNS,
        "bad_dates",
    )


def lease_ledger(spark: SparkSession, export: str) -> DataFrame:
    """Return deposit ledger totals per lease."""
    return deposits.ledger_totals_per_lease(Portfolio.from_export(spark, export))


def unit_status_filter(spark: SparkSession, export: str) -> DataFrame:
    """Return each unit's status feed record and whether reports include the unit by default."""
    portfolio = Portfolio.from_export(spark, export)
    return space.with_feed_status(units_in_scope(portfolio), portfolio).selectExpr(
        "unit_id",
        "unit_name",
        "feed_location_id",
        "feed_status",
        f"feed_status <=> '{space.ACTIVE_STATUS}' AS kept",
    )


def source_integrity_audit(
    spark: SparkSession, export: str, output: str | None = None
) -> DataFrame:
    """Write the records that reports would silently drop or double-bill, grouped by audit rule."""
    return export_findings(
        Portfolio.from_export(spark, export),
        resolve_output_folder(spark, output, "audit"),
    )


def duplicate_leases(spark: SparkSession, export: str) -> DataFrame:
    """Return likely duplicate leases, each paired with the lease it duplicates."""
    return audits.find_duplicate_leases(Portfolio.from_export(spark, export))


def natural_unit_order(spark: SparkSession, export: str) -> DataFrame:
    """Number each company's units by name in natural sort order."""
    return units.compute_unit_sort_order(Portfolio.from_export(spark, export))


def scoped_pick_lists(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the largest company's pick lists for its largest entity's active retail and office space and current leases."""
    portfolio = Portfolio.from_export(spark, export)
    company = find_largest_company(portfolio)
    entity = most_frequent_value(
        Scope(company).select(portfolio.properties), "entity_id"
    )
    entities = [] if entity is None else [entity]
    scope = Scope(
        company,
        entities=entities,
        property_types=["Retail", "Office"],
        active_only=True,
    )
    return PickLists(portfolio, scope, statuses=["current"]).cascade(calendar.as_of)


def property_filter_values(spark: SparkSession, export: str) -> DataFrame:
    """Return the entity, property and property type pick lists for each company."""
    return PickLists(Portfolio.from_export(spark, export)).property_lists()


def lease_filter_values(spark: SparkSession, export: str) -> DataFrame:
    """Return the lease status, month-to-month and lease name pick lists for each property."""
    return PickLists(Portfolio.from_export(spark, export)).lease_lists()


def unit_and_item_filter_values(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the floor plan, unit class, measurement type and charge item pick lists for each property."""
    return PickLists(Portfolio.from_export(spark, export)).unit_and_item_lists(
        calendar.as_of
    )


def deposit_and_insurance_filter_values(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each property's pick lists of deposit types and of insurance types expiring this year."""
    return PickLists(Portfolio.from_export(spark, export)).deposit_and_insurance_lists(
        *calendar.this_year
    )
