"""Standard queries for lease abstracts and their underlying lease terms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from leaseframe.folders import resolve_output_folder
from leaseframe.operators import terms
from leaseframe.operators.deposits import deposit_terms
from leaseframe.operators.estate import leases_in_scope
from leaseframe.operators.nesting import select_struct_fields
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.plans.exports import export_abstracts
from leaseframe.reports import (
    ExtendedLeaseAbstract,
    HistoricalLeaseAbstract,
    LeaseAbstract,
)
from leaseframe.sources.portfolio import Portfolio

# The exported documents contain every field. The queries return only these struct fields of each array column.
_MAIN_FIELDS = {
    "charges": (
        "unit_id",
        "charge_id",
        "effective_date",
        "item_id",
        "amount",
        "frequency",
        "charge_status",
    ),
    "late_charges": ("policy_id", "grace_days", "step_id", "fee", "frequency_label"),
    "deposits": (
        "deposit_id",
        "deposit_type",
        "refundable",
        "invoice_number",
        "refunded",
    ),
    "clauses": ("clause_id", "lease_category", "expiration_date", "description"),
}
_MAIN_EXTENDED_FIELDS = _MAIN_FIELDS | {
    "recoveries": (
        "charge_id",
        "control_name",
        "base_year",
        "base_amount",
        "manual_percent",
    ),
    "utilities": ("unit_id", "utility_name", "utility_description"),
    "credit_letters": (
        "deposit_id",
        "letter_amount",
        "letter_bank",
        "letter_expiration",
        "has_attachment",
    ),
}


def lease_abstract(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
    **choices
) -> DataFrame:
    """Write one document per active lease and return the summary fields."""
    abstract = LeaseAbstract(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return _select_summary_fields(
        export_abstracts(abstract, resolve_output_folder(spark, output, "abstracts")),
        _MAIN_FIELDS,
    )


def lease_abstract_extended(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
    **choices
) -> DataFrame:
    """Write one extended document per active lease that has charges, and return the summary fields."""
    abstract = ExtendedLeaseAbstract(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return _select_summary_fields(
        export_abstracts(abstract, resolve_output_folder(spark, output, "abstracts")),
        _MAIN_EXTENDED_FIELDS,
    )


def lease_abstract_as_of(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return each lease's items, late fees and clauses as of the reporting date, including those deleted later."""
    return HistoricalLeaseAbstract(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    ).documents()


def abstract_charges(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return the past, current and future charge amounts of each active lease unit, with rates per square foot."""
    abstract = LeaseAbstract(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return abstract.charges().select(
        "lease_id",
        "unit_id",
        "charge_id",
        "item_id",
        "effective_date",
        "amount",
        "frequency",
        "charge_status",
        "annual_psf",
        "monthly_psf",
    )


def lease_tenants(spark: SparkSession, export: str) -> DataFrame:
    """Return each lease's status and dates, with its tenant's name, email address and balance."""
    portfolio = Portfolio.from_export(spark, export)
    return terms.lease_headers(portfolio, leases_in_scope(portfolio))


def late_charge_terms(spark: SparkSession, export: str) -> DataFrame:
    """Return each lease's late-fee policies and their steps."""
    return terms.late_charge_terms(
        leases_in_scope(Portfolio.from_export(spark, export))
    )


def unit_clauses(spark: SparkSession, export: str) -> DataFrame:
    """Return the clauses linked to a unit, with their full text."""
    return terms.unit_clauses(Portfolio.from_export(spark, export))


def recovery_terms(spark: SparkSession, export: str) -> DataFrame:
    """Return the expense recovery terms for each lease's charges."""
    portfolio = Portfolio.from_export(spark, export)
    return terms.recovery_terms(portfolio, leases_in_scope(portfolio))


def lease_utilities(spark: SparkSession, export: str) -> DataFrame:
    """Return the utilities of each leased unit."""
    portfolio = Portfolio.from_export(spark, export)
    return terms.lease_utilities(portfolio, leases_in_scope(portfolio))


def deposit_refunds_and_credit_letters(spark: SparkSession, export: str) -> DataFrame:
    """Return each deposit with its total refunds and letter of credit."""
    return deposit_terms(Portfolio.from_export(spark, export))


def _select_summary_fields(
    documents: DataFrame, fields_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    return documents.select(
        "lease_id",
        "lease_name",
        "status",
        "lease_start",
        "lease_end",
        "tenant_name",
        "tenant_email",
        "ledger_paid",
        "ledger_balance",
        *(
            select_struct_fields(name, fields).alias(name)
            for name, fields in fields_by_column.items()
        ),
    )
