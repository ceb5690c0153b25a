"""Standard queries for the summarized and detailed rent rolls."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from leaseframe.analytics import benchmarks, income, trading
from leaseframe.folders import resolve_output_folder
from leaseframe.functions.area import area_on, latest_measurement
from leaseframe.functions.columns import alias_columns
from leaseframe.operators import charges, estate, space
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.plans.report_run import find_largest_company, run_report
from leaseframe.plans.snapshots import RentRollSnapshot
from leaseframe.reports import DetailedRentRoll, RentIncreases, RentRoll
from leaseframe.selection import Scope
from leaseframe.sources.catalog import SourceSchema
from leaseframe.sources.portfolio import Portfolio
from leaseframe.sources.staging import NO_FLOOR_PLAN


def summarized_rent_roll_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return the tenant, allocated area, rent and deposit held for each unit that is active in the status feed."""
    report = RentRoll(Portfolio.from_export(spark, export), calendar.as_of, **choices)
    return report.detail().select(
        "property_id",
        "property_name",
        "unit_id",
        "unit_name",
        "lease_id",
        "tenant_name",
        "occupancy",
        "area",
        "allocated_area",
        "allocated_pct",
        *charges.CONVERTED_AMOUNTS,
        "rent_psf",
        "has_deposit",
        "deposit_held",
    )


def scoped_report_run(
    spark: SparkSession,
    export: str | Portfolio,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Write the rent roll for the largest company's active retail and office properties.

    Includes units with an open, corner or missing floor plan, and fixed-term leases marked current regardless of end date.
    `export` may be a folder path or any `Portfolio`, such as that company's partition of a company store.
    """
    portfolio = Portfolio.of(spark, export)
    report = RentRoll(
        portfolio,
        calendar.as_of,
        scope=Scope(
            find_largest_company(portfolio),
            property_types=["Retail", "Office"],
            active_only=True,
        ),
        floor_plans=["Open", "Corner", NO_FLOOR_PLAN],
        month_to_month=[False],
        ignore_end_date=True,
    )
    return run_report(
        report,
        resolve_output_folder(spark, output, "scoped-run"),
        sections=["unit_rents"],
    )["unit_rents"]


def rent_roll(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return each unit with its area, its leases in force, and their annual rent and other charges."""
    return RentRoll(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    ).annual_charges()


def rent_roll_summary(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize the rent roll by unit name and floor plan, including all units regardless of feed status."""
    report = RentRoll(
        Portfolio.from_export(spark, export), calendar.as_of, unit_statuses=None
    )
    return report.summary().drop(*estate.PROPERTY_NAME_KEYS)


def rent_roll_property_totals(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return rent roll totals per property name."""
    return RentRoll(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    ).property_totals()


def rent_roll_kpis(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return KPIs per company: unit count, occupancy and monthly income."""
    return RentRoll(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    ).key_figures()


def rent_roll_snapshot_merge(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Seed a snapshot with the January 1 rent roll, merge in the reporting date's rent roll, and return the changes.

    Only an empty table is seeded, so rerunning with the same `output` leaves the stored rows unchanged.
    """
    portfolio = Portfolio.from_export(spark, export)
    snapshot = RentRollSnapshot(resolve_output_folder(spark, output, "rent-roll-table"))
    if not snapshot.table.versions():
        snapshot.merge(RentRoll(portfolio, calendar.this_year.first))
    snapshot.merge(RentRoll(portfolio, calendar.as_of))
    return snapshot.changes_since(snapshot.table.versions()[0])


def rent_bridge(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Break down each property's year-to-date change in annual rent into new, ended, increased and decreased rent."""
    portfolio = Portfolio.from_export(spark, export)
    return income.compute_rent_bridge(
        RentRoll(portfolio, calendar.this_year.first),
        RentRoll(portfolio, calendar.as_of),
    )


def tenant_concentration(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each company's top ten tenants by annual rent."""
    return income.compute_tenant_concentration(
        RentRoll(Portfolio.from_export(spark, export), calendar.as_of)
    )


def weighted_lease_term(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each property's rent-weighted remaining lease term and the rent expiring within a year."""
    return income.compute_weighted_lease_term(
        RentRoll(Portfolio.from_export(spark, export), calendar.as_of)
    )


def occupancy_cost_ratio(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the ratio of occupancy cost to trailing twelve-month sales for each tenant that reports sales."""
    return trading.compute_occupancy_cost(
        RentRoll(Portfolio.from_export(spark, export), calendar.as_of)
    )


def approx_rent_percentiles(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return approximate percentiles of annual rent per square foot by city and unit class."""
    return benchmarks.compute_rent_percentiles(
        RentRoll(Portfolio.from_export(spark, export), calendar.as_of)
    )


def detailed_rent_roll_report(
    spark: SparkSession,
    export: str | Portfolio,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return each active unit's current charges, with their scheduled steps and the unit's deposit invoices."""
    report = DetailedRentRoll(Portfolio.of(spark, export), calendar.as_of, **choices)
    return report.detail().select(
        "property_id",
        "unit_id",
        "lease_id",
        "tenant_name",
        "area",
        "item_id",
        "amount",
        "frequency",
        "effective_date",
        "next_date",
        "next_amount",
        "amount_psf",
        "amount_fix",
        "annual_amount",
        "invoice_number",
    )


def bucketed_detailed_rent_roll(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load the export into bucketed catalog tables and build the detailed rent roll from them.

    Uses one bucket per core. A `schema` that already contains the tables is reused as is; by default a new one is created.
    """
    source_schema = SourceSchema(spark, schema or f"leasing_{uuid.uuid4().hex}")
    num_buckets = spark.sparkContext.defaultParallelism
    source_schema.load(
        Portfolio.from_export(spark, export),
        resolve_output_folder(spark, output, "bucketed-tables"),
        num_buckets,
    )
    return detailed_rent_roll_report(spark, source_schema.portfolio(), calendar)


def detailed_rent_roll_deposits(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return the detailed rent roll's header row for each unit and lease: tenant, dates and deposit held."""
    report = DetailedRentRoll(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return report.headings().drop(*estate.PROPERTY_NAME_KEYS)


def rent_roll_increases_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return the rent roll with each scheduled base-rent step alongside the current rent."""
    report = RentIncreases(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return report.detail().select(
        "property_id",
        "unit_id",
        "lease_id",
        "tenant_name",
        "occupancy",
        "area",
        "rent",
        "other",
        "rent_psf",
        "step_date",
        "step_amount",
        "step_count",
        "rent_fix",
        "area_fix",
    )


def in_term_lease_units(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the lease-unit pairs that are in term, as defined by the detailed rent roll."""
    lease_units = estate.lease_units_in_term(
        Portfolio.from_export(spark, export), calendar.as_of
    )
    return lease_units.select("lease_id", "unit_id", "status", "move_in", "lease_end")


def unit_area_as_of(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each unit's total, rentable and usable area from its measurements, falling back to its base area."""
    as_of = calendar.as_of
    area_columns = alias_columns(
        area=area_on(as_of),
        measured_on=latest_measurement(as_of).as_of_date,
        rentable_area=area_on(as_of, "Rentable"),
        usable_area=area_on(as_of, "Usable"),
    )
    return estate.units_in_scope(Portfolio.from_export(spark, export)).select(
        "unit_id", "property_id", *area_columns
    )


def current_charges(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the amounts in effect for each recurring charge on the reporting date."""
    current_df = charges.current_charges(
        Portfolio.from_export(spark, export), calendar.as_of
    )
    return current_df.select(
        "charge_id",
        "lease_id",
        "unit_id",
        "item_id",
        "amount",
        "frequency",
        "effective_date",
    )


def normalized_rent(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return rent and other charges per lease and unit, both as billed and normalized to monthly and annual amounts."""
    charge_totals = charges.charges_per_lease_unit(
        Portfolio.from_export(spark, export), calendar.as_of
    )
    return charge_totals.select(
        "lease_id", "unit_id", "rent", "other", *charges.CONVERTED_AMOUNTS
    )


def allocated_area(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Allocate each unit's area across its leases in force, so that property totals do not double-count it."""
    portfolio = Portfolio.from_export(spark, export)
    lease_units = estate.lease_units_in_force(portfolio, calendar.as_of)
    units = space.with_property_share(
        space.units_with_area(portfolio, calendar.as_of), portfolio
    )
    return space.join_units_to_leases(
        portfolio, space.with_allocation(units, lease_units), lease_units
    ).select(
        "property_id",
        "unit_id",
        "lease_id",
        "leases",
        "area",
        "allocated_area",
        "pct_of_property",
        "allocated_pct",
    )


def future_rent_steps(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return all base-rent changes scheduled after the reporting date."""
    return charges.with_step_count(
        charges.future_rent_steps(Portfolio.from_export(spark, export), calendar.as_of)
    )


def property_rent_totals(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return each property's occupied and vacant unit counts and area, and its current charges by frequency."""
    report = DetailedRentRoll(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return report.property_totals().select(
        "property_id",
        "units",
        "occupied_units",
        "vacant_units",
        "occupied_area",
        "vacant_area",
        "total_area",
        "unit_occupancy",
        "area_occupancy",
        "billed_total",
        "billed_weekly",
        "billed_monthly",
        "billed_quarterly",
        "billed_annually",
    )


def lease_unit_charge_totals(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices,
) -> DataFrame:
    """Return the detailed rent roll's subtotals per unit and lease name."""
    report = DetailedRentRoll(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return report.charge_totals().select(
        "unit_id", "lease_name", "detail_rows", "amount_total", "annual_total"
    )
