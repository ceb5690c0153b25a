"""Standard queries for occupancy and vacancy."""

from pyspark.sql import DataFrame, SparkSession

from leaseframe.analytics import timelines, units
from leaseframe.operators.estate import PROPERTY_NAME_KEYS, lease_unit_activity_flags
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.reports import OccupiedArea
from leaseframe.sources.portfolio import Portfolio


def occupied_area_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return occupied and vacant square footage and rent per unit and lease."""
    report = OccupiedArea(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return report.detail().select(
        "property_id",
        "unit_id",
        "unit_name",
        "unit_class",
        "lease_id",
        "tenant_name",
        "occupancy",
        "area",
        "allocated_area",
        "occupied_area",
        "vacant_area",
        "occupied_pct",
        "vacant_pct",
        "rent",
        "other",
        "rent_psf",
    )


def occupied_area_summary(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return occupied area by unit name and class. Only current leases count toward occupancy."""
    return (
        OccupiedArea(Portfolio.from_export(spark, export), calendar.as_of, **choices)
        .summary()
        .drop(*PROPERTY_NAME_KEYS)
    )


def occupancy_property_totals(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return occupied and vacant area, their percentages and rent, grouped by property name."""
    return OccupiedArea(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    ).property_totals()


def occupancy_by_unit_class(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return each company's unit count, area and occupancy, per unit class and overall."""
    report = OccupiedArea(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return report.by_unit_class().select(
        "company_relation_id",
        "is_total",
        "unit_class",
        "units",
        "area",
        "current_area",
        "vacant_area",
        "occupancy",
    )


def occupancy_kpis(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return each company's occupancy KPIs: unit count, total, occupied and vacant area, and occupancy rate."""
    return OccupiedArea(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    ).key_figures()


def active_lease_units(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return lease-unit pairs flagged for whether they are active, with and without the ignore-end-date option."""
    lease_units = lease_unit_activity_flags(
        Portfolio.from_export(spark, export), calendar.as_of
    )
    return lease_units.select(
        "lease_id", "unit_id", "held_since", "in_force", "in_force_ignoring_end"
    )


def occupancy_trend(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each property's occupancy on the first day of each month for this year and the previous two."""
    return timelines.compute_occupancy_trend(
        Portfolio.from_export(spark, export), *calendar.latest_years(3)
    )


def overlapping_leases(spark: SparkSession, export: str) -> DataFrame:
    """Return the pairs of leases with overlapping date ranges on the same unit."""
    return timelines.find_overlapping_leases(Portfolio.from_export(spark, export))


def vacancy_spells(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each unit's vacancy periods for this year and the previous two."""
    return timelines.find_vacancy_periods(
        Portfolio.from_export(spark, export), *calendar.latest_years(3)
    )


def area_reconciliation(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Reconcile each property's measured area against the sum of its unit areas."""
    return units.reconcile_areas(Portfolio.from_export(spark, export), calendar.as_of)


def linked_space_groups(spark: SparkSession, export: str) -> DataFrame:
    """Return the groups of units connected by multi-unit leases over time."""
    return units.find_linked_unit_groups(Portfolio.from_export(spark, export))
