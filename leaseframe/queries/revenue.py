"""Standard queries for revenue projections, budgets and rent adjustments."""

from pyspark.sql import DataFrame, SparkSession

from leaseframe.analytics import rent_paths
from leaseframe.folders import resolve_output_folder
from leaseframe.functions.columns import numbered_column_names
from leaseframe.operators.schedule import BILLING_LINE_KEYS, BillingProjection
from leaseframe.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar
from leaseframe.plans.exports import export_budget
from leaseframe.reports import (
    AnnualBudget,
    CpiAdjustments,
    FiveYearRevenue,
    ProjectedRevenue,
)
from leaseframe.reports.revenue import LEASE_LABEL_COLUMNS
from leaseframe.sources.portfolio import Portfolio


def projected_revenue_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return prorated revenue per lease and item for each month of next year and each of the next three calendar years."""
    report = ProjectedRevenue(
        Portfolio.from_export(spark, export), *calendar.next_years(3), **choices
    )
    return report.detail().select(
        *LEASE_LABEL_COLUMNS,
        "item_id",
        *numbered_column_names("month", 12),
        *numbered_column_names("year", 3)
    )


def projected_revenue_5y_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return prorated revenue per lease for the next five calendar years."""
    report = FiveYearRevenue(
        Portfolio.from_export(spark, export), *calendar.next_years(5), **choices
    )
    return report.detail().select(
        *LEASE_LABEL_COLUMNS,
        "first_month",
        *numbered_column_names("year", 5),
        "five_year_total"
    )


def projection_property_totals(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return five-year projected revenue per property name."""
    return FiveYearRevenue(
        Portfolio.from_export(spark, export), *calendar.next_years(5), **choices
    ).property_totals()


def monthly_charge_schedule(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return the amount in effect per lease, unit, item and month for the next five years and their lead-in period."""
    schedule = BillingProjection(
        Portfolio.from_export(spark, export), *calendar.next_years(5), **choices
    ).monthly_charges()
    return schedule.select(
        *BILLING_LINE_KEYS,
        "month",
        "charge_id",
        "amount",
        "frequency",
        "effective_date"
    )


def prorated_revenue(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return monthly revenue per lease, unit and item for the next five years, prorated for starts, ends and rate changes."""
    revenue = BillingProjection(
        Portfolio.from_export(spark, export), *calendar.next_years(5), **choices
    ).monthly_revenue()
    return revenue.select(*BILLING_LINE_KEYS, "month", "revenue")


def holdover_revenue_projection(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Project next year's revenue per property from January 31, assuming all current tenants hold over past lease end."""
    start_date, end_date = calendar.next_years(1)
    projection = BillingProjection(
        Portfolio.from_export(spark, export),
        start_date.replace(day=31),
        end_date,
        ignore_end_date=True,
    )
    return projection.property_revenue().withColumnRenamed("month", "projection_date")


def annual_budget_export(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
    **choices
) -> DataFrame:
    """Build next year's budget per lease and item, and write each company's import file for the accounting system."""
    budget = AnnualBudget(
        Portfolio.from_export(spark, export), calendar.next_years(1).first, **choices
    )
    return export_budget(budget, resolve_output_folder(spark, output, "budget")).select(
        "property_id",
        "lease_id",
        "item_id",
        "lease_name",
        "location_id",
        "customer_id",
        *numbered_column_names("month", 12)
    )


def budget_projection_variance(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the variance between next year's budget and projection, per property and month."""
    return AnnualBudget(
        Portfolio.from_export(spark, export), calendar.next_years(1).first
    ).variance()


def cpi_adjustment_report(
    spark: SparkSession,
    export: str,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
    **choices
) -> DataFrame:
    """Return the latest CPI adjustment for each indexed charge."""
    report = CpiAdjustments(
        Portfolio.from_export(spark, export), calendar.as_of, **choices
    )
    return report.detail().select(
        "charge_id",
        "lease_id",
        "property_id",
        "item_id",
        "tenant_name",
        "new_amount",
        "previous_amount",
        "adjustment",
        "rate",
        "current_cpi_date",
        "previous_cpi_date",
        "next_adjustment_date",
        "index_1",
        "area_1",
        "floor_percent",
    )


def rent_step_history(spark: SparkSession, export: str) -> DataFrame:
    """Return each charge's amount history as validity periods, with the size of each step."""
    portfolio = Portfolio.from_export(spark, export)
    return rent_paths.build_rent_step_history(portfolio, portfolio.charges).select(
        "charge_id",
        "valid_from",
        "valid_to",
        "amount",
        "frequency",
        "previous_amount",
        "step_ratio",
    )


def straight_line_rent(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return straight-line base rent and the resulting deferred rent for each active fixed-term lease."""
    return rent_paths.compute_straight_line_rent(
        Portfolio.from_export(spark, export), calendar.as_of
    )


def cpi_floor_projection(
    spark: SparkSession, export: str, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Project each indexed charge's guaranteed minimum at every adjustment through the next ten calendar years."""
    portfolio = Portfolio.from_export(spark, export)
    return rent_paths.project_rent_floors(
        portfolio, calendar.as_of, calendar.next_years(10).last
    )
