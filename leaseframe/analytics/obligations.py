"""Tenant compliance checks for gaps in insurance coverage and sales reporting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import is_true, alias_columns
from leaseframe.functions.entries import filter_active_entries
from leaseframe.functions.spans import interval_gaps, has_length, span
from leaseframe.functions.tenure import is_binding, is_current
from leaseframe.operators.periods import MonthSpine
from leaseframe.operators.sales import reported_sales
from leaseframe.operators.spans import subtract_spans
from leaseframe.sources.portfolio import Portfolio

GENERAL_LIABILITY = "General Liability"


def find_insurance_gaps(
    portfolio: Portfolio,
    start_date: date,
    end_date: date,
    insurance_type: str = GENERAL_LIABILITY,
) -> DataFrame:
    """Find current leases that lacked `insurance_type` coverage on any day from `start_date` through `end_date`.

    Coverage is required from the lease start through the lease end, or indefinitely for month-to-month leases.
    Policies are nested in the lease row, so no shuffle is needed.
    """
    policies = F.filter(
        filter_active_entries(
            "insurances", "insurance_type", "effective_date", "expiration_date"
        ),
        lambda policy: policy.insurance_type == insurance_type,
    )
    coverage_intervals = F.transform(
        policies,
        lambda policy: span(
            F.unix_date(policy.effective_date), F.unix_date(policy.expiration_date) + 1
        ),
    )
    fixed_term_end = F.when(~is_true("month_to_month"), F.col("lease_end"))
    coverage_columns = alias_columns(
        start=F.unix_date(F.greatest("lease_start", F.lit(start_date))),
        stop=F.unix_date(F.least(fixed_term_end, F.lit(end_date))) + 1,
        covered=F.filter(coverage_intervals, has_length),
    )
    coverage_gaps = F.transform(
        interval_gaps("covered"),
        lambda gap: span(F.greatest(gap.start, "start"), F.least(gap.stop, "stop")),
    )
    return (
        portfolio.leases.filter(is_current() & (F.col("lease_start") <= end_date))
        .select("lease_id", *coverage_columns)
        .withColumn("gaps", F.filter(coverage_gaps, has_length))
        .withColumn("first_gap", F.explode(F.slice("gaps", 1, 1)))
        .withColumn("lengths", F.transform("gaps", lambda gap: gap.stop - gap.start))
        .selectExpr(
            "lease_id",
            "stop - start AS required_days",
            "aggregate(lengths, 0, (days, length) -> days + length) AS uncovered_days",
            "date_from_unix_date(first_gap.start) AS first_uncovered",
            "array_max(lengths) AS longest_gap",
        )
    )


def find_sales_reporting_gaps(
    portfolio: Portfolio, start_date: date, end_date: date
) -> DataFrame:
    """Find ranges of consecutive months in which a binding lease is missing required sales reports.

    Checks the month of `start_date` through the month of `end_date`. A report is required if a single percentage-rent
    term covers the entire month. Leases that have never reported are included.
    """
    spine = MonthSpine(start_date.replace(day=1), end_date)
    reported_months = (
        reported_sales(portfolio)
        .filter(
            F.col("transaction_date").between(spine.first, F.last_day(F.lit(end_date)))
        )
        .select("lease_id", spine.month_of("transaction_date").alias("month"))
        .distinct()
        .groupBy("lease_id")
        .agg(F.collect_list(span("month", F.col("month") + 1)).alias("reported"))
    )
    required_intervals = F.transform(
        filter_active_entries(
            "rent_percentages", "overage_start_date", "overage_end_date"
        ),
        lambda term: span(
            spine.first_from(term.overage_start_date),
            F.least(
                spine.month_of(F.date_add(term.overage_end_date, 1)), F.lit(len(spine))
            ),
        ),
    )
    leases = (
        portfolio.leases.filter(is_binding())
        .filter("size(rent_percentages.deleted_at) > 0")
        .select(
            "lease_id",
            *alias_columns(
                start=F.lit(0),
                stop=F.lit(len(spine)),
                owed=F.filter(required_intervals, has_length),
            )
        )
        .withColumn("exempt", F.filter(interval_gaps("owed"), has_length))
        .join(reported_months, "lease_id", "left")
    )
    gap_bounds = alias_columns(
        first_month=spine.date_at("start"), last_month=spine.date_at(F.col("stop") - 1)
    )
    reporting_gaps = subtract_spans(subtract_spans(leases, "exempt"), "reported")
    return reporting_gaps.select(
        "lease_id", *gap_bounds, F.expr("stop - start AS months")
    )
