"""Flag percentage-rent tenants with anomalously low reported sales as audit candidates.

Only months fully covered by both a percentage-rent term and the tenancy are used. Sales are first adjusted for
portfolio-wide monthly effects such as seasonality. Each lease's change from its own historical level and its sales per
square foot are then compared with the baseline for its unit class.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.functions.columns import is_true, alias_columns
from leaseframe.functions.dates import ONE_DAY, add_months
from leaseframe.functions.entries import filter_active_entries
from leaseframe.functions.numbers import round_to_cents, median_log, zero_if_null
from leaseframe.functions.tenure import is_binding, effective_end_date
from leaseframe.operators.estate import get_lease_premises
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.ranking import with_row_number
from leaseframe.operators.sales import aggregate_monthly_sales, reported_sales
from leaseframe.sources.portfolio import Portfolio

# Minimum score at which a lease is flagged, in standard deviations.
FLAG_THRESHOLD = 3.0

_MIN_MONTHS = 3

# Prior weight: a class's baseline is shrunk towards the portfolio's, which counts as this many leases.
_PRIOR_LEASES = 16

# Noise floor for every lease. Prevents tiny differences between near-identical tenants from producing large scores.
_BASE_STDDEV = 0.06

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def flag_underreporting(
    portfolio: Portfolio, as_of: date, recent_months: int = 6, earlier_months: int = 30
) -> DataFrame:
    """Score each percentage-rent lease that reported sales in the last `recent_months` full months before `as_of`.

    `history_ratio` and `peer_ratio` are 1 for a typical lease and null when there is insufficient data. A single drop
    in sales lowers both, so `score` is the larger shortfall, in standard deviations, discounted for missing months.
    `audit_rank` ranks each company's leases by score.
    """
    recent_start = add_months(as_of.replace(day=1), -recent_months)
    in_period = F.col("transaction_date").between(
        add_months(recent_start, -earlier_months), as_of.replace(day=1) - ONE_DAY
    )
    leases = portfolio.leases.filter(is_binding())
    monthly_totals = (
        aggregate_monthly_sales(reported_sales(portfolio).filter(in_period))
        .join(leases, "lease_id")
        .filter(_is_full_month())
    )
    levels = materialize(
        _log_sales_levels(monthly_totals, recent_start)
        .join(
            leases.selectExpr("lease_id", "lease_company_id AS company_relation_id"),
            "lease_id",
        )
        .join(get_lease_premises(portfolio), "lease_id", "left")
        .withColumns(
            {
                "peer_group": F.concat_ws("", "unit_class"),
                "change": F.expr("recent - earlier"),
                "density": F.expr("recent - ln(area)"),
            }
        ),
        "sales-levels",
    )
    peer_baselines = levels.groupBy("peer_group").agg(
        *_peer_baseline_aggs(levels, "change"), *_peer_baseline_aggs(levels, "density")
    )
    coverage_weight = F.sqrt(F.col("months_reported") / recent_months)
    score = F.round(
        F.greatest(_shortfall_z_score("change"), _shortfall_z_score("density"))
        * coverage_weight,
        3,
    )
    scored = splittable_join(levels, peer_baselines, ["peer_group"]).select(
        "lease_id",
        "company_relation_id",
        "unit_class",
        "area",
        "months_reported",
        *alias_columns(
            monthly_sales=round_to_cents(F.exp("recent")),
            history_ratio=F.expr("round(exp(change - usual_change), 3)"),
            peer_ratio=F.expr("round(exp(density - usual_density), 3)"),
            score=score,
            flagged=score >= FLAG_THRESHOLD,
        ),
    )
    return with_row_number(
        scored,
        "company_relation_id",
        [F.desc("score"), F.asc("lease_id")],
        "audit_rank",
    )


def _is_full_month() -> Column:
    """Return true if a single term and the tenancy both cover all of `month`. Null dates are treated as unbounded."""
    month_start = F.col("month")
    month_end = F.last_day("month")

    def covers_month(start: Column, end: Column) -> Column:
        return ~is_true((start > month_start) | (end < month_end))

    terms = filter_active_entries(
        "rent_percentages", "overage_start_date", "overage_end_date"
    )
    is_occupied = covers_month(
        F.greatest("lease_start", "move_in"),
        F.least(effective_end_date(), "lease_termination", "actual_move_out"),
    )
    return is_occupied & F.exists(
        terms, lambda term: covers_month(term.overage_start_date, term.overage_end_date)
    )


def _log_sales_levels(monthly_totals: DataFrame, recent_start: date) -> DataFrame:
    """Return the median `recent` and `earlier` log sales, net of market effects, for each lease with recent sales."""
    log_sales = monthly_totals.select(
        "lease_id", "month", F.expr("ln(greatest(sales_total, 1)) AS log_sales")
    )
    residual = F.col("log_sales") - F.median("log_sales").over(
        Window.partitionBy("lease_id")
    )
    market_effects = (
        log_sales.withColumn("unusual", residual)
        .groupBy("month")
        .agg(median_log("unusual").alias("market"))
    )
    adjusted_sales = F.expr("log_sales - market")
    is_recent = F.col("month") >= recent_start
    return (
        # Safe to broadcast: one row per month in the period.
        log_sales.join(F.broadcast(market_effects), "month")
        .groupBy("lease_id")
        .agg(
            *alias_columns(
                months_reported=F.count_if(is_recent),
                recent=median_log(F.when(is_recent, adjusted_sales)),
                earlier=F.when(
                    F.count_if(~is_recent) >= _MIN_MONTHS,
                    median_log(F.when(~is_recent, adjusted_sales)),
                ),
            )
        )
        .filter("months_reported > 0")
    )


def _peer_baseline_aggs(levels: DataFrame, metric: str) -> list[Column]:
    """Build aggregates for a class's baseline and spread of a log metric, as a mixture of the class and the portfolio.

    The difference between the two medians widens the spread, so a small class whose leases move together is not flagged.
    """
    # Rounding bounds the size of the aggregation buffer, as in `median_log`.
    quartiles = F.percentile(F.round(metric, 3), [0.25, 0.5, 0.75])
    median = zero_if_null(quartiles[1])
    stddev = zero_if_null((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV)
    overall_median, overall_stddev = levels.agg(median, stddev).first()
    weight = F.count(metric) / (F.count(metric) + _PRIOR_LEASES)
    median_diff = median - overall_median
    variance = (
        weight * stddev**2
        + (1 - weight) * (overall_stddev**2 + weight * median_diff**2)
        + _BASE_STDDEV**2
    )
    return [
        (overall_median + weight * median_diff).alias(f"usual_{metric}"),
        F.sqrt(variance).alias(f"{metric}_spread"),
    ]


def _shortfall_z_score(metric: str) -> Column:
    """Return how many standard deviations a metric is below its baseline, or 0 if it is not below or is null."""
    return F.expr(f"greatest((usual_{metric} - {metric}) / {metric}_spread, 0)")
