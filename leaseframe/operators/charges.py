"""Charge amounts as of a date, their split into rent and other charges, and future rent steps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.functions.columns import carried, is_true, alias_columns
from leaseframe.functions.frequency import (
    amount_if_frequency,
    is_recurring,
    to_roll_annual,
    to_roll_monthly,
)
from leaseframe.functions.numbers import zero_if_null, ratio_or_zero
from leaseframe.functions.tenure import (
    is_charge_active_on,
    is_binding,
    effective_end_date,
)
from leaseframe.operators.estate import (
    LEASE_UNIT_KEYS,
    get_lease_units,
    filter_by_unit_scope,
    units_in_scope,
)
from leaseframe.operators.joins import splittable_join
from leaseframe.operators.lookups import classify_charges
from leaseframe.operators.sizing import repartition_if_large, estimate_num_partitions
from leaseframe.selection import UNFILTERED_SCOPE, Scope, TextFilter, matches_filter
from leaseframe.sources.portfolio import Portfolio

ONE_TIME_DAYS = 30

# Item ID for a lease's face rent, excluding abatements and storage.
RENT_ITEM = "RENT"

CONVERTED_AMOUNTS = ("monthly_rent", "monthly_other", "annual_rent", "annual_other")
BILLED_AMOUNTS = ("billed_monthly", "billed_quarterly", "billed_annually")


def is_billable_on(day: date | Column) -> Column:
    """Return true if an amount has taken effect by `day`. One-time amounts apply only for the 30 days after their date."""
    effective_date = F.col("effective_date")
    is_recent = effective_date.between(
        F.date_sub(F.lit(day), ONE_TIME_DAYS), F.date_sub(F.lit(day), 1)
    )
    return (
        F.col("frequency").isNotNull()
        & (effective_date <= day)
        & (is_recurring() | is_recent)
    )


def amounts_in_scope(
    portfolio: Portfolio, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the amounts for charges on units in scope."""
    return scope.narrow(
        portfolio.amounts,
        "charge_id",
        filter_by_unit_scope(portfolio.charges, portfolio, scope),
    )


def max_amounts_per_date(amounts: DataFrame) -> DataFrame:
    """Return the largest amount per charge, date and frequency, for rules that can only ever select the maximum.

    Partial aggregation runs before the shuffle, so the rows a charge contributes to a join are bounded by its number of
    dates, however many duplicate amounts were entered.
    """
    return amounts.groupBy("charge_id", "effective_date", "frequency").agg(
        F.max("amount").alias("amount")
    )


def current_amounts(
    portfolio: Portfolio, as_of: date, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return each charge's distinct billable amounts with the latest effective date.

    All distinct amounts on that date are kept, and an older recurring amount applies again once a one-time amount
    expires. Rows are deduplicated before ranking, which keeps ties and would send every duplicate to a single task.
    """
    recency_rank = F.rank().over(
        Window.partitionBy("charge_id").orderBy(F.desc("effective_date"))
    )
    billable_amounts = (
        amounts_in_scope(portfolio, scope).filter(is_billable_on(as_of)).distinct()
    )
    return (
        billable_amounts.withColumn("recency", recency_rank)
        .filter("recency = 1")
        .drop("recency")
    )


def future_amounts(
    portfolio: Portfolio, as_of: date, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the distinct recurring amounts that take effect after `as_of`."""
    return (
        amounts_in_scope(portfolio, scope)
        .filter(is_recurring() & (F.col("effective_date") > as_of))
        .distinct()
    )


def active_charges(
    portfolio: Portfolio,
    as_of: date,
    scope: Scope = UNFILTERED_SCOPE,
    items: TextFilter = None,
) -> DataFrame:
    """Return the charges on units in scope that are not terminated before `as_of`. Their leases are not checked."""
    active = portfolio.charges.filter(
        is_charge_active_on(as_of) & matches_filter("item_id", items)
    )
    return active.join(units_in_scope(portfolio, scope), "unit_id").select(
        "charge_id", *LEASE_UNIT_KEYS, "item_id"
    )


def current_charges(
    portfolio: Portfolio,
    as_of: date,
    scope: Scope = UNFILTERED_SCOPE,
    items: TextFilter = None,
) -> DataFrame:
    """Return the active charges joined to their billable amounts on `as_of`."""
    return active_charges(portfolio, as_of, scope, items).join(
        current_amounts(portfolio, as_of, scope), "charge_id"
    )


def charges_per_lease_unit(
    portfolio: Portfolio, as_of: date, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Sum current rent and other charges per lease and unit that has any. Items without a control are excluded.

    `rent` and `other` are unconverted, with equal amounts deduplicated within a charge. The monthly and annual columns
    are converted by frequency. Each `billed_` column holds the unconverted rent plus other charges for one frequency.
    """
    charge_totals = (
        current_amounts(portfolio, as_of, scope)
        .groupBy("charge_id")
        .agg(
            *alias_columns(
                unconverted=F.sum_distinct("amount"),
                monthly=F.sum(to_roll_monthly()),
                annual=F.sum(to_roll_annual()),
                billed_monthly=F.sum(amount_if_frequency("Monthly")),
                billed_quarterly=F.sum(amount_if_frequency("Quarterly")),
                billed_annually=F.sum(amount_if_frequency("Annually")),
            )
        )
    )
    active = portfolio.charges.filter(
        is_charge_active_on(as_of) & F.col("lease_id").isNotNull()
    )
    amount_exprs = {
        "rent": "if(is_rent, unconverted, 0)",
        "other": "if(is_other, unconverted, 0)",
        "monthly_rent": "if(is_rent, monthly, 0)",
        "monthly_other": "if(is_other, monthly, 0)",
        "annual_rent": "if(is_rent, annual, 0)",
        "annual_other": "if(is_other, annual, 0)",
        **{name: f"{name} * (int(is_rent) + int(is_other))" for name in BILLED_AMOUNTS},
    }
    return (
        classify_charges(active, portfolio, scope)
        .filter("is_rent OR is_other")
        .join(charge_totals, "charge_id")
        .groupBy(*LEASE_UNIT_KEYS)
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in amount_exprs.items()
            )
        )
    )


def with_charges(
    lease_units: DataFrame,
    portfolio: Portfolio,
    as_of: date,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """Left join `charges_per_lease_unit`. Unmatched rows get null `rent` and `other`, and 0 for the remaining amounts."""
    joined = lease_units.join(
        charges_per_lease_unit(portfolio, as_of, scope), LEASE_UNIT_KEYS, "left"
    )
    return joined.withColumns(
        {name: zero_if_null(name) for name in (*CONVERTED_AMOUNTS, *BILLED_AMOUNTS)}
    )


def annual_rents_on(portfolio: Portfolio, days: Sequence[date]) -> DataFrame:
    """Compute the rent roll's annual rent for multiple dates in a single pass.

    Returns one row per charge and day on which its lease occupies its unit, with `lease_id`, `unit_id`, `lease_start`,
    the day's `position` in `days`, and `rent`. Amounts are pre-aggregated by date to bound the rows per charge. An amount
    is a candidate only until the next recurring one takes effect, and each task explodes a bounded number of charges.
    """
    day = F.col("day")
    num_partitions = max(
        estimate_num_partitions(portfolio.amounts),
        estimate_num_partitions(portfolio.charges, times=len(days)),
    )
    rent_charges = (
        get_lease_units(portfolio, portfolio.leases.filter(is_binding()))
        .join(
            classify_charges(portfolio.charges, portfolio).filter("is_rent"),
            LEASE_UNIT_KEYS,
        )
        .withColumn("over_on", effective_end_date())
        .select(
            "charge_id",
            *LEASE_UNIT_KEYS,
            "lease_start",
            "held_since",
            "move_ins",
            "terminate_date",
            "over_on",
        )
    )
    amounts = portfolio.amounts.filter(F.col("effective_date") <= max(days)).distinct()
    amounts = amounts.groupBy("charge_id", "effective_date", "frequency").agg(
        F.sum(to_roll_annual()).alias("annual")
    )
    passthrough_aggs = carried(*LEASE_UNIT_KEYS, "lease_start")
    latest_first_window = Window.partitionBy("charge_id").orderBy(
        F.unix_date("effective_date").desc()
    )
    later_dates_window = latest_first_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        repartition_if_large(amounts, num_partitions, "charge_id")
        .join(rent_charges, "charge_id")
        .withColumn(
            "stop",
            F.least(
                "over_on",
                F.min(F.when(is_recurring(), F.col("effective_date"))).over(
                    later_dates_window
                ),
            ),
        )
        .select("*", F.posexplode(F.lit(list(days))).alias("position", "day"))
        .filter(
            is_billable_on(day)
            & is_charge_active_on(day)
            & (F.col("held_since") <= day)
            & ~is_true(F.col("stop") <= day)
        )
        .withColumn(
            "times", F.size(F.filter("move_ins", lambda move_in: move_in <= day))
        )
        .groupBy("charge_id", "position", "effective_date")
        .agg(*passthrough_aggs, F.expr("sum(annual * times) AS rent"))
        .groupBy("charge_id", "position")
        .agg(*passthrough_aggs, F.max_by("rent", "effective_date").alias("rent"))
    )


def unconverted_psf_columns() -> dict[str, Column]:
    """Return annual rates per square foot for `rent` and `other`, treating both as monthly regardless of frequency."""
    return {
        f"{name}_psf": ratio_or_zero(F.col(name) * 12, "area")
        for name in ("rent", "other")
    }


def future_rent_steps(
    portfolio: Portfolio, as_of: date, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the scheduled base rent changes after `as_of`, deduplicated across charges for each lease and unit."""
    ongoing_charges = portfolio.charges.filter(
        F.col("lease_id").isNotNull()
        & (F.col("terminate_date").isNull() | (F.col("terminate_date") > as_of))
    )
    return (
        classify_charges(ongoing_charges, portfolio, scope)
        .filter("is_rent")
        .join(future_amounts(portfolio, as_of, scope), "charge_id")
        .selectExpr(
            *LEASE_UNIT_KEYS, "effective_date AS step_date", "amount AS step_amount"
        )
        .distinct()
    )


def count_rent_steps(steps: DataFrame) -> DataFrame:
    """Count the `steps` per lease and unit."""
    return steps.groupBy(*LEASE_UNIT_KEYS).agg(F.count("*").alias("steps"))


def with_step_count(steps: DataFrame) -> DataFrame:
    """Add the step count for its lease and unit to each step."""
    return splittable_join(steps, count_rent_steps(steps), LEASE_UNIT_KEYS)
