"""Charge amounts over time: rent step history, straight-line rent and minimum escalation projections."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.functions.columns import alias_columns
from leaseframe.functions.dates import DAYS_PER_YEAR
from leaseframe.functions.entries import filter_active_entries
from leaseframe.functions.frequency import is_recurring
from leaseframe.functions.numbers import MONEY_TYPE
from leaseframe.functions.recurrence import count_occurrences_before
from leaseframe.functions.tenure import (
    is_charge_active_on,
    is_binding,
    is_current,
    is_vacated_before,
)
from leaseframe.operators.bills import build_billing_runs
from leaseframe.operators.charges import amounts_in_scope
from leaseframe.operators.lookups import classify_charges
from leaseframe.operators.ranking import first_per_group
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio


def build_rent_step_history(portfolio: Portfolio, charges: DataFrame) -> DataFrame:
    """Return each charge's recurring amounts as non-overlapping validity periods, with the ratio of each rent step.

    Amounts are first deduplicated to the largest per charge and date, so each window partition has at most one row
    per calendar day.
    """
    amounts = portfolio.amounts.filter(is_recurring()).filter(
        "amount IS NOT NULL AND effective_date IS NOT NULL"
    )
    charge_window = Window.partitionBy("charge_id").orderBy("effective_date")
    price = F.struct("amount", "frequency")
    period_columns = {
        "valid_from": F.col("effective_date"),
        "valid_to": F.expr("coalesce(date_sub(next_date, 1), terminate_date)"),
        "previous_amount": F.col("previous.amount"),
        "step_ratio": F.expr(
            "CASE WHEN frequency = previous.frequency THEN try_divide(amount, previous.amount) END"
        ),
    }
    return (
        first_per_group(
            amounts, ["charge_id", "effective_date"], [F.desc("amount"), "frequency"]
        )
        .join(charges, "charge_id")
        .filter(is_charge_active_on(F.col("effective_date")))
        .withColumn("previous", F.lag(price).over(charge_window))
        .filter(~price.eqNullSafe(F.col("previous")))
        .withColumn("next_date", F.lead("effective_date").over(charge_window))
        .withColumns(period_columns)
        .drop("previous", "next_date")
    )


def compute_straight_line_rent(
    portfolio: Portfolio, as_of: date, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Compute straight-line base rent for each binding lease whose fixed term includes `as_of`.

    Rent is recognized evenly over the term, even though rent steps, free months and one-time concessions make billing
    uneven. Each period is billed in full on its first day. `deferred_rent` is the amount recognized before `as_of` but
    not yet billed. Leases terminated or vacated before that date have no remaining balance and are excluded.
    """
    is_in_fixed_term = (
        is_binding()
        & F.lit(as_of).between(F.col("lease_start"), F.col("lease_end"))
        & ~is_vacated_before(as_of)
    )
    charges = classify_charges(
        portfolio.charges.join(portfolio.leases.filter(is_in_fixed_term), "lease_id"),
        portfolio,
        scope,
    )

    def sum_billed_before(cutoff_date: Column) -> Column:
        bill_count = count_occurrences_before(
            F.least("stop", cutoff_date)
        ) - count_occurrences_before(F.col("lease_start"))
        return F.sum(F.col("amount") * F.greatest(bill_count, F.lit(0))).cast("double")

    daily_rent = F.col("total_rent") / (F.datediff("lease_end", "lease_start") + 1)
    return (
        build_billing_runs(
            amounts_in_scope(portfolio, scope), charges.filter("is_rent")
        )
        .groupBy("lease_id", "lease_start", "lease_end")
        .agg(
            *alias_columns(
                total_rent=sum_billed_before(F.date_add("lease_end", 1)),
                billed=sum_billed_before(F.lit(as_of)),
            )
        )
        .withColumn("annual_average", daily_rent * DAYS_PER_YEAR)
        .withColumn("recognized", daily_rent * F.datediff(F.lit(as_of), "lease_start"))
        .withColumn("deferred_rent", F.expr("recognized - billed"))
    )


def project_rent_floors(portfolio: Portfolio, as_of: date, end_date: date) -> DataFrame:
    """Project the minimum amount of each indexed charge on a current lease by compounding its floor rate annually.

    Adjustments run through the earliest of `end_date`, the lease end and the charge end. Uses exact decimal arithmetic
    and rounds to cents after each step to match billing.
    """
    indexed_charges = (
        portfolio.charges.withColumn("terms", _next_index_terms(as_of))
        .join(portfolio.leases.filter(is_current()), "lease_id")
        .selectExpr(
            "charge_id",
            "terms.day AS first_date",
            "try_cast(-terms.negated_floor AS decimal(14,8)) AS floor_percent",
            f"least(lease_end, terminate_date, DATE '{end_date}') AS last_date",
        )
        .filter("first_date <= last_date")
    )
    effective_amounts = portfolio.amounts.filter(
        is_recurring()
        & F.col("amount").isNotNull()
        & (F.col("effective_date") <= as_of)
    )
    compounded_amounts = F.aggregate(
        F.expr("sequence(year(first_date), year(last_date))"),
        F.array("amount"),
        _append_escalated_amount,
    )
    return (
        effective_amounts.groupBy("charge_id")
        .agg(
            F.expr(
                f"try_cast(max(struct(effective_date, amount)).amount AS {MONEY_TYPE}) AS amount"
            )
        )
        .join(indexed_charges, "charge_id")
        .select(
            *indexed_charges.columns,
            F.posexplode(compounded_amounts).alias("step", "amount"),
        )
        .withColumn(
            "adjustment_date", F.expr("add_months(first_date, 12 * (step - 1))")
        )
        .filter("step > 0 AND adjustment_date <= last_date")
        .select("charge_id", "step", "adjustment_date", "amount")
    )


def _next_index_terms(as_of: date) -> Column:
    """Select the charge's earliest index adjustment after `as_of` that has a floor, breaking ties by highest floor."""
    cpi_controls = filter_active_entries(
        "cpi_controls", "next_adjustment_date", "floor_percent"
    )
    terms = F.transform(
        cpi_controls,
        lambda control: F.struct(
            *alias_columns(
                day=control.next_adjustment_date, negated_floor=-control.floor_percent
            )
        ),
    )
    return F.array_min(
        F.filter(
            terms, lambda term: (term.day > as_of) & term.negated_floor.isNotNull()
        )
    )


def _append_escalated_amount(amounts: Column, _year: Column) -> Column:
    """Escalate the last element of `amounts` by the floor percentage and append the result."""
    escalation_factor = F.expr("1 + floor_percent * 0.01")
    return F.concat(
        amounts,
        F.array((F.element_at(amounts, -1) * escalation_factor).try_cast(MONEY_TYPE)),
    )
