"""Billing schedules: each period is billed in full on its first day, and one-time amounts on their effective date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.functions.frequency import BILLS_PER_YEAR, is_recurring
from leaseframe.functions.numbers import to_money

_WEEKS_PER_YEAR = BILLS_PER_YEAR["Weekly"]


def build_billing_runs(amounts: DataFrame, charges: DataFrame) -> DataFrame:
    """Return charges with each `amount` in exact cents, the `functions.recurrence` columns and a `stop` date.

    A recurring amount runs until the next one takes effect or the charge terminates; if several share a date, the
    largest is used. An amount with an unknown frequency stops immediately. Distinct one-time amounts are summed per date
    and never supersede other amounts. Aggregating by date first bounds the rows per charge ahead of the window.
    """
    price_sort_key = F.when(
        is_recurring(), F.struct((-F.col("amount")).alias("negated"), "frequency")
    )
    amounts_by_date = (
        amounts.dropna(subset=["amount", "frequency", "effective_date"])
        .distinct()
        .groupBy("charge_id", F.col("effective_date").alias("first_day"))
        .agg(
            F.min(price_sort_key).alias("price"),
            F.sum(F.when(~is_recurring(), to_money("amount"))).alias("once"),
        )
    )
    later_dates_window = (
        Window.partitionBy("charge_id")
        .orderBy(F.desc("first_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replaced_on = F.min(F.when(F.col("price").isNotNull(), F.col("first_day"))).over(
        later_dates_window
    )
    bills_per_year = F.coalesce(
        *(
            F.when(F.col("price.frequency") == frequency, num_bills)
            for frequency, num_bills in BILLS_PER_YEAR.items()
        )
    )
    recurring_run = F.struct(
        to_money(-F.col("price.negated")).alias("amount"),
        F.expr(
            f"if(per_year > 12, 7 * {_WEEKS_PER_YEAR} div per_year, NULL) AS every_days"
        ),
        F.expr("if(per_year <= 12, 12 div per_year, NULL) AS every_months"),
        F.expr("if(per_year IS NULL, first_day, replaced_on) AS stop"),
    )
    null_recurrence_cols = (
        F.lit(None).alias(name) for name in ("every_days", "every_months", "stop")
    )
    one_time_run = F.struct(to_money("once").alias("amount"), *null_recurrence_cols)
    return (
        amounts_by_date.withColumns(
            {"replaced_on": replaced_on, "per_year": bills_per_year}
        )
        .select(
            "charge_id", "first_day", F.inline(F.array(recurring_run, one_time_run))
        )
        .filter("amount IS NOT NULL")
        .join(charges, "charge_id")
        .withColumn("stop", F.least("stop", F.date_add("terminate_date", 1)))
    )
