"""Schedules that start on `first_day` and recur at `every_days` or `every_months`, or occur once if both are null.

Month offsets are added to `first_day` and clamped to month end, so a schedule on the 31st does not drift.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nth_occurrence(index: Column) -> Column:
    """Return the date of the occurrence at the zero-based `index`."""
    day_based_date = F.date_add("first_day", (index * F.col("every_days")).cast("int"))
    return F.coalesce(
        day_based_date,
        F.add_months("first_day", (index * F.col("every_months")).cast("int")),
        "first_day",
    )


def count_occurrences_before(day: Column) -> Column:
    """Count the occurrences before `day` without enumerating them."""
    months = (
        (F.year(day) - F.year("first_day")) * 12 + F.month(day) - F.month("first_day")
    )
    periods = F.coalesce(
        F.datediff(day, "first_day") / F.col("every_days"),
        months / F.col("every_months"),
        F.lit(0),
    )
    last_index = F.floor(periods)
    return (
        F.when(
            day > F.col("first_day"),
            last_index + (nth_occurrence(last_index) < day).cast("int"),
        )
        .otherwise(0)
        .cast("int")
    )


def explode_occurrences(
    df: DataFrame, output_column: str, start: Column, stop: Column
) -> DataFrame:
    """Explode each row into one row per occurrence in [`start`, `stop`), with the date in `output_column`."""
    bounds_df = df.withColumns(
        {
            "_first": count_occurrences_before(start),
            "_stop": count_occurrences_before(stop),
        }
    )
    exploded_df = bounds_df.withColumn(
        "_number",
        F.expr("explode(if(_first < _stop, sequence(_first, _stop - 1), NULL))"),
    )
    return exploded_df.withColumn(output_column, nth_occurrence(F.col("_number"))).drop(
        "_first", "_stop", "_number"
    )
