"""Skew-tolerant sorting and ranking that avoids sending a large group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.functions.columns import ColumnOrName


def sort_nulls_last(
    df: DataFrame, *order_by: ColumnOrName, within: Sequence[str] = ()
) -> DataFrame:
    """Sort by the `within` columns, then by `order_by` ascending with nulls last.

    Computed sort keys are evaluated once per row rather than in every comparison.
    """
    names = [
        key if isinstance(key, str) else f"_sort_key_{index}"
        for index, key in enumerate(order_by)
    ]
    computed_keys = {
        name: key for name, key in zip(names, order_by) if not isinstance(key, str)
    }
    return (
        df.withColumns(computed_keys)
        .orderBy(*within, *map(F.asc_nulls_last, names))
        .drop(*computed_keys)
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per group. Spark also applies the limit before the shuffle, so large groups are cheap."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each `key` group. `order_by` must have no ties; null keys form one group.

    Rows are range-partitioned, so a large group spreads across many tasks. A row's number is its position in its
    partition plus the group's row count in earlier partitions. The sorted data is materialized because Spark samples
    the partition boundaries, which could change on recomputation.
    """
    sorted_df = materialize(
        df.orderBy(key, *order_by).withColumns(
            {
                "_range": F.struct(key, F.spark_partition_id().alias("id")),
                "_place": F.monotonically_increasing_id(),
            }
        ),
        "sorted-ranges",
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(f"_range.{key}").orderBy("_range.id")
    )
    offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select("_range", (cumulative_count - F.col("_last_place")).alias("_offset"))
    )
    return sorted_df.join(offsets, "_range").select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(name)
    )


def with_running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add the named running totals per `key` group, including the current row. Keys and values must not be null.

    As in `with_row_number`, rows are range-partitioned and materialized. Each total is the running sum within the
    row's partition plus the group's sum in earlier partitions, which only the few groups that cross a boundary have.
    """
    sorted_df = materialize(
        df.orderBy(key, *order_by).withColumn("_range", F.spark_partition_id()),
        "sorted-ranges",
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy(key, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            key,
            "_range",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
        .dropna()
    )
    window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = (
        F.sum(value).over(window) + F.coalesce(f"_before_{name}", F.lit(0))
        for name, value in totals.items()
    )
    joined = sorted_df.join(offsets, [key, "_range"], "left")
    return joined.select(*df.columns, *sums).toDF(*df.columns, *totals)
