"""Operators on spans: intervals of months or days, stored in the integer columns `start` and `stop` (exclusive).

Operating on spans and exploding them last keeps shuffles as small as the input, regardless of the horizon.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName
from leaseframe.functions.spans import interval_gaps, split_intervals, span
from leaseframe.operators.ranking import first_per_group

# Grid cell widths for `find_overlapping_pairs`, as powers of two. In days: about a month, 3 years, 45 years, all time.
_GRID_BITS = (5, 10, 14, 31)
_MAX_GRID_CELLS = 8
_FEWEST_BLOCK_COPIES = 100
_MOST_BLOCK_COPIES = 10_000
# Blocks are assigned to tasks arbitrarily, so each task needs several to balance the load.
_BLOCKS_PER_TASK = 8


def subtract_spans(df: DataFrame, covered_col: str) -> DataFrame:
    """Subtract the array of non-empty spans in `covered_col` from each row's span, returning one row per gap."""
    return _intersect_spans(df, interval_gaps(covered_col)).drop(covered_col)


def split_spans(df: DataFrame, split_points: Column) -> DataFrame:
    """Split each row's span into one row per segment. A new segment starts at each non-null split point."""
    return _intersect_spans(
        df.withColumn("_cuts", split_points), split_intervals("_cuts")
    ).drop("_cuts")


def explode_span(df: DataFrame, name: str) -> DataFrame:
    """Explode each row into one row per integer in its span, which must not be empty."""
    return df.withColumn(name, F.expr("explode(sequence(start, stop - 1))")).drop(
        "start", "stop"
    )


def replicate_rows(
    df: DataFrame, count_col: str, at_most: str | None = None
) -> DataFrame:
    """Replicate each row by its value in `count_col`, which must be at least 1.

    Each row's copies are split into blocks, which are distributed across all tasks before being exploded. The
    partition count is fixed because adaptive query execution would coalesce partitions that look small until then.

    If the column `at_most` is an upper bound on the count, rows whose bound fits in one block are exploded without a
    shuffle. Take it from the small side of the last join, so Spark skips that join for larger rows if there are none.
    """
    if at_most:
        is_small = F.col(at_most) <= _MOST_BLOCK_COPIES
        small_df = (
            df.filter(is_small)
            .withColumn("_copy", F.expr(f"explode(sequence(1, {count_col}))"))
            .drop("_copy")
        )
        return small_df.union(replicate_rows(df.filter(~is_small), count_col))
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = f"least(greatest({count_col} div {_BLOCKS_PER_TASK * num_tasks}, {_FEWEST_BLOCK_COPIES}), {_MOST_BLOCK_COPIES})"
    blocks = df.withColumn(
        "_left", F.expr(f"explode(sequence({count_col}, 1, -{size}))")
    ).repartition(num_tasks)
    return blocks.withColumn(
        "_copy", F.expr(f"explode(sequence(1, least(_left, {size})))")
    ).drop("_left", "_copy")


def period_total_aggs(rate: str, periods: Mapping[str, range]) -> list[Column]:
    """Return one aggregate per named period: the sum of `rate` times each span's overlap with the period, or 0."""
    return [
        F.expr(
            f"coalesce(sum(CASE WHEN start < {period.stop} AND stop > {period.start} "
            f"THEN {rate} * (least(stop, {period.stop}) - greatest(start, {period.start})) END), 0) AS {name}"
        )
        for name, period in periods.items()
    ]


def resolve_overlaps(
    candidates: DataFrame, keys: Sequence[str], priority: Sequence[ColumnOrName]
) -> DataFrame:
    """Trim each candidate to the parts of its span where it has the highest priority in its group.

    Only the first of several candidates with identical spans can apply, so they are deduplicated before the group is
    shuffled to one task. Group size is then bounded by the horizon, regardless of the number of candidates.
    """
    deduplicated = first_per_group(
        candidates.filter("start < stop"), [*keys, "start", "stop"], priority
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*priority)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_covered = deduplicated.withColumn(
        "_taken", F.collect_list(span("start", "stop")).over(preceding_window)
    )
    return subtract_spans(with_covered, "_taken")


def find_overlapping_pairs(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return each pair of rows in a group whose spans overlap, once, as `key` and the structs `earlier` and `later`.

    Two spans overlap if the later one starts inside the earlier one. Each span is bucketed on the finest grid where it
    covers few cells and is joined only to spans starting in those cells, so rows far apart in time are never compared.
    """
    spans = df.filter("start < stop").select(
        key, "start", "stop", F.struct(*df.drop(key).columns).alias("row")
    )
    grid_cases = (
        f"WHEN shiftright(stop, {bits}) - shiftright(start, {bits}) < {_MAX_GRID_CELLS} THEN {bits}"
        for bits in _GRID_BITS
    )
    earlier = spans.withColumn(
        "grid", F.expr(f"CASE {' '.join(grid_cases)} END")
    ).selectExpr(
        key,
        "grid",
        "explode(sequence(shiftright(start, grid), shiftright(stop - 1, grid))) AS cell",
        "row AS earlier",
    )
    later = spans.withColumn("grid", F.explode(F.lit(list(_GRID_BITS)))).selectExpr(
        key, "grid", "shiftright(start, grid) AS cell", "row AS later"
    )
    return (
        earlier.join(later, [key, "grid", "cell"])
        .filter(
            f"(earlier.start, earlier.{id_col}) < (later.start, later.{id_col}) AND later.start < earlier.stop"
        )
        .select(key, "earlier", "later")
    )


def _intersect_spans(df: DataFrame, spans: Column) -> DataFrame:
    bounds = {
        "start": F.expr("greatest(start, _span.start)"),
        "stop": F.expr("least(stop, _span.stop)"),
    }
    segments = df.withColumn("_span", F.explode(spans)).withColumns(bounds)
    return segments.filter("_span.stop IS NOT NULL AND start < stop").drop("_span")
