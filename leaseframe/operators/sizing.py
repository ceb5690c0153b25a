"""Size partitions by row count so that per-task memory does not grow with the portfolio.

Adaptive query execution (AQE) sizes a task by the compressed bytes it reads. It cannot tell that a task will fan out
its rows or buffer them in several sorts and aggregations at once. Such steps are sized by source table row counts.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK_KEY = "leaseframe.task.rows"
_DEFAULT_ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(df: DataFrame, times: int = 1) -> int:
    """Estimate the partition count for a step that holds up to `times` copies of each row. Counts `df` eagerly."""
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK))
    )
    return math.ceil(df.count() * times / rows_per_task)


def repartition_if_large(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into at least `num_partitions` partitions. Return `df` unchanged if one is enough.

    AQE neither coalesces nor splits these partitions, so each key must have few rows.
    """
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )
