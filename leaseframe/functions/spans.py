"""Row-level operations on arrays of spans. A span is a half-open integer interval [`start`, `stop`).

These avoid lambdas, which Spark's codegen does not support, so callers must filter empty spans out of the results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName, as_column

# Sentinel for the missing bound of an open-ended span.
UNBOUNDED = 2**31 - 1


def span(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Build a span struct with `start` and `stop` fields."""
    return F.struct(as_column(start).alias("start"), as_column(stop).alias("stop"))


def has_length(each: Column) -> Column:
    """Return true if the span is non-empty and neither bound is null."""
    return each.start < each.stop


def interval_gaps(spans_column: str) -> Column:
    """Return the sorted gaps before, between and after an array of spans. Spans may overlap but must not be empty.

    With starts and stops sorted independently, the n-th stop precedes the next start if and only if all spans that
    have started so far have ended.
    """
    return _zip_intervals(
        f"sort_array({spans_column}.stop)", f"sort_array({spans_column}.start)"
    )


def split_intervals(split_points: str) -> Column:
    """Return the sorted intervals before, between and after an array of split points."""
    return _zip_intervals(f"sort_array({split_points})", f"sort_array({split_points})")


def _zip_intervals(starts: str, stops: str) -> Column:
    return F.arrays_zip(
        F.expr(f"concat(array(-{UNBOUNDED}), coalesce({starts}, array())) AS start"),
        F.expr(f"concat(coalesce({stops}, array()), array({UNBOUNDED})) AS stop"),
    )
