"""Features and constants shared by the regression models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round estimates to this many decimals to mask floating-point noise from nondeterministic summation order.
ESTIMATE_DIGITS = 6


def unit_class_key() -> Column:
    """Return the unit class as a non-null join key."""
    return F.concat_ws(":", F.lit("class"), "unit_class")
