"""Sum, ratio and rounding expressions used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
_DENOISE_SCALE = 9


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to cents, half away from zero."""
    return F.round(amount, 2)


def to_money(amount: ColumnOrName) -> Column:
    """Cast to `MONEY_TYPE`, rounding half away from zero. Non-finite or overflowing values become null."""
    return as_column(amount).try_cast(MONEY_TYPE)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def deterministic_sum(value: ColumnOrName) -> Column:
    """Sum as decimals with six places, so that accuracy does not depend on the total's magnitude or on row order."""
    return F.sum(as_column(value).try_cast("decimal(28,6)")).cast("double")


def median_log(log_value: ColumnOrName) -> Column:
    """Return the exact median of log values rounded to three decimal places.

    Rounding leaves only a few thousand distinct values, so the aggregation buffer stays small for any group size.
    Unlike an approximate percentile, the result does not depend on row order.
    """
    return F.median(F.round(log_value, 3))


def ratio_or_zero(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the ratio, or 0 if the divisor is 0, even when the numerator is null."""
    divisor = as_column(divisor)
    return F.when(divisor == 0, 0.0).otherwise(F.try_divide(numerator, divisor))


def ratio_if_positive(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the ratio if the divisor is positive, otherwise null."""
    divisor = as_column(divisor)
    return F.when(divisor > 0, F.try_divide(numerator, divisor))


def round_half_even(value: ColumnOrName, scale: int) -> Column:
    """Apply banker's rounding, removing floating-point noise first so that it cannot affect tie-breaking."""
    return F.bround(F.round(value, _DENOISE_SCALE), scale)


def to_exact_decimal(amount: ColumnOrName) -> Column:
    """Cast a double to the decimal it prints as, leaving enough precision for exact multiplication and division."""
    return as_column(amount).try_cast("decimal(28,10)")


def prorate_in_cents(amount: str, numerator: str, denominator: str) -> Column:
    """Return `amount * numerator / denominator` in integer cents, rounded half away from zero.

    `numerator` and `denominator` must hold small positive integers. The result is exact and avoids slow decimal division.
    """
    half_cents = (
        F.abs(to_exact_decimal(amount)) * (200 * F.col(numerator)).cast("short")
    ).try_cast("long")
    return F.sign(amount).try_cast("long") * F.call_function(
        "div", F.try_add(half_cents, denominator), 2 * F.col(denominator)
    )


def currency_text(amount: ColumnOrName) -> Column:
    """Format an amount as a dollar string such as `$1,234.50` or `$-5.00`, rounded half away from zero."""
    return F.concat(
        F.lit("$"), F.format_number(as_column(amount).try_cast("decimal(38,2)"), 2)
    )
