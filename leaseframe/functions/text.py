"""Date and number parsing, and natural sort keys. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName, as_column

# Ledger dates are formatted as 2024-03-09 or 3/9/2024, optionally followed by a time.
_LEDGER_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})(?:[T ]|\z)"
_MONTH_DAY_YEAR_PATTERN = r"(\d+)/(\d+)/(\d+)"

_ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_ISO_TIME_PATTERN = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_ISO_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"
_MINUTES_BEFORE_OFFSET_PATTERN = r"([T ]\d{2}:\d{2})(?=[Z+-])"
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_SECONDS_PER_DAY = 86400

# Enough digits to represent Spark's maximum string length.
_LENGTH_DIGITS = 10


def natural_key(name: ColumnOrName) -> Column:
    """Build a natural sort key: `A2` sorts before `A10` and ties with `A02`. Non-digits compare by code point.

    Each digit sequence is stripped of leading zeros and prefixed with its length, so that it sorts numerically.
    """

    def encode_token(token: Column) -> Column:
        digits = F.ltrim(token, F.lit("0"))
        length_prefixed = F.concat(
            F.lpad(F.length(digits).cast("string"), _LENGTH_DIGITS, "0"), digits
        )
        return F.when(
            F.substring(token, 1, 1).between("0", "9"), length_prefixed
        ).otherwise(token)

    return F.array_join(
        F.transform(F.regexp_extract_all(name, F.lit(r"\d+|\D+"), 0), encode_token), ""
    )


def ledger_day(text: ColumnOrName) -> Column:
    """Parse a ledger date string, keeping the year 1 placeholder. Return null if it is not a valid date."""
    date_string = F.regexp_extract(text, _LEDGER_DATE_PATTERN, 1)
    return F.regexp_replace(date_string, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2").try_cast(
        "date"
    )


def null_if_placeholder_date(day: ColumnOrName) -> Column:
    """Replace dates in year 1, the ledger's placeholder for a missing date, with null."""
    return F.when(F.year(day) > 1, as_column(day))


def utc_day(text: Column) -> Column:
    """Parse an ISO date or timestamp to its UTC date, regardless of session time zone. The offset defaults to UTC."""
    timestamp = F.regexp_replace(
        text, _MINUTES_BEFORE_OFFSET_PATTERN, "$1:00"
    ).try_cast("timestamp")
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
    return F.when(
        text.rlike(rf"^{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}{_ISO_OFFSET_PATTERN}\z"),
        utc_date,
    ).when(
        text.rlike(rf"^{_ISO_DATE_PATTERN}({_ISO_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz").cast("date"),
    )


def get_json_string(document: ColumnOrName, key: str) -> Column:
    """Extract a top-level field from a parsed JSON (variant) column as a string."""
    return F.try_variant_get(document, f"$.{key}", "string")


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a numeric string as `data_type`. Return null if it is malformed or does not fit the type."""
    is_finite = F.abs(text.try_cast("double")) < float("inf")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite, text.try_cast(data_type))
