"""Filter nested arrays without exploding them, using the same soft-delete rule as the staging views."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def filter_active_entries(array_column: str, *fields: str) -> Column:
    """Return the array entries that are not soft-deleted. Only `fields` and `deleted_at` are read from storage."""
    return F.filter(
        _select_entry_fields(array_column, fields),
        lambda entry: entry.deleted_at.isNull(),
    )


def filter_entries_visible_on(as_of: date, array_column: str, *fields: str) -> Column:
    """Return the array entries that were not soft-deleted before the start of `as_of`."""
    return F.filter(
        _select_entry_fields(array_column, fields),
        lambda entry: is_visible_on(as_of, entry.deleted_at),
    )


def is_visible_on(as_of: date, deleted_at: Column) -> Column:
    """Return true if the row or entry was not soft-deleted before the start of `as_of`."""
    return deleted_at.isNull() | (deleted_at >= F.lit(as_of).cast("timestamp_ntz"))


def _select_entry_fields(array_column: str, fields: tuple[str, ...]) -> Column:
    # Nested schema pruning applies to fields extracted directly from an array, but not to those accessed in a lambda.
    return F.arrays_zip(*(f"{array_column}.{name}" for name in (*fields, "deleted_at")))
