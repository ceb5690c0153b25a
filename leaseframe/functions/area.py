"""Point-in-time area lookups on a unit's or property's measurement history."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaseframe.functions.entries import filter_active_entries

TOTAL_AREA_TYPE = "Total"


def measurement_history(
    area_type: str = TOTAL_AREA_TYPE, measurements: str = "measurements"
) -> Column:
    """Return the active measurements of `area_type`, as structs that sort by date and then by size."""
    entries = filter_active_entries(
        measurements, "as_of_date", "sq_ft", "square_footage_type"
    )
    return F.filter(entries, lambda entry: entry.square_footage_type == area_type)


def latest_measurement(
    as_of: date | Column,
    area_type: str = TOTAL_AREA_TYPE,
    measurements: str = "measurements",
) -> Column:
    """Return the latest measurement of `area_type` on or before `as_of`, or null. Ties go to the largest area."""
    return F.array_max(
        F.filter(
            measurement_history(area_type, measurements),
            lambda entry: entry.as_of_date <= as_of,
        )
    )


def area_on(as_of: date | Column, area_type: str = TOTAL_AREA_TYPE) -> Column:
    """Return a unit's latest measured area on `as_of`, falling back to its base area if that is missing or null."""
    return F.coalesce(latest_measurement(as_of, area_type).sq_ft, "base_area")
