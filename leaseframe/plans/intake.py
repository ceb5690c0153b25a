"""Ingestion of a batch of source tables."""

from datetime import date

from pyspark.sql import DataFrame

from leaseframe.folders import Folder
from leaseframe.reports import RentRoll
from leaseframe.sinks.files import write_if_absent
from leaseframe.sources.portfolio import Portfolio


def stage_and_report(portfolio: Portfolio, as_of: date, output: Folder) -> DataFrame:
    """Publish the staging views, write the basic rent roll to `<output>/rent_roll`, and return row counts per view.

    `orphan_rows` counts staged entries whose parent row no longer exists. They are visible to SQL users but excluded
    from all reports.
    """
    portfolio.staging.publish()
    output.reserve_for(as_of)
    write_if_absent(RentRoll(portfolio, as_of).annual_charges(), output / "rent_roll")
    row_counts = portfolio.staging.counts().drop("deleted_rows")
    return row_counts.join(
        portfolio.staging.orphan_counts(), "view_name", "left"
    ).fillna({"orphan_rows": 0})
