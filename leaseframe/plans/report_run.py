"""Run a report for a single company and write the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.folders import Folder
from leaseframe.reports import Report
from leaseframe.sinks.files import write_if_absent
from leaseframe.sources.portfolio import Portfolio


def run_report(
    report: Report,
    output: Folder,
    file_format: str = "parquet",
    sections: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Write each requested section (all by default) to a subfolder of `output`, and return the written data by name.

    Rerunning the same report into the same folder writes only the missing sections.
    """
    if report.scope.company_id is None:
        raise ValueError(
            "a report run needs a company, so that nobody is sent another company's figures"
        )
    section_dfs = report.sections(sections)
    output.reserve_for_choices(f"{report.choices()} as {file_format}")
    if as_of := getattr(report, "as_of", None):
        output.reserve_for(as_of)
    return {
        name: write_if_absent(df, output / name, file_format)
        for name, df in section_dfs.items()
    }


def find_largest_company(portfolio: Portfolio) -> int | None:
    """Return the ID of the company with the most properties, or None if there is none. Ties go to the lowest ID."""
    return most_frequent_value(portfolio.properties, "company_relation_id")


def most_frequent_value(df: DataFrame, column: str) -> int | str | None:
    """Return the column's most frequent non-null value, or None if there is none. Ties go to the smallest value."""
    top_row = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
        .first()
    )
    return top_row[column] if top_row else None
