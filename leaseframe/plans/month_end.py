"""The month-end report pack: a restartable job that writes six reports for all companies."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseframe import reports
from leaseframe.folders import Folder
from leaseframe.plans.calendar import ReportingCalendar
from leaseframe.session import run_concurrently
from leaseframe.sinks.publication import DatasetVersion, VersionedDataset
from leaseframe.sources.portfolio import Portfolio

ROW_COUNTS = "row_counts"
_COMPANY_COLUMN = "company_relation_id"

log = logging.getLogger(__name__)


def build_pack_reports(
    portfolio: Portfolio, as_of: date
) -> dict[str, reports.LineReport]:
    """Build the pack's reports, keyed by name, each with its own reporting date or period."""
    calendar = ReportingCalendar(as_of)
    return {
        "summarized_rent_roll_report": reports.RentRoll(portfolio, as_of),
        "occupied_area_report": reports.OccupiedArea(portfolio, as_of),
        "projected_revenue_5y_report": reports.FiveYearRevenue(
            portfolio, *calendar.next_years(5)
        ),
        "lease_expiration_report": reports.LeaseExpirations(
            portfolio, *calendar.coming_months(60)
        ),
        "deposit_report": reports.DepositRegister(portfolio),
        "missing_sales_report": reports.MissingSales(portfolio, calendar.sales_due),
    }


def run_month_end(
    spark: SparkSession, export: str | Portfolio, output: str, as_of: date
) -> DataFrame:
    """Publish each report to `<output>/<report>`, then publish the pack and return its `row_counts` table.

    `export` is the path of an export folder, or a portfolio loaded from any source.

    Each report is sorted by company, and its version records which companies each file contains. Small companies can
    therefore share a file, and `DatasetVersion.read` with `parts` skips the files it does not need.

    A restart skips published reports and rewrites the rest. The pack's own version serves as the manifest: it is
    committed last, lists every file of every report, and adds a table of row counts computed from those files.
    """
    folder = Folder(spark, output)
    folder.reserve_for(as_of)
    pack = VersionedDataset(folder)
    if not pack.latest():
        pack_reports = build_pack_reports(Portfolio.of(spark, export), as_of)
        versions = run_concurrently(
            spark,
            lambda name: _publish_report(pack_reports[name], name, folder),
            pack_reports,
        )
        with pack.drafting() as draft:
            for version in versions:
                draft.include(version)
            report_dfs = run_concurrently(
                spark,
                lambda name: draft.read(name).select(F.lit(name), _COMPANY_COLUMN),
                pack_reports,
            )
            grouped = (
                reduce(DataFrame.union, report_dfs)
                .toDF("report", _COMPANY_COLUMN)
                .groupBy("report", _COMPANY_COLUMN)
            )
            draft.write(ROW_COUNTS, grouped.agg(F.count("*").alias("row_count")))
    return pack.current().read(ROW_COUNTS)


def _publish_report(
    report: reports.LineReport, name: str, pack_folder: Folder
) -> DatasetVersion:
    dataset = VersionedDataset(pack_folder / name)
    if dataset.latest():
        log.info("kept %s from an earlier run", dataset.folder.path)
    else:
        with dataset.drafting() as draft:
            draft.write_ranges(
                name, report.lines(), split_by=_COMPANY_COLUMN, order=report.order()
            )
    return dataset.current()
