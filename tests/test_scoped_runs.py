"""Tests that a company-scoped report processes only that company's data, regardless of other companies' size."""

import pytest

from leaseframe import Portfolio, Scope, reports
from leaseframe.folders import SHARED_FOLDER_CONF_KEY
from tests.building import ExportBuilder, amount, day
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    max_shuffle_rows,
    collect_dicts,
)

AS_OF = day("2025-07-01")
OTHER_LEASES = 200


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> list[str]:
    """Return two export paths: one with leases for company 1 only, and one that adds a much larger company 2."""
    export_paths = []
    for other_lease_count in (0, OTHER_LEASES):
        export = ExportBuilder(spark, tmp_path_factory.mktemp("companies"))
        export.tenant(1)
        for company_id in (1, 2):
            export.property(company_id, company_relation_id=company_id)
        for lease_id in range(3 + other_lease_count):
            property_id = 1 if lease_id < 3 else 2
            export.unit(lease_id, property_id=property_id, feed=None)
            export.add(
                "unit_status_feed",
                name=f"U{lease_id}",
                company_relation_id=property_id,
                status="active",
            )
            export.lease(lease_id, [lease_id], property_id=property_id)
            export.charge(
                lease_id,
                amount(100.0),
                amount(110.0, "2026-01-01"),
                lease=lease_id,
                unit=lease_id,
            )
            export.deposit(lease_id, lease_id=lease_id, unit_id=lease_id)
            export.sale(lease_id, "2025-06-01", 10.0)
        export_paths.append(export.write())
    return export_paths


@pytest.mark.parametrize(
    "report",
    [
        reports.RentRoll,
        reports.OccupiedArea,
        reports.MissingSales,
        reports.LeaseAbstract,
    ],
)
def test_other_companies_are_filtered_out_before_aggregation(spark, exports, report):
    scoped_report = report(
        Portfolio.from_export(spark, exports[1]), AS_OF, scope=Scope(1)
    )
    result_df = (
        scoped_report.charges()
        if report is reports.LeaseAbstract
        else scoped_report.lines()
    )
    assert {row.lease_id for row in result_df.collect()} == {0, 1, 2}
    assert max_shuffle_rows(result_df) < OTHER_LEASES / 10


def test_other_companies_do_not_affect_results_or_materialized_rows(
    spark, exports, tmp_path
):
    results, materialized_counts = [], []
    for index, export_path in enumerate(exports):
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set(SHARED_FOLDER_CONF_KEY, f"{tmp_path}/{index}")
        rent_roll = reports.RentRoll(
            Portfolio.from_export(session, export_path), AS_OF, scope=Scope(1)
        )
        results.append(
            collect_dicts(rent_roll.sections(["unit_rents", "summary"])["unit_rents"])
        )
        materialized_counts.append(
            session.read.parquet(f"{tmp_path}/{index}/*").count()
        )
    assert_same_rows(*results)
    assert materialized_counts == [6, 6]


def test_step_count_includes_lease_active_outside_scope(export):
    export.property(2, company_relation_id=2)
    export.unit(2, property_id=2)
    export.letting(1, amount(110.0, "2026-01-01"))
    export.lease(2, [2])
    export.charge(
        2, amount(1.0, "2026-01-01"), amount(2.0, "2027-01-01"), lease=2, unit=1
    )
    increases_df = reports.RentIncreases(
        export.portfolio(), AS_OF, scope=Scope(1)
    ).lines()
    assert collect_by_key(increases_df, "lease_id", "step_count") == {1: 2}
