"""Tests for bucketed source tables and staging views in the catalog, including cross-session reads."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from leaseframe import Portfolio, reports
from leaseframe.cli import main
from leaseframe.folders import Folder
from leaseframe.functions.columns import get_scalar_columns
from leaseframe.plans.calendar import DEFAULT_CALENDAR
from leaseframe.session import run_concurrently
from leaseframe.sources.catalog import BUCKET_KEYS, ReportingSchema, SourceSchema
from leaseframe.sources.staging import VIEWS
from tests.building import amount
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    count_shuffles_and_scans,
    get_physical_plan,
    collect_dicts,
    run_reference_query,
)
from tests.flattening import flat_table

AS_OF = DEFAULT_CALENDAR.as_of


@pytest.fixture(scope="module")
def sources(spark, rough_export, tmp_path_factory) -> SourceSchema:
    output_dir = str(tmp_path_factory.mktemp("tables"))
    main(
        [
            "load-catalog",
            "--export",
            rough_export,
            "--output",
            output_dir,
            "--into",
            "leasing",
            "--buckets",
            "8",
        ]
    )
    return SourceSchema(spark, "leasing")


def assert_views_equal(
    session: SparkSession, schema: str, portfolio: Portfolio
) -> None:
    def assert_view_matches(name: str) -> None:
        actual_df = session.sql(f"SELECT * FROM {schema}.{name}")
        expected_df = portfolio.staging.view(name)
        expected_df = expected_df.select(*get_scalar_columns(expected_df))
        assert actual_df.dtypes == expected_df.dtypes
        assert sorted(map(repr, actual_df.collect())) == sorted(
            map(repr, expected_df.collect())
        )

    run_concurrently(session, assert_view_matches, VIEWS)


def test_published_views_support_sql_and_reports_in_another_session(
    spark, rough_export, sources
):
    publisher = spark.newSession()
    reader = spark.newSession()
    for _ in range(2):
        ReportingSchema(publisher).publish(SourceSchema(publisher, sources.name))
    assert {
        table.name: table.tableType for table in reader.catalog.listTables("reporting")
    } == dict.fromkeys(VIEWS, "VIEW")
    assert_views_equal(reader, "reporting", Portfolio.from_export(spark, rough_export))

    portfolio = ReportingSchema(reader).portfolio()
    rent_roll_df = reports.RentRoll(portfolio, AS_OF).annual_charges()
    assert_same_rows(
        collect_dicts(rent_roll_df), run_reference_query(rough_export, "rent_roll")
    )
    expected = run_reference_query(rough_export, "cpi_adjustment_report")
    assert_same_rows(
        collect_dicts(
            reports.CpiAdjustments(portfolio, AS_OF).lines().select(*expected[0])
        ),
        expected,
    )
    with pytest.raises(LookupError, match="invoice_ledger"):
        portfolio.raw("invoice_ledger")


def test_views_over_flat_tables_reflect_later_inserts(spark, sample_exports, tmp_path):
    portfolio = Portfolio.from_export(spark, str(sample_exports / "sf0.001"))
    tables = {
        name.removeprefix("stg_"): flat_table(portfolio, name.removeprefix("stg_"))
        for name in VIEWS
    }
    tenants_df = tables.pop("tenants")
    spark.sql("CREATE SCHEMA application")
    run_concurrently(
        spark,
        lambda table: tables[table].write.saveAsTable(f"application.{table}"),
        tables,
    )
    command = [
        "publish-views",
        "--schema",
        "application",
        "--flat",
        "--into",
        "flat_views",
    ]
    with pytest.raises(AnalysisException, match="tenants"):
        main(command)
    assert not spark.catalog.databaseExists("flat_views")

    tenants_df.limit(0).write.saveAsTable("application.tenants")
    main(command)
    reader = ReportingSchema(spark.newSession(), "flat_views")
    assert reader.view("stg_tenants").count() == 0
    tenants_df.write.insertInto("application.tenants")
    assert reader.view("stg_tenants").count() == portfolio.tenants.count()
    assert_views_equal(reader.spark, "flat_views", portfolio)


def test_bucketing_preserves_detailed_rent_roll_and_reduces_shuffles(
    spark, rough_export, sources, monkeypatch
):
    expected = run_reference_query(rough_export, "detailed_rent_roll_report")

    def build_rent_roll(portfolio: Portfolio):
        return reports.DetailedRentRoll(portfolio, AS_OF).detail().select(*expected[0])

    assert_same_rows(collect_dicts(build_rent_roll(sources.portfolio())), expected)
    unbucketed_counts = count_shuffles_and_scans(
        spark,
        lambda session: build_rent_roll(Portfolio.from_export(session, rough_export)),
        monkeypatch,
    )
    bucketed_counts = count_shuffles_and_scans(
        spark,
        lambda session: build_rent_roll(
            SourceSchema(session, sources.name).portfolio()
        ),
        monkeypatch,
    )
    assert (unbucketed_counts, bucketed_counts) == ((33, 13), (21, 14))


def test_charges_and_amounts_join_without_a_shuffle(spark, sources):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    portfolio = SourceSchema(session, sources.name).portfolio()
    assert portfolio.bucketed == set(BUCKET_KEYS)
    assert "Exchange" not in get_physical_plan(
        portfolio.charges.join(portfolio.amounts, "charge_id")
    )


def test_skewed_table_is_not_bucketed_and_load_is_idempotent(spark, export, tmp_path):
    export.letting(0, *[amount(100.0)] * 50)
    for lease_id in range(1, 101):
        export.letting(lease_id, amount(1.0))
    schema = SourceSchema(spark, "skewed")
    portfolio = export.portfolio()
    for _ in range(2):
        schema.load(
            portfolio, Folder(spark, tmp_path / "tables"), buckets=4, least_hot_rows=20
        )
    assert set(BUCKET_KEYS) - schema.portfolio().bucketed == {
        "lease_recurring_charge_amounts"
    }
    assert schema.portfolio().amounts.count() == 150

    options = ["--company", "1", "--as-of", str(AS_OF), "--sections", "key_figures"]
    main(
        [
            "report",
            "rent-roll",
            "--schema",
            "skewed",
            "--output",
            str(tmp_path / "roll"),
            *options,
        ]
    )
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/roll/key_figures"), "units", "monthly_rent"
    ) == {101: 200}
