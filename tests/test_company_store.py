"""Test that a company's partition yields the same reports as the full export, reading only its own files."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from leaseframe import Portfolio, Scope, reports
from leaseframe.cli import main
from leaseframe.folders import Folder
from leaseframe.plans.calendar import DEFAULT_CALENDAR
from leaseframe.plans.report_run import find_largest_company
from leaseframe.queries.rent_rolls import scoped_report_run
from leaseframe.session import run_concurrently
from leaseframe.sources.company_store import CompanyStore
from leaseframe.sources.schemas import SCHEMAS
from tests.building import DELETED_AT, amount
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_dicts,
    run_reference_query,
    values,
)

AS_OF = DEFAULT_CALENDAR.as_of


@pytest.fixture(scope="module")
def store(spark, rough_export, tmp_path_factory) -> CompanyStore:
    store = CompanyStore(Folder(spark, tmp_path_factory.mktemp("store")))
    store.build(Portfolio.from_export(spark, rough_export))
    return store


@pytest.fixture(scope="module")
def company(spark, rough_export) -> int:
    return find_largest_company(Portfolio.from_export(spark, rough_export))


def test_scoped_run_matches_reference_and_reads_only_company_partition(
    spark, rough_export, store, company
):
    company_portfolio = store.portfolio(company)
    assert_same_rows(
        collect_dicts(scoped_report_run(spark, company_portfolio)),
        run_reference_query(rough_export, "scoped_report_run"),
    )
    for table in SCHEMAS:
        files = company_portfolio.raw(table).inputFiles()
        assert files and all(f"/{table}/share={company}/" in file for file in files)


def test_reports_with_cross_company_references_match_full_export(
    spark, rough_export, store, company
):
    sections = [
        (partial(reports.RentRoll, as_of=AS_OF), "lines"),
        (partial(reports.ExtendedLeaseAbstract, as_of=AS_OF), "documents"),
        (partial(reports.BillingRun, as_of=AS_OF), "arrears"),
        (reports.DepositRegister, "lines"),
    ]
    portfolios = store.portfolio(company), Portfolio.from_export(spark, rough_export)
    jobs = [
        getattr(report(portfolio, scope=Scope(company)), name)
        for report, name in sections
        for portfolio in portfolios
    ]
    results = run_concurrently(spark, lambda job: collect_dicts(job()), jobs)
    for store_rows, export_rows in zip(results[::2], results[1::2]):
        assert export_rows
        assert_same_rows(store_rows, export_rows)


def test_partitions_include_one_hop_references_and_survive_failed_rebuild(
    spark, export, tmp_path
):
    for entity_id in (2, 3):
        export.property(entity_id, company_relation_id=entity_id)
        export.unit(entity_id, property_id=entity_id)
    export.letting(1, amount(100.0), amount(100.0))
    export.add("lease_units", lease_id=1, unit_id=2, deleted_at=DELETED_AT)
    export.lease(3, [3], property_id=3, primary_tenant_id=None)
    export.charge(4, amount(7.0), lease=404, unit=3)
    export.charge(5, amount(9.0), lease=None, unit=None)
    export.deposit(1, lease_id=3, unit_id=3, tenant_id=None)
    export.invoice(1)
    store_dir = str(tmp_path / "store")
    main(["company-store", "--export", export.write(), "--output", store_dir])
    store = CompanyStore(Folder(spark, store_dir))

    expected = {
        "properties": {1: 2, 2: 2, 3: 1},
        "units": {1: 2, 2: 2, 3: 1},
        "unit_status_feed": {1: 3},
        "tenants": {1: 1, 2: 1},
        "leases": {1: 1, 2: 1, 3: 1},
        "lease_units": {1: 2, 2: 2, 3: 1},
        "lease_recurring_charges": {1: 1, 2: 1, 3: 1, None: 1},
        "lease_recurring_charge_amounts": {1: 2, 2: 2, 3: 1, None: 1},
        "lease_deposits": {3: 1},
        "invoice_ledger": {1: 1, 2: 1, 3: 1},
    }
    export.sale(1, "2025-01-01", 5.0)
    updated_portfolio = export.portfolio()
    failing_tables = {
        "sales_entry": updated_portfolio.raw("sales_entry").withColumn(
            "sales_volume", F.col("sales_volume") / 0
        )
    }
    with pytest.raises(PySparkException):
        store.build(
            Portfolio(
                lambda table: failing_tables.get(
                    table, updated_portfolio.raw(table).filter("false")
                )
            )
        )
    counts = {
        (table, company_id): count
        for company_id, table, count in store.row_counts().collect()
    }
    assert counts == {
        (table, company_id): count
        for table, by_company in expected.items()
        for company_id, count in by_company.items()
    }
    assert (
        values(store.portfolio(None).amounts, "amount") == [9]
        and store.portfolio(404).leases.collect() == []
    )

    options = ["--company", "1", "--as-of", str(AS_OF), "--sections", "unit_rents"]
    main(
        [
            "report",
            "rent-roll",
            "--store",
            store_dir,
            "--output",
            str(tmp_path / "roll"),
            *options,
        ]
    )
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/roll/unit_rents"), "unit_id", "annual_rent"
    ) == {1: 1200}


def test_small_partition_is_a_single_file_with_unchanged_values(
    spark, rough_export, store, company
):
    counts = collect_dicts(store.row_counts())
    assert_same_rows(counts, run_reference_query(rough_export, "company_store_build"))
    lease_counts = {
        row["company_relation_id"]: row["row_count"]
        for row in counts
        if row["table_name"] == "leases"
    }
    small_company = max(lease_counts.keys() - {company, None}, key=lease_counts.get)
    table_counts = {
        row["table_name"]: row["row_count"]
        for row in counts
        if row["company_relation_id"] == small_company
    }
    company_portfolio = store.portfolio(small_company)
    full_portfolio = Portfolio.from_export(spark, rough_export)
    [file] = {
        file for table in SCHEMAS for file in company_portfolio.raw(table).inputFiles()
    }
    assert f"/share={small_company}/" in file and spark.read.parquet(
        file
    ).count() == sum(table_counts.values())
    for table in SCHEMAS:
        rows = company_portfolio.raw(table).collect()
        assert (
            len(rows) == table_counts[table]
            and company_portfolio.raw(table).dtypes == full_portfolio.raw(table).dtypes
        )
        assert set(map(repr, rows)) <= set(
            map(repr, full_portfolio.raw(table).collect())
        )


def test_build_cleans_up_shuffle_files_and_restores_spark_conf(spark, export, tmp_path):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    export.letting(1, amount(100.0))
    portfolio = export.portfolio()
    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    CompanyStore(Folder(spark, tmp_path / "store")).build(portfolio)
    assert list_shuffle_files() <= files_before and spark.conf.getAll == conf_before


def test_each_table_is_joined_once_with_duplicate_ids_and_null_keys(
    spark, export, tmp_path, monkeypatch
):
    export.letting(1, amount(100.0))
    for add_duplicate in (export.property, export.lease, export.charge):
        add_duplicate(1)
    export.property(2, company_relation_id=2)
    export.unit(2, property_id=2)
    export.lease(2, [2], property_id=2)
    export.lease(None, [None])
    export.add("operating_expenses", id=1, property_id=1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    intermediate_plans = []
    publish_plans = []
    original_parquet = DataFrameWriter.parquet
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: intermediate_plans.append(get_physical_plan(writer._df))
        or original_parquet(writer, path),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, path: publish_plans.append(get_physical_plan(writer._df))
        or original_save(writer, path),
    )
    store = CompanyStore(Folder(session, tmp_path / "store"))
    store.build(Portfolio.from_export(session, export.write()))

    expected = {
        "properties": {1: 2, 2: 1},
        "units": {1: 1, 2: 1},
        "unit_status_feed": {1: 2},
        "tenants": {1: 1, 2: 1},
        "leases": {1: 2, 2: 1, None: 1},
        "lease_units": {1: 1, 2: 1, None: 1},
        "lease_recurring_charges": {1: 2},
        "lease_recurring_charge_amounts": {1: 2},
        "operating_expenses": {1: 2},
    }
    counts = {
        (table, company_id): count
        for company_id, table, count in store.row_counts().collect()
    }
    assert counts == {
        (table, company_id): count
        for table, by_company in expected.items()
        for company_id, count in by_company.items()
    }
    scan_counts = Counter(
        re.findall(
            r"/export/(\w+)\.parquet", "".join(intermediate_plans + publish_plans)
        )
    )
    assert (
        scan_counts.pop("leases") <= 3
        and scan_counts.pop("properties") <= 5
        and max(scan_counts.values()) <= 2
    )
    pruned_scans = re.findall(
        r"PartitionFilters: \[[^]]*share_is_large", "".join(publish_plans)
    )
    assert len(pruned_scans) == 2 * len(expected.keys() - {"leases"})


def test_large_partitions_are_counted_from_parquet_footers(
    spark, rough_export, store, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet
    conf_before = spark.conf.getAll
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_parquet(writer, path),
    )
    assert_same_rows(
        collect_dicts(store.row_counts()),
        run_reference_query(rough_export, "company_store_build"),
    )
    assert (
        "".join(plans).count("PushedAggregation: [COUNT(*)]") == len(SCHEMAS)
        and spark.conf.getAll == conf_before
    )


def test_link_tables_use_single_join_with_null_ids_and_duplicate_unit(
    spark, export, tmp_path, monkeypatch
):
    export.property(2, company_relation_id=2)
    export.letting(1)
    export.unit(2, property_id=2, feed=None)
    export.unit(3, feed=None)
    export.unit(3, property_id=2, feed=None)
    for option_id, (lease_id, unit_id) in enumerate(
        [(1, None), (None, 2), (None, None), (404, 2), (404, 404), (None, 3)]
    ):
        export.add("lease_options", id=option_id, lease_id=lease_id, unit_id=unit_id)
    session = spark.newSession()
    plans = []
    original_parquet = DataFrameWriter.parquet
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_parquet(writer, path),
    )
    store = CompanyStore(Folder(session, tmp_path / "store"))
    store.build(Portfolio.from_export(session, export.write()))

    option_ids = {
        company_id: sorted(
            values(store.portfolio(company_id).raw("lease_options"), "id")
        )
        for company_id in (1, 2, None)
    }
    assert option_ids == {1: [0, 5], 2: [1, 3, 5], None: [2, 4]}
    [plan] = [
        plan
        for plan in plans
        if "/lease_options.parquet" in plan and "share_is_large" in plan
    ]
    assert plan.count("Join ") == 1
