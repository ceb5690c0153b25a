"""Tests for the CLI and the underlying report runner."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from leaseframe import Scope
from leaseframe.cli import build_parser, main
from leaseframe.folders import SHARED_FOLDER_CONF_KEY, Folder
from leaseframe.plans.report_run import run_report
from leaseframe.plans.snapshots import RentRollSnapshot
from leaseframe.reports import REPORTS, AnnualBudget, LeaseList
from leaseframe.sinks.publication import VersionedDataset
from tests.building import ExportBuilder, amount
from tests.comparing import collect_by_key, values


@pytest.fixture
def folders(export: ExportBuilder, tmp_path) -> list[str]:
    export.letting(1, amount(100.0))
    export.letting(2, amount(200.0), month_to_month=True)
    export.property(2, company_relation_id=2)
    export.unit(3, property_id=2)
    return ["--export", export.write(), "--output", str(tmp_path / "out")]


def test_report_writes_all_sections(spark, folders, tmp_path):
    main(
        [
            "report",
            "rent-roll",
            *folders,
            "--company",
            "1",
            "--as-of",
            "2025-07-01",
            "--month-to-month",
            "false",
        ]
    )
    sections = {
        path.name: spark.read.parquet(str(path))
        for path in (tmp_path / "out").glob("[!_]*")
    }
    assert set(sections) == {
        "detail",
        "summary",
        "property_totals",
        "key_figures",
        "unit_rents",
    }
    assert collect_by_key(sections["detail"], "unit_id", "annual_rent") == {
        1: 1200,
        2: None,
    }
    assert values(
        sections["key_figures"], "company_relation_id", "occupancy", "monthly_rent"
    ) == [(1, 0.5, 100)]


def test_empty_filter_list_matches_no_rows(spark, folders, tmp_path):
    main(
        [
            "report",
            "lease-list",
            *folders,
            "--company",
            "1",
            "--statuses",
            "--sections",
            "detail",
            "--format",
            "csv",
        ]
    )
    [file] = (tmp_path / "out").glob("*/*.csv")
    [header] = file.read_text().splitlines()
    assert "lease_name" in header.split(",")


def test_query_accepts_custom_as_of_date(spark, folders, tmp_path):
    main(["query", "future_rent_steps", *folders, "--as-of", "2019-06-30"])
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/result"), "lease_id", "step_amount"
    ) == {1: 100, 2: 200}


def test_roll_forward_writes_rent_roll_snapshot(spark, folders, tmp_path):
    main(["roll-forward", *folders])
    snapshot_df = RentRollSnapshot(Folder(spark, tmp_path / "out")).table.read()
    assert collect_by_key(snapshot_df, "lease_id", "annual_rent") == {1: 1200, 2: 2400}


def test_report_requires_company_and_valid_sections(
    spark, export, folders, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(["report", "rent-roll", *folders])
    assert "--company" in capsys.readouterr().err

    output = Folder(spark, tmp_path / "out")
    with pytest.raises(ValueError, match="needs a company"):
        run_report(LeaseList(export.portfolio()), output)
    with pytest.raises(ValueError, match="has the sections"):
        run_report(
            LeaseList(export.portfolio(), scope=Scope(1)), output, sections=["footer"]
        )
    assert not output.exists()


def test_csv_output_serializes_arrays_as_json(folders, tmp_path):
    main(
        [
            "report",
            "historical-lease-abstract",
            *folders,
            "--company",
            "1",
            "--format",
            "csv",
        ]
    )
    rows = [
        row
        for file in (tmp_path / "out").glob("*/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [json.loads(row["item_ids"]) for row in rows] == [["RENT"], ["RENT"]]


def test_company_pick_lists_respect_filters(spark, folders, tmp_path):
    main(["pick-lists", *folders, "--company", "1", "--property-names"])
    pick_lists_df = spark.read.parquet(f"{tmp_path}/out/pick_lists")
    assert collect_by_key(pick_lists_df, "list_name", "list_value") == {
        "entity": None,
        "property_type": None,
        "property": "P1",
    }


def test_resumed_report_reuses_as_of_date_and_rejects_changed_options(
    spark, folders, tmp_path
):
    command = ["report", "rent-roll", *folders, "--company", "1", "--sections"]
    main([*command, "unit_rents", "--as-of", "2019-06-30"])
    original_files = set((tmp_path / "out" / "unit_rents").iterdir())
    main([*command, "unit_rents", "key_figures"])
    assert set((tmp_path / "out" / "unit_rents").iterdir()) == original_files
    assert values(spark.read.parquet(f"{tmp_path}/out/key_figures"), "occupancy") == [0]
    with pytest.raises(ValueError, match="other choices"):
        main([*command, "summary", "--ignore-end-date"])


def test_failed_budget_export_completes_on_rerun(spark, folders, tmp_path, monkeypatch):
    command = ["budget-import", *folders, "--start", "2025-01-01"]
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        failing_exprs = ("company_relation_id", "lease_id / 0")
        patch.setattr(
            AnnualBudget,
            "import_rows",
            lambda _, lines: lines.selectExpr(*failing_exprs),
        )
        main(command)
    dataset = VersionedDataset(Folder(spark, tmp_path / "out"))
    assert dataset.latest() is None
    main(command)
    [file] = dataset.current().files("import", parts=[1])
    main(command)
    assert (
        dataset.current().files("import") == [file]
        and len(Path(file).read_text().splitlines()) == 3
    )


def test_command_cleans_up_intermediate_tables(spark, folders):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_CONF_KEY))
    paths_before = set(shared_dir.iterdir())
    main(
        [
            "report",
            "detailed-rent-roll",
            *folders,
            "--company",
            "1",
            "--sections",
            "charge_totals",
        ]
    )
    assert set(shared_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    "source", [[], ["--export", "a", "--views", "b"], ["--store", "a"]]
)
def test_command_requires_exactly_one_source_and_store_requires_company(source):
    with pytest.raises(SystemExit):
        main(["month-end", "--output", "unused", *source])


@pytest.mark.parametrize(
    "command",
    [
        *(f"report {name}" for name in REPORTS),
        "budget-import",
        "month-end",
        "intake",
        "pick-lists",
        "stream",
    ],
)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([*command.split(), "--help"])
    assert exc_info.value.code == 0
    assert "--export FOLDER" in capsys.readouterr().out
