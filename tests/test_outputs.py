"""Outputs are written atomically, are never overwritten, and allow a failed job to resume."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leaseframe.folders import (
    SHARED_FOLDER_CONF_KEY,
    Folder,
    materialize,
    releasing_intermediates,
    get_shared_folder,
)
from leaseframe.plans.month_end import run_month_end
from leaseframe.plans.snapshots import RentRollSnapshot
from leaseframe.queries.rent_rolls import rent_roll_snapshot_merge
from leaseframe.reports import DepositRegister, RentRoll
from leaseframe.sinks.files import write_rows
from leaseframe.sinks.keyed_table import KeyedTable
from leaseframe.sinks.publication import VersionedDataset
from tests.building import amount, day, create_df
from tests.comparing import collect_by_key, values

AS_OF = day("2025-07-01")
CHANGES_SCHEMA = "id bigint, label string, is_removed boolean"


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert file.startswith(Path(spark.conf.get(SHARED_FOLDER_CONF_KEY)).as_uri())


def test_run_cleans_up_only_its_own_intermediates(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with pytest.raises(KeyError), releasing_intermediates(spark):
        [file] = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
        raise KeyError
    assert not Path(file.removeprefix("file://")).exists() and existing_df.count() == 3


def test_cluster_without_shared_folder_raises():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF_KEY):
        get_shared_folder(stub_session)


def test_write_rows_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_rows(spark.range(3), Folder(spark, tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_keyed_table_supports_upserts_deletes_and_time_travel(spark, tmp_path):
    table = KeyedTable(
        Folder(spark, tmp_path), "id bigint, label string", ["id"], snapshot_every=2
    )
    batches = [
        [(1, "a", False), (2, "b", False), (None, "c", False)],
        [(1, "d", False), (2, None, True)],
        [(None, "e", False)],
        [(2, "f", False), (1, None, True)],
    ]
    for batch_index, changes in enumerate(batches):
        assert table.commit(create_df(spark, CHANGES_SCHEMA, changes), batch_index * 10)

    assert not table.commit(
        create_df(spark, CHANGES_SCHEMA, [(9, "replayed", False)]), 30
    )
    with pytest.raises(ValueError, match="older"):
        table.commit(create_df(spark, CHANGES_SCHEMA, []), 25)
    assert collect_by_key(table.read(), "id", "label") == {2: "f", None: "e"}
    assert collect_by_key(table.read(10), "id", "label") == {1: "d", None: "c"}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_snapshot_merge_is_atomic_and_idempotent(spark, export, tmp_path):
    export.letting(1, amount(100.0))
    export.letting(2, amount(100.0), amount(110.0, "2025-03-01"))
    export.letting(3, amount(100.0), lease_end=day("2025-03-01"))
    export.letting(4, amount(100.0), lease_start=day("2025-03-01"))
    portfolio = export.portfolio()
    snapshot = RentRollSnapshot(Folder(spark, tmp_path / "roll"))
    snapshot.merge(RentRoll(portfolio, day("2025-01-01")))

    with pytest.raises(PySparkException):
        snapshot.table.commit(
            snapshot.table.read().withColumn("annual_rent", F.col("annual_rent") / 0),
            version=2,
        )
    assert collect_by_key(snapshot.table.read(), "lease_id", "annual_rent") == {
        1: 1200,
        2: 1200,
        3: 1200,
    }

    rent_roll = RentRoll(portfolio, AS_OF)
    assert collect_by_key(snapshot.merge(rent_roll), "lease_id", "change") == {
        1: "unchanged",
        2: "changed",
        3: "ended",
        4: "added",
    }
    assert collect_by_key(
        snapshot.merge(rent_roll), "lease_id", "new_rent", "change"
    ) == {
        1: (1200, "unchanged"),
        2: (1320, "unchanged"),
        4: (1200, "unchanged"),
    }


def test_failed_month_end_resumes_without_rewriting_completed_reports(
    spark, export, tmp_path, monkeypatch
):
    for lease_id in (10, 1, 9):
        export.letting(lease_id, amount(100.0), lease_end=day("2027-01-31"))
    export.deposit(1)
    export_dir = export.write()
    output_dir = tmp_path / "pack"

    failing_df = (
        DepositRegister(export.portfolio())
        .lines()
        .withColumn("balance", F.col("balance") / 0)
    )
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(DepositRegister, "lines", lambda report: failing_df)
        run_month_end(spark, export_dir, str(output_dir), AS_OF)
    completed_files = set(output_dir.glob("*_report/**/*.parquet"))
    month_end_dataset, deposit_dataset = (
        VersionedDataset(Folder(spark, path))
        for path in (output_dir, output_dir / "deposit_report")
    )
    assert (
        completed_files
        and month_end_dataset.latest() is None
        and deposit_dataset.latest() is None
    )

    expected = {
        "summarized_rent_roll_report": (1, 3),
        "occupied_area_report": (1, 3),
        "projected_revenue_5y_report": (1, 3),
        "lease_expiration_report": (1, 3),
        "deposit_report": (1, 1),
    }
    for _ in range(2):
        counts_df = run_month_end(spark, export_dir, str(output_dir), AS_OF)
        assert (
            collect_by_key(counts_df, "report", "company_relation_id", "row_count")
            == expected
        )
    assert (
        set(output_dir.glob("*_report/**/*.parquet"))
        - set(output_dir.glob("deposit_report/**/*.parquet"))
        == completed_files
    )

    files = month_end_dataset.current().files("occupied_area_report", parts=[1])
    assert [
        name for file in files for name in pq.read_table(file)["unit_name"].to_pylist()
    ] == ["U1", "U9", "U10"]
    with pytest.raises(ValueError, match="as of 2025-07-01"):
        run_month_end(spark, export_dir, str(output_dir), day("2025-08-01"))


def test_snapshot_query_is_idempotent(spark, export, tmp_path):
    export.letting(1, amount(100.0), amount(110.0, "2025-03-01"))
    export_dir = export.write()
    table_dir = tmp_path / "roll"
    for _ in range(2):
        changes_df = rent_roll_snapshot_merge(spark, export_dir, output=str(table_dir))
        assert collect_by_key(changes_df, "lease_id", "old_rent", "new_rent") == {
            1: (1200, 1320)
        }
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in table_dir.glob("*/*.parquet")
            )
            == 2
        )


def test_month_end_file_count_does_not_grow_with_company_count(spark, export, tmp_path):
    company_ids = range(2, 42)
    for company_id in company_ids:
        export.property(company_id, company_relation_id=company_id)
        export.unit(company_id, feed=None, property_id=company_id)
        export.add(
            "unit_status_feed",
            name=f"U{company_id}",
            company_relation_id=company_id,
            status="active",
        )
    report_name = "summarized_rent_roll_report"
    counts_df = run_month_end(spark, export.write(), str(tmp_path / "pack"), AS_OF)
    row_counts = collect_by_key(
        counts_df.filter(F.col("report") == report_name),
        "company_relation_id",
        "row_count",
    )
    version = VersionedDataset(Folder(spark, tmp_path / "pack")).current()
    assert (
        row_counts == dict.fromkeys(company_ids, 1)
        and len(version.files(report_name)) <= 8
    )
    assert values(
        version.read(report_name, parts=[7]), "company_relation_id", "unit_name"
    ) == [(7, "U7")]
