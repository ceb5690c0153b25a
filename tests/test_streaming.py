"""Tests that streaming results match batch results regardless of arrival order and restarts."""

from pathlib import Path

import pytest

from leaseframe.session import STATE_STORE_SETTING
from leaseframe.streaming.charges import LatestAmountStream
from leaseframe.streaming.deposits import DepositCollectionsStream
from leaseframe.streaming.sales import MonthlySalesStream
from tests.building import amount, day
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    run_reference_query,
)

AS_OF = day("2025-07-01")


def remove_batch_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between the table write and the checkpoint commit."""
    for commit_file in (output_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def test_single_file_table_can_be_streamed(spark, sample_export, tmp_path):
    totals_df = MonthlySalesStream(spark, sample_export, str(tmp_path)).catch_up()
    assert_same_rows(
        collect_dicts(totals_df),
        run_reference_query(sample_export, "stream_monthly_sales"),
    )


def test_late_arriving_sale_updates_only_its_month(spark, export, tmp_path):
    export.sale(1, "2023-01-20", 100.0)
    export.sale(1, "2025-06-10", 7.0)
    stream = MonthlySalesStream(spark, export.write(), str(tmp_path / "sales"))
    stream.catch_up()
    remove_batch_commit(tmp_path / "sales", 0)

    export.sale(1, "2023-01-05", 0.1)
    export.sale(1, "2023-01-06", None)
    export.write()
    assert collect_by_key(
        stream.catch_up(), "month", "entries", "sales_total", "last_sale"
    ) == {
        day("2023-01-01"): (3, 100.1, day("2023-01-20")),
        day("2025-06-01"): (1, 7, day("2025-06-10")),
    }
    assert (
        spark.read.parquet(
            str(max((tmp_path / "sales" / "table").glob("changes-*")))
        ).count()
        == 1
    )


def test_backdated_amount_does_not_overwrite_newer_amount(spark, export, tmp_path):
    export.charge(1, amount(200.0, "2025-01-01"))
    export.charge(2, amount(10.0, "2025-01-01", "Weekly"))
    export.write()
    export.charge(
        1,
        amount(900.0, "2024-01-01"),
        amount(300.0, "2025-07-02"),
        amount(5.0, "2025-06-15", "One Time"),
    )
    export.charge(
        2, amount(10.0, "2025-01-01", "Monthly"), amount(9.0, "2025-01-01", "Annually")
    )
    stream = LatestAmountStream(
        spark, export.write(), str(tmp_path / "amounts"), AS_OF, files_per_batch=1
    )

    assert collect_by_key(stream.catch_up(), "charge_id", "amount", "frequency") == {
        1: (200, "Monthly"),
        2: (10, "Monthly"),
    }
    assert stream.table.versions() == [0, 1]
    with pytest.raises(ValueError, match="as of 2025-07-01"):
        LatestAmountStream(spark, stream.export, stream.output.path, day("2025-08-01"))


def test_invoices_are_deduplicated_across_batches_and_replays(spark, export, tmp_path):
    export.lease(1)
    export.invoice(1, original_amount=100.0)
    export.invoice(1, original_amount=100.0)
    export.invoice(2, original_amount=40.0, lease_id=404)
    stream = DepositCollectionsStream(spark, export.write(), str(tmp_path / "deposits"))
    stream.catch_up()
    remove_batch_commit(tmp_path / "deposits", 0)

    export.invoice(1, original_amount=100.0)
    export.invoice(3, original_amount=0.25)
    export.invoice(4, original_amount=999.0, is_reversed=True)
    export.write()
    totals = collect_by_key(
        stream.catch_up(),
        "property_id",
        "invoices",
        "reversed_invoices",
        "billed",
        "paid",
    )
    assert totals == {1: (3, 1, 100.25, 0), None: (1, 0, 40, 0)}


def test_resuming_table_without_checkpoint_raises(spark, export, tmp_path):
    stream = MonthlySalesStream(spark, export.write(), str(tmp_path / "sales"))
    stream.table.commit(stream.table.read(), version=0)
    with pytest.raises(FileNotFoundError, match="cannot be continued"):
        stream.start()


def test_uses_rocksdb_state_store_in_any_session_and_keeps_cent_precision(
    spark, export, tmp_path
):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_SETTING)
    for sales_amount in (4e14, 0.01, -4e14):
        export.sale(1, "2025-01-20", sales_amount)
    totals_df = MonthlySalesStream(
        session, export.write(), str(tmp_path / "sales")
    ).catch_up()
    assert collect_by_key(totals_df, "lease_id", "sales_total") == {1: 0.01}
    assert (
        "RocksDB" in (tmp_path / "sales" / "checkpoint" / "offsets" / "0").read_text()
    )
    assert session.conf.get(STATE_STORE_SETTING, None) is None
