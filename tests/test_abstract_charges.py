"""Test the lease abstract's charge history for edge-case correctness and shuffle volume."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from leaseframe import Portfolio
from leaseframe.reports import LeaseAbstract
from tests.building import amount, day
from tests.comparing import collect_by_key, count_shuffled_rows, values

AS_OF = day("2025-07-01")


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def load_charge_history(session: SparkSession, export_dir: str) -> DataFrame:
    return LeaseAbstract(Portfolio.from_export(session, export_dir), AS_OF).charges()


def test_amounts_are_shuffled_once_for_join_to_charges(cluster, export, monkeypatch):
    num_amounts = 1000
    export.letting(1, amount(100.0))
    export.letting(
        2, *(amount(float(price)) for price in range(num_amounts)), status="canceled"
    )
    export_dir = export.write()
    assert values(load_charge_history(cluster, export_dir), "amount") == [100]
    # The bound allows for one additional shuffle that counts duplicate amounts.
    assert (
        count_shuffled_rows(
            lambda: load_charge_history(cluster, export_dir), monkeypatch
        )
        < 2.5 * num_amounts
    )


def test_output_rows_for_regular_charges_are_not_reshuffled(
    cluster, export, monkeypatch
):
    num_amounts = 1000
    export.letting(1, *(amount(float(price)) for price in range(num_amounts)))
    export.add("lease_units", lease_id=1, unit_id=1)
    export_dir = export.write()
    assert Counter(
        values(load_charge_history(cluster, export_dir), "amount")
    ) == dict.fromkeys(range(num_amounts), 2)
    assert (
        count_shuffled_rows(
            lambda: load_charge_history(cluster, export_dir), monkeypatch
        )
        < 2.5 * num_amounts
    )


def test_finds_uncharged_units_without_rescanning_leases_units_or_charges(
    cluster, export
):
    export.letting(1, amount(100.0))
    export.unit(2)
    export.lease(2, [2])
    export_dir = export.write()
    history_df = load_charge_history(cluster, export_dir)
    assert collect_by_key(history_df, "unit_id", "amount") == {1: 100, 2: None}
    scanned_tables = {
        Path(file).parent.name for file in history_df.inputFiles() if export_dir in file
    }
    assert scanned_tables == {"lease_recurring_charge_amounts.parquet"}


def test_preserves_rows_with_null_keys_duplicate_ids_and_missing_children(
    cluster, export
):
    dated_amounts = [
        amount(1.0),
        amount(2.0, "2024-01-01"),
        amount(2.0, "2024-01-01"),
        amount(3.0, "2026-01-01"),
    ]
    export.letting(1, *dated_amounts, amount(4.0, effective_date=None))
    export.add("lease_units", lease_id=1, unit_id=1)
    export.letting(2, amount(5.0))
    export.charge(2, lease=2, unit=2)
    export.letting(3)
    for record_id in (4, 5):
        export.unit(record_id)
        export.lease(record_id, [record_id, None])
    export.charge(None, amount(6.0), lease=5, unit=5)
    export.charge(6, amount(7.0), lease=4, unit=None)
    rows = values(
        load_charge_history(cluster, export.write()),
        "lease_id",
        "charge_id",
        "amount",
        "charge_status",
    )
    assert Counter(rows) == {
        (1, 1, 1.0, "Historical"): 2,
        (1, 1, 2.0, "Current"): 4,
        (1, 1, 3.0, "Future"): 2,
        (1, 1, 4.0, None): 2,
        (2, 2, 5.0, "Current"): 2,
        (3, 3, None, None): 1,
        (4, None, None, None): 1,
    }
