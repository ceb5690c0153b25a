"""Tests that steps that explode or buffer rows use more partitions as input grows, without changing results."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from leaseframe import Portfolio
from leaseframe.billing.late_fees import late_fees
from leaseframe.billing.percentage_rent import percentage_rent_due
from leaseframe.billing.statement import build_operating_statement
from leaseframe.models.rollover import forecast_rollover
from leaseframe.operators.charges import annual_rents_on
from leaseframe.operators.sizing import ROWS_PER_TASK_KEY
from tests.building import amount, day
from tests.comparing import assert_same_rows, get_physical_plan, collect_dicts, values

LEASES = 200
ROWS_PER_TASK = 100


@pytest.fixture(scope="module")
def small_tasks(spark) -> SparkSession:
    """Return a session with a low rows-per-task limit, where AQE would otherwise coalesce each shuffle to one partition."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_KEY, ROWS_PER_TASK)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


def max_rows_per_task(df) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_annual_rents_for_many_dates_are_spread_across_partitions(small_tasks, export):
    rent_steps = (
        amount(100.0),
        amount(7.0, "2024-02-15", "One Time"),
        amount(110.0, "2024-07-01"),
    )
    for lease_id in range(LEASES):
        export.letting(lease_id, *rent_steps, amount(5.0, "2024-07-01", "Annually"))
    dates = [day(f"2024-{month:02d}-01") for month in range(1, 13)]
    rents_df = annual_rents_on(
        Portfolio.from_export(small_tasks, export.write()), dates
    )
    expected = list(enumerate([1200, 1200, 7, 1200, 1200, 1200] + [1325] * 6))
    assert sorted(values(rents_df, "position", "rent")) == sorted(expected * LEASES)
    assert max_rows_per_task(rents_df) < 3 * ROWS_PER_TASK


def test_forecast_repartitions_by_unit_before_replaying_history(
    small_tasks, export, monkeypatch
):
    for lease_id in range(10):
        export.letting(
            lease_id,
            amount(100.0),
            lease_start=day(f"202{lease_id % 4}-02-01"),
            lease_end=day("2024-06-01"),
        )
    export.unit(10)
    origin = day("2024-01-01")
    plans = []
    original_parquet = DataFrameWriter.parquet
    expected = collect_dicts(forecast_rollover(export.portfolio(), origin))
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_parquet(writer, path),
    )
    assert_same_rows(
        collect_dicts(
            forecast_rollover(
                Portfolio.from_export(small_tasks, export.write()), origin
            )
        ),
        expected,
    )
    shuffles = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Exchange hashpartitioning(unit_id" in line
    ]
    assert shuffles and not any("ahead" in line for line in shuffles)


def test_percentage_rent_is_spread_across_partitions(small_tasks, export):
    monthly_terms = {
        "item_id": "PCT",
        "overage_start_date": day("2024-01-01"),
        "months_frequency": 1,
    }
    for lease_id in range(LEASES):
        export.lease(lease_id, rent_percentages=[monthly_terms])
        export.add(
            "percentage_rent_tiers",
            lease_id=lease_id,
            item_id="PCT",
            breakpoint=1000.0,
            percentage=10.0,
        )
        for month in range(1, 13):
            export.sale(lease_id, f"2024-{month:02d}-15", 100.0)
    rent_due_df = percentage_rent_due(
        Portfolio.from_export(small_tasks, export.write())
    )
    assert (
        sorted(values(rent_due_df, "rent_due")) == [0] * 10 * LEASES + [10] * 2 * LEASES
    )
    assert max_rows_per_task(rent_due_df) < 3 * ROWS_PER_TASK


def test_operating_statement_late_fees_are_spread_across_partitions(
    small_tasks, export
):
    for lease_id in range(LEASES):
        export.lease(
            lease_id,
            late_charges=[
                {"id": lease_id, "steps": [{"id": lease_id, "flat_amount": 25.0}]}
            ],
        )
        for month in range(1, 7):
            due_date = day(f"2024-{month:02d}-01")
            export.add(
                "rent_invoices",
                id=10 * lease_id + month,
                lease_id=lease_id,
                due_date=due_date,
                amount=100.0,
            )
    portfolio = Portfolio.from_export(small_tasks, export.write())
    assert values(build_operating_statement(portfolio, 2024), "late_fees") == [
        25 * 6 * LEASES
    ]
    assert max_rows_per_task(late_fees(portfolio, day("2024-12-31"))) < ROWS_PER_TASK
