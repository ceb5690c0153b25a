"""Skew handling: a hot key holding a third of the rows is spread across tasks without losing rows."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseframe import Portfolio, reports
from leaseframe.operators.joins import (
    join_children,
    semi_join,
    pad_missing_keys,
    splittable_join,
)
from leaseframe.operators.ranking import with_row_number, with_running_totals
from leaseframe.operators.schedule import BillingProjection
from tests.building import amount, day
from tests.comparing import max_shuffle_rows, values

ROWS = 90_000
HOT_ROWS = ROWS // 3
KEYS = 1000
CHILDLESS_KEYS = 10


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Return a session with AQE size thresholds scaled down to kilobytes and otherwise default skew settings."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def children(cluster) -> DataFrame:
    df = cluster.range(0, ROWS, 1, 12)
    return df.selectExpr(
        "id", f"if(id % 3 = 0, 0, id % {KEYS}) AS key", "md5(string(id)) AS payload"
    )


@pytest.fixture
def parents(cluster) -> DataFrame:
    return cluster.range(KEYS + CHILDLESS_KEYS).selectExpr(
        "id AS key", f"id >= {KEYS} AS childless"
    )


def assert_no_skew(df: DataFrame, expected_count: int) -> None:
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    assert sum(partition_sizes.to_pylist()) == expected_count
    assert max(partition_sizes.to_pylist()) < HOT_ROWS / 3


def test_join_to_own_aggregate_splits_hot_key(children):
    assert_no_skew(
        splittable_join(children, children.groupBy("key").count(), ["key"]), ROWS
    )


def test_join_to_padded_children_splits_hot_key(parents, children):
    assert_no_skew(
        splittable_join(parents, pad_missing_keys(children, ["key"], parents), ["key"]),
        ROWS + CHILDLESS_KEYS,
    )


def test_join_children_splits_hot_key(parents, children):
    joined_df = join_children(
        parents, children, ["key"], childless=F.col("childless"), all_keys=parents
    )
    assert_no_skew(joined_df, ROWS + CHILDLESS_KEYS)


def test_early_semi_join_with_distinct_splits_hot_key(parents, children):
    assert_no_skew(semi_join(children.distinct(), parents, ["key"], early=True), ROWS)


def test_row_numbers_are_contiguous_across_range_partitions(cluster):
    df = cluster.range(0, 30_000, 1, 6).selectExpr("id", "nullif(id % 3, 0) AS company")
    row_numbers = values(
        with_row_number(df, "company", [F.desc("id")], "place"), "id", "place"
    )
    assert dict(row_numbers) == {
        row_id: 10_000 - row_id // 3 for row_id in range(30_000)
    }


def test_duplicate_amounts_are_aggregated_before_shuffle(cluster, export):
    start, non_hot_count = day("2025-01-01"), 2 * KEYS
    export.letting(0, *[amount(100.0)] * KEYS)
    for lease_id in range(1, 101):
        export.letting(lease_id, *[amount(50.0)] * (non_hot_count // 100))
    portfolio = Portfolio.from_export(cluster, export.write())
    cases = {
        "revenue": (BillingProjection(portfolio, start, start).monthly_revenue(), 5100),
        "month_1": (reports.AnnualBudget(portfolio, start).lines(), 5100),
        "amount": (
            reports.LeaseAbstract(portfolio, start).charges(),
            100 * KEYS + 50 * non_hot_count,
        ),
    }
    for column, (df, expected_total) in cases.items():
        assert sum(row[column] for row in df.collect()) == expected_total
        assert 0 < max_shuffle_rows(df) < KEYS / 3


def test_fan_out_joins_are_spread_across_partitions(cluster, export):
    as_of = day("2025-01-01")
    large_count = 1500
    small_count = 20
    export.letting(
        1,
        *(amount(float(price)) for price in range(small_count)),
        insurances=[{"id": n} for n in range(large_count)],
    )
    for deposit_id in range(large_count):
        export.deposit(deposit_id)
    for _ in range(small_count - 1):
        export.add("lease_units", lease_id=1, unit_id=1)
    session = cluster.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    portfolio = Portfolio.from_export(session, export.write())
    assert_no_skew(
        reports.DetailedRentRoll(portfolio, as_of).lines().select("amount"),
        large_count * small_count,
    )
    assert_no_skew(
        reports.ExpiringInsurance(
            portfolio, as_of, as_of, ignore_end_date=True
        ).lines(),
        large_count * small_count,
    )


def test_duplicate_amounts_are_expanded_across_partitions(cluster, export):
    export.letting(0, *[amount(100.0)] * HOT_ROWS)
    for lease_id in range(1, 101):
        export.letting(lease_id, *[amount(50.0)] * ((ROWS - HOT_ROWS) // 100))
    abstract = reports.LeaseAbstract(
        Portfolio.from_export(cluster, export.write()), day("2025-01-01")
    )
    rows = (
        abstract.charges()
        .select("lease_id", F.spark_partition_id().alias("task"))
        .toArrow()
    )
    hot_counts = Counter(
        row["task"] for row in rows.to_pylist() if row["lease_id"] == 0
    )
    assert (
        len(rows) == ROWS
        and hot_counts.total() == HOT_ROWS
        and max(hot_counts.values()) < HOT_ROWS / 10
    )


def test_running_totals_carry_across_range_partitions(children):
    totals_df = with_running_totals(
        children, "key", ["id"], {"line": F.lit(1), "total": F.col("id")}
    )
    assert_no_skew(totals_df, ROWS)
    hot_rows = values(totals_df.filter("key = 0").orderBy("id"), "id", "line", "total")
    ids = [row_id for row_id, _, _ in hot_rows]
    assert hot_rows == list(zip(ids, range(1, len(ids) + 1), accumulate(ids)))
