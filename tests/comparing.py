"""Helpers for comparing Spark results with DuckDB results, or with each other, ignoring row order."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from leaseframe.queries.statements import statement
from leaseframe.sources.schemas import SCHEMAS


def run_duckdb_sql(export_path: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables of an export and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(export_path) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_query(export_path: str, name: str) -> list[dict]:
    """Run one of the library's named SQL statements in DuckDB and return its rows."""
    return run_duckdb_sql(export_path, statement(name))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as plain dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as scalars for one column or tuples for several."""
    return [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect the given columns, as in `values`, into a dict indexed by `key`, which must be unique."""
    rows = values(df, key, *columns)
    rows_by_key = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats in {rows}"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_and_scans(
    spark: SparkSession, build_df: Callable[[SparkSession], DataFrame], monkeypatch
) -> tuple[int, int]:
    """Count the shuffles and file scans for a result and its intermediate writes, with auto-broadcast disabled."""
    session = spark.newSession()
    plans = []
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: plans.append(get_physical_plan(writer._df))
            or original_write(writer, path),
        )
        plans.append(get_physical_plan(build_df(session)))
    return sum(plan.count("- Exchange ") for plan in plans), sum(
        plan.count("FileScan ") for plan in plans
    )


def max_shuffle_rows(df: DataFrame) -> int:
    """Return the largest row count written by a single shuffle. The DataFrame must already have been collected."""
    return max(_shuffle_sizes(df))


def count_shuffled_rows(build_df: Callable[[], DataFrame], monkeypatch) -> int:
    """Count the rows written by all shuffles for a result and its intermediate writes."""
    dfs, original_write = [], DataFrameWriter.parquet
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: dfs.append(writer._df) or original_write(writer, path),
        )
        dfs.append(build_df())
    for df in dfs:
        df.collect()
    return sum(sum(_shuffle_sizes(df)) for df in dfs)


def _shuffle_sizes(df: DataFrame) -> list[int]:
    def walk_plan(node) -> list[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return walk_plan(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        children = node.children()
        return [
            rows_written,
            *(
                size
                for i in range(children.size())
                for size in walk_plan(children.apply(i))
            ),
        ]

    return walk_plan(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both have the same columns and rows, ignoring row order and floating-point summation error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _values_match(
            got, wanted
        ), f"{len(actual)} rows for {len(expected)}:\n got {got}\n not {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and _values_match(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-7)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row: dict) -> tuple:
    """Sort by exact values first, so floating-point error only affects the order of otherwise equal rows."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        (value is None, round(value, 5) if isinstance(value, float) else 0)
        for value in row.values()
    ]
