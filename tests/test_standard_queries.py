"""Tests that each standard query with reference SQL matches its results exactly and has a scalable physical plan."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from leaseframe import Portfolio, queries, reports
from leaseframe.analytics.audits import find_integrity_violations
from leaseframe.plans.calendar import DEFAULT_CALENDAR
from leaseframe.queries.statements import list_sql_queries
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    run_reference_query,
)

# Matches joins without join keys, Python or pandas UDFs, and single-partition sorts.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def results(request, spark, rough_export) -> Iterator[dict[str, Future]]:
    """Yield each selected query's rows and plan as a future. Queries run concurrently, as a small one uses only one core."""

    def run_query(name: str) -> tuple[list[dict], str]:
        result_df = queries.get_query_registry()[name](spark, rough_export)
        return collect_dicts(result_df), get_physical_plan(result_df)

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(results, rough_export, name):
    expected = run_reference_query(rough_export, name)
    assert expected, "the export gives this query nothing to return"
    rows, plan = results[name].result()
    assert_same_rows(rows, expected)
    assert not _UNSCALABLE_PLAN_PATTERN.search(plan)


def test_materialized_results_have_scalable_plans(spark, rough_export):
    portfolio = Portfolio.from_export(spark, rough_export)
    result_dfs = [
        reports.ExtendedLeaseAbstract(portfolio, DEFAULT_CALENDAR.as_of).documents(),
        reports.AnnualBudget(portfolio, DEFAULT_CALENDAR.as_of).lines(),
        find_integrity_violations(portfolio),
    ]
    assert not any(
        _UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df)) for df in result_dfs
    )


def test_docs_catalog_lists_every_query():
    catalog = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", catalog, re.MULTILINE)) == sorted(
        queries.get_query_registry()
    )
