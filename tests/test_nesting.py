"""Tests for nested documents: array ordering, and the shuffles and scans needed to build them."""

from leaseframe import Portfolio, reports
from leaseframe.operators.nesting import NestedListSpec, nest_children
from leaseframe.plans.calendar import DEFAULT_CALENDAR
from tests.building import amount, create_df
from tests.comparing import collect_by_key, max_shuffle_rows, count_shuffles_and_scans


def test_nest_children_sorts_nulls_last_and_drops_orphans(spark):
    parents_df = create_df(spark, "id int, name string", [(1, "full"), (2, None)])
    rows = [(1, None, "x"), (1, 2, None), (1, 2, "y"), (1, 2, "y"), (3, 0, "z")]
    children_df = create_df(spark, "id int, a int, b string", rows)
    counted_df = create_df(
        spark,
        "id int, c double, copies bigint",
        [(1, None, 2), (1, 0.5, 3), (None, 1.0, 1)],
    )
    fields = {"pairs": ["a", "b"], "letters": ["b"], "numbers": ["c"]}
    specs = {
        name: NestedListSpec(columns, order=columns) for name, columns in fields.items()
    }
    documents_df = nest_children(
        parents_df,
        "id",
        {"pairs": children_df, "letters": children_df, "numbers": counted_df},
        specs,
    )
    assert collect_by_key(documents_df, "id", "name", *fields) == {
        1: (
            "full",
            [(2, "y"), (2, "y"), (2, None), (None, "x")],
            [("x",), ("y",), ("y",), (None,)],
            [(0.5,)] * 3 + [(None,)] * 2,
        ),
        2: (None, [], [], []),
    }


def test_hot_lease_duplicates_are_expanded_only_after_shuffle(export):
    export.letting(1, *[amount(100.0)] * 5000, amount(50.0, "2019-01-01"))
    documents_df = reports.LeaseAbstract(
        export.portfolio(), DEFAULT_CALENDAR.as_of
    ).documents()
    assert [charge.amount for charge in documents_df.collect()[0].charges] == [50] + [
        100
    ] * 5000
    assert max_shuffle_rows(documents_df) < 10


def test_extended_abstract_shuffle_and_scan_counts(spark, sample_export, monkeypatch):
    def build_documents(session):
        return reports.ExtendedLeaseAbstract(
            Portfolio.from_export(session, sample_export), DEFAULT_CALENDAR.as_of
        ).documents()

    shuffles, scans = count_shuffles_and_scans(spark, build_documents, monkeypatch)
    assert (shuffles, scans) == (27, 19)
