"""Test the filter audit against a brute-force evaluation of every filter order on every document."""

from collections import Counter
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F
from pytest import approx

from leaseframe.llm import queries
from leaseframe.llm.filter_audit import (
    FilterAudit,
    ExactDuplicateFilter,
    contains_any,
    has_too_many_capitals,
    is_too_repetitive,
    is_too_short,
)
from leaseframe.llm.order_lattice import OrderLattice
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    run_reference_query,
)


def test_path_counts_are_factorials_without_precedence_constraints():
    lattice = OrderLattice([0] * 5)
    assert lattice.reaching == [factorial(state.bit_count()) for state in range(32)]
    assert lattice.leaving == [factorial(5 - state.bit_count()) for state in range(32)]
    assert len(lattice.edges) == 80


def test_path_counts_match_enumeration_of_valid_orders():
    lattice = OrderLattice([0, 0b00001, 0, 0b00110, 0])
    valid_orders = [
        order
        for order in permutations(range(5))
        if order.index(0) < order.index(1) < order.index(3) > order.index(2)
    ]
    assert (
        sorted(tuple(edge.filter for edge in path) for path in lattice.paths())
        == valid_orders
    )
    edge_counts = Counter(
        (sum(1 << applied for applied in order[:step]), order[step])
        for order in valid_orders
        for step in range(5)
    )
    assert {edge: lattice.orders_through(edge) for edge in lattice.edges} == edge_counts
    with pytest.raises(ValueError, match="no order"):
        OrderLattice([0b10, 0b01])


def test_query_matches_reference_sql(spark, corpus):
    result_df = queries.filter_order_steps(spark, corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    steps = to_multiset(result_df)
    assert (
        steps == run_reference_query(corpus, "filter_order_steps")
        and len(steps) == 4 * 120 * 5
    )


def test_filters_reject_documents_just_past_their_thresholds(spark):
    texts = [
        "a b\x0bc",
        "a b c",
        "a a b b",
        "a a a b b",
        "a A a A",
        "A" + "é" * 33,
        "A" + "🙂" * 32,
        "É",
        "x|y",
        "x\\y",
    ]
    filters = [
        is_too_short(3),
        is_too_repetitive(50),
        has_too_many_capitals(3),
        contains_any("#|"),
    ]
    rows = documents(spark, enumerate(texts)).select("doc_id", *filters).collect()
    rejected_ids = [
        {row.doc_id for row in rows if row[col_index]} for col_index in range(1, 5)
    ]
    assert rejected_ids == [{1, 5, 6, 7, 8, 9}, {3}, {4, 6}, {8}]


def test_shapley_values_split_each_removal_among_filters_that_can_run_first(spark):
    docs_df = documents(spark, enumerate(["xyz", "xy", "x", "z", "", "xz"])).withColumn(
        "lang", F.lit("en")
    )
    filters = {letter: contains_any(letter) for letter in "xyzabcdefg"}
    shapley_values = dict(
        FilterAudit(filters)
        .contributions(docs_df)
        .select("filter", "removed")
        .collect()
    )
    assert shapley_values == approx(
        {"x": 7 / 3, "y": 5 / 6, "z": 11 / 6} | dict.fromkeys("abcdefg", 0)
    )
    with pytest.raises(ValueError, match="too many to list"):
        FilterAudit(filters).steps(docs_df)
    constrained_audit = FilterAudit(
        {letter: filters[letter] for letter in "xyz"},
        precedence=[("x", "z"), ("y", "z")],
    )
    assert dict(
        constrained_audit.contributions(docs_df).select("filter", "removed").collect()
    ) == {"x": 3, "y": 1, "z": 1}
    assert set(
        to_multiset(constrained_audit.steps(docs_df, separator=">"), "filter_order")
    ) == {("x>y>z",), ("y>x>z",)}


def test_handles_edge_case_documents_and_labels(spark, odd_docs, no_docs):
    labels_df = spark.createDataFrame(
        [(4, 1), (4, 1), (5, 0), (5, 1), (None, 1), (2, None)], "doc_id long, good int"
    )
    audit = FilterAudit(
        {"S": is_too_short(35), "C": ExactDuplicateFilter()},
        losses={"good_lost": F.col("good") == 1},
    )
    docs_df = odd_docs.withColumns(
        {
            "lang": F.expr("if(doc_id = 5, 'de', if(doc_id = 6, '', NULL))"),
            "part": F.lit(1),
        }
    )
    columns = (
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "shapley",
    )
    assert sorted(
        to_multiset(audit.steps(docs_df, labels_df), *columns).elements()
    ) == [
        ("", "CS", 1, len(EDGE_CASE_ROWS) - 3, 1, 0, 0, 0, 1),
        ("", "CS", 2, 4, 6, 1, 6, 0, 13),
        ("", "SC", 1, 4, 7, 0, 6, 0, 13),
        ("", "SC", 2, 4, 0, 1, 0, 0, 1),
        ("de", "CS", 1, 1, 1, 0, 1, 1, 2),
        ("de", "CS", 2, 0, 1, 0, 1, 1, 2),
        ("de", "SC", 1, 1, 1, 0, 1, 1, 2),
        ("de", "SC", 2, 0, 1, 0, 1, 1, 2),
    ]
    assert (
        audit.steps(
            no_docs.withColumn("lang", F.lit("en")), labels_df.limit(0)
        ).collect()
        == []
    )
