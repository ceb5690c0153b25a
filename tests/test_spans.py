"""Tests for month spine positions and span operations against brute-force results."""

from bisect import bisect_left
from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest

from leaseframe.functions.spans import UNBOUNDED
from leaseframe.operators.periods import MonthSpine
from leaseframe.operators.spans import (
    explode_span,
    find_overlapping_pairs,
    replicate_rows,
    resolve_overlaps,
)
from tests.building import day, create_df
from tests.comparing import values

SPAN_SCHEMA = "id int, key int, start int, stop int"


def test_month_spine_day_stays_clamped_after_short_month():
    spine = MonthSpine(day("2024-01-31"), day("2024-04-28"))
    assert spine.dates == [day("2024-01-31"), day("2024-02-29"), day("2024-03-29")]


def test_month_spine_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        MonthSpine(day("2024-02-01"), day("2024-01-31"))


def test_month_spine_positions_match_binary_search(spark):
    spine = MonthSpine(day("2023-12-31"), day("2024-06-30"))
    dates = [day("2023-10-01") + timedelta(offset) for offset in range(340)]
    positions_df = create_df(
        spark, "day date", [(date,) for date in [*dates, None]]
    ).withColumn("at", spine.first_from("day"))
    assert values(positions_df, "at") == [
        *(bisect_left(spine.dates, date) for date in dates),
        len(spine),
    ]


def test_resolve_overlaps_assigns_each_month_to_first_covering_span(spark):
    rng = Random(2)
    spans = [
        (span_id, rng.randrange(20), rng.randrange(24), rng.randrange(24))
        for span_id in range(400)
    ]
    expected_ids = {}
    for span_id, key, start, stop in spans:
        for month in range(start, stop):
            expected_ids.setdefault((key, month), span_id)

    resolved_df = explode_span(
        resolve_overlaps(create_df(spark, SPAN_SCHEMA, spans), ["key"], ["id"]), "month"
    )
    assert sorted(values(resolved_df, "key", "month", "id")) == sorted(
        (*key_month, span_id) for key_month, span_id in expected_ids.items()
    )


def test_overlapping_pairs_are_found_exactly_once_for_any_span_length(spark):
    rng = Random(3)
    starts = [
        rng.choice([-40, 0, 31, 32, rng.randrange(-3000, 30000)]) for _ in range(300)
    ]
    lengths = [-1, 0, 1, 32, 255, 256, 1000, 9000, 200_000, UNBOUNDED]
    spans = [
        (n, n % 3, start, min(start + rng.choice(lengths), UNBOUNDED))
        for n, start in enumerate(starts)
    ]
    expected = [
        (id_a, id_b)
        for (id_a, key_a, start_a, stop_a), (
            id_b,
            key_b,
            start_b,
            stop_b,
        ) in combinations(spans, 2)
        if key_a == key_b and max(start_a, start_b) < min(stop_a, stop_b)
    ]
    actual = values(
        find_overlapping_pairs(create_df(spark, SPAN_SCHEMA, spans), "key", "id"),
        "earlier.id",
        "later.id",
    )
    assert sorted((min(pair), max(pair)) for pair in actual) == expected


def test_replicate_rows_is_exact_across_block_boundaries(spark):
    counts = [1, 2, 10_000, 10_001, 20_005]
    replicated_df = replicate_rows(
        create_df(spark, "times bigint", [(count,) for count in counts]), "times"
    )
    assert Counter(values(replicated_df, "times")) == {count: count for count in counts}


def test_replicate_rows_is_exact_with_upper_bounds_around_block_size(spark):
    upper_bounds = {1: 1, 2: 10_000, 3: 10_001, 10_000: 10_000, 10_001: 10_001}
    replicated_df = replicate_rows(
        create_df(spark, "times bigint, bound bigint", upper_bounds.items()),
        "times",
        at_most="bound",
    )
    assert Counter(values(replicated_df, "times")) == {
        count: count for count in upper_bounds
    }
