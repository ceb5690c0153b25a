"""Tests for text and numeric column expressions. The malformed inputs are synthetic."""

import re
from collections.abc import Callable
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from leaseframe.functions.numbers import (
    currency_text,
    round_half_even,
    deterministic_sum,
)
from leaseframe.functions.text import ledger_day, natural_key, parse_number, utc_day
from tests.building import day
from tests.comparing import values


@pytest.fixture
def evaluate(spark) -> Callable:
    def evaluate_expression(expression: Callable[[Column], Column], inputs) -> dict:
        df = spark.createDataFrame(pa.table({"input": list(inputs)}))
        return dict(
            values(
                df.withColumn("output", expression(F.col("input"))), "input", "output"
            )
        )

    return evaluate_expression


def test_natural_key_sorts_like_zero_padded_names(evaluate):
    rng = Random(1)
    names = {
        "".join(rng.choices("AB a-0019é٣", k=rng.randrange(6))) for _ in range(500)
    }
    names |= {"A2", "A02", "A10", "9" * 40, "1" + "0" * 40}
    sort_keys = evaluate(natural_key, names)

    def zero_pad(name: str) -> str:
        return re.sub("[0-9]+", lambda match: match[0].zfill(50), name)

    assert sort_keys["A2"] == sort_keys["A02"] < sort_keys["A10"]
    assert [zero_pad(name) for name in sorted(names, key=sort_keys.get)] == sorted(
        map(zero_pad, names)
    )


def test_ledger_day_parses_iso_and_us_formats_and_returns_null_otherwise(evaluate):
    valid_inputs = [
        "2024-03-09",
        "2024-03-09T00:00:00",
        "3/9/2024 12:00:00 AM",
        "03/09/2024",
    ]
    invalid_inputs = [
        None,
        "",
        "soon",
        "2024-3-9",
        "2023-02-29",
        "13/1/2024",
        "3/9/24",
        "2024-03-09x",
        "2024-03-09\n",
    ]
    expected = dict.fromkeys(valid_inputs, day("2024-03-09")) | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate(ledger_day, expected) == expected


def test_utc_day_applies_offsets_and_ignores_session_time_zone(evaluate):
    expected = {
        "2025-03-01": day("2025-03-01"),
        "2025-03-01T00:00:00": day("2025-03-01"),
        "2025-03-01T23:59:59.999Z": day("2025-03-01"),
        "2025-03-01T22:30-05:00": day("2025-03-02"),
        "2025-03-01T00:30:00+02:00": day("2025-02-28"),
        "2025-02-30": None,
        "2025": None,
        "today": None,
    }
    assert evaluate(utc_day, expected) == expected


def test_parse_number_returns_null_on_overflow_or_non_numeric_input(evaluate):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1e3": Decimal(1000),
    }
    expected |= dict.fromkeys(["123456789", "n/a", "NaN", "1e999", "1d", ""])
    assert (
        evaluate(lambda text: parse_number(text, "decimal(10,2)"), expected) == expected
    )


def test_currency_text_rounds_half_away_from_zero(evaluate):
    expected = {
        1234.5: "$1,234.50",
        0.0: "$0.00",
        -5.0: "$-5.00",
        0.125: "$0.13",
        None: None,
    }
    assert evaluate(currency_text, expected) == expected


def test_round_half_even_ignores_floating_point_error_on_ties(evaluate):
    expected = {0.25: 0.2, 0.35: 0.4, 0.25000000000001: 0.2, 0.2501: 0.3}
    assert evaluate(lambda value: round_half_even(value, 1), expected) == expected


def test_deterministic_sum_does_not_depend_on_partitioning(spark):
    totals = {
        spark.range(0, 5000, 1, num_partitions)
        .agg(deterministic_sum(F.col("id") * 0.37))
        .first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {4624075.0}
