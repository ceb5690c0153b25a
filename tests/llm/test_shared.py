"""Test memory-mapped values shared across tasks, and selecting the most frequent rows without ranking."""

import numpy as np
import pyarrow as pa
import pytest

from leaseframe.llm.rows import top_by_count
from leaseframe.llm.shared import Shared


def test_shared_value_round_trips_with_aligned_read_only_arrays(spark):
    value = {
        "odd": np.arange(3, dtype=np.uint8),
        "wide": np.eye(2),
        "none": np.zeros(0),
        "ids": pa.array(["a", None]),
    }
    mapped = Shared.of(spark, "example", value).value
    assert {name: array.tolist() for name, array in mapped.items()} == {
        name: array.tolist() for name, array in value.items()
    }
    assert mapped["wide"].flags.aligned and not mapped["wide"].flags.writeable


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, ""), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_top_by_count_includes_all_tied_rows_or_none(spark, limit, expected):
    counts = spark.createDataFrame(
        pa.table({"word": list("abcd"), "count": [9, 5, 5, 1]})
    )
    assert (
        "".join(sorted(row.word for row in top_by_count(counts, limit).collect()))
        == expected
    )
