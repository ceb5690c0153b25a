"""The standard queries: each report, analysis and job run over a whole export folder with its usual choices.

Every query is a function of a session and an export folder that returns a DataFrame with fixed columns. Those that
depend on dates take a `calendar`, and reports pass further keywords on to their class in `leaseframe.reports`. Those
that write take an `output` folder, which defaults to a new one in the cluster's shared folder.

The folder `sql` states the same results in plain DuckDB SQL, for readers and for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leaseframe.queries import (
    abstracts,
    billing,
    estimates,
    leases,
    month_end,
    occupancy,
    rent_rolls,
    revenue,
    sources,
    streams,
)

_QUERY_MODULES = (
    sources,
    rent_rolls,
    occupancy,
    revenue,
    leases,
    abstracts,
    month_end,
    billing,
    streams,
    estimates,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """All standard queries, for callers that are given a query's name as text."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
