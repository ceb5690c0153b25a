"""Base classes and shared helpers for reports."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import cached_property, wraps
from typing import ClassVar

from pyspark.sql import DataFrame

from leaseframe.folders import materialize
from leaseframe.functions.columns import ColumnOrName, get_scalar_columns
from leaseframe.operators.ranking import sort_nulls_last
from leaseframe.selection import UNFILTERED_SCOPE, Scope
from leaseframe.sources.portfolio import Portfolio


@dataclass(frozen=True)
class Report:
    """Base class for reports. Fields are the report's parameters, and `SECTIONS` names the methods that return its tables."""

    SECTIONS: ClassVar[tuple[str, ...]]

    portfolio: Portfolio
    scope: Scope = field(default=UNFILTERED_SCOPE, kw_only=True)
    stores_shared_rows: bool = field(default=False, kw_only=True)

    def choices(self) -> str:
        """Format the report's name and parameters as a string."""
        names = [
            report_field.name
            for report_field in fields(self)
            if report_field.name not in ("portfolio", "stores_shared_rows")
        ]
        return f"{type(self).__name__}({', '.join(f'{name}={getattr(self, name)!r}' for name in names)})"

    def sections(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Return the named sections, or all by default. Intermediate results shared by several are materialized once."""
        names = self.SECTIONS if names is None else names
        if unknown := sorted(set(names) - set(self.SECTIONS)):
            raise ValueError(
                f"{type(self).__name__} has the sections {list(self.SECTIONS)}, not {unknown}"
            )
        report = replace(self, stores_shared_rows=len(names) > 1)
        return {name: getattr(report, name)() for name in names}


class LineReport(Report, ABC):
    """Base class for reports whose main section, `detail`, is a table of line items."""

    SECTIONS = ("detail",)

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the unsorted line items."""

    def order(self) -> list[ColumnOrName]:
        """Return the sort keys for the line items, or an empty list if the report is unsorted."""
        return []

    def detail(self) -> DataFrame:
        """Return the line items ordered by the report's sort keys, if any."""
        sort_keys = self.order()
        return sort_nulls_last(self.lines(), *sort_keys) if sort_keys else self.lines()


def shared_rows(build: Callable[[Report], DataFrame]) -> cached_property:
    """Define a cached property for an expensive DataFrame shared by several sections. Materializing it drops nested columns."""

    @wraps(build)
    def wrapper(report: Report) -> DataFrame:
        df = build(report)
        return (
            materialize(df.select(*get_scalar_columns(df)), "report-rows")
            if report.stores_shared_rows
            else df
        )

    return cached_property(wrapper)
