"""Commercial lease reporting on Spark: rent rolls, occupancy, revenue projections, deposits and compliance."""

from leaseframe.selection import Scope
from leaseframe.sources.portfolio import Portfolio

__all__ = ["Portfolio", "Scope"]
