"""Report definitions. Each report is a small class whose fields are its parameters and whose methods return DataFrames."""

from leaseframe.reports.abstract import (
    ExtendedLeaseAbstract,
    HistoricalLeaseAbstract,
    LeaseAbstract,
)
from leaseframe.reports.base import LineReport, Report
from leaseframe.reports.billing import AccountStatements, BillingRun
from leaseframe.reports.budget import AnnualBudget
from leaseframe.reports.compliance import ExpiringClauses, ExpiringInsurance
from leaseframe.reports.cpi import CpiAdjustments
from leaseframe.reports.deposits import DepositRegister
from leaseframe.reports.detailed_rent_roll import DetailedRentRoll
from leaseframe.reports.lease_register import LeaseExpirations, LeaseList
from leaseframe.reports.missing_sales import MissingSales
from leaseframe.reports.moves import MoveIns, MoveOuts
from leaseframe.reports.occupied_area import OccupiedArea
from leaseframe.reports.rent_increases import RentIncreases
from leaseframe.reports.rent_roll import RentRoll
from leaseframe.reports.revenue import FiveYearRevenue, ProjectedRevenue

__all__ = [
    "REPORTS",
    "AccountStatements",
    "AnnualBudget",
    "BillingRun",
    "CpiAdjustments",
    "DepositRegister",
    "DetailedRentRoll",
    "ExpiringClauses",
    "ExpiringInsurance",
    "ExtendedLeaseAbstract",
    "FiveYearRevenue",
    "HistoricalLeaseAbstract",
    "LeaseAbstract",
    "LeaseExpirations",
    "LeaseList",
    "LineReport",
    "MissingSales",
    "MoveIns",
    "MoveOuts",
    "OccupiedArea",
    "ProjectedRevenue",
    "RentIncreases",
    "RentRoll",
    "Report",
]

# Registry of report classes, keyed by CLI name.
REPORTS: dict[str, type[Report]] = {
    "rent-roll": RentRoll,
    "detailed-rent-roll": DetailedRentRoll,
    "rent-increases": RentIncreases,
    "occupied-area": OccupiedArea,
    "projected-revenue": ProjectedRevenue,
    "five-year-revenue": FiveYearRevenue,
    "annual-budget": AnnualBudget,
    "cpi-adjustments": CpiAdjustments,
    "move-ins": MoveIns,
    "move-outs": MoveOuts,
    "lease-list": LeaseList,
    "lease-expirations": LeaseExpirations,
    "expiring-clauses": ExpiringClauses,
    "expiring-insurance": ExpiringInsurance,
    "missing-sales": MissingSales,
    "deposit-register": DepositRegister,
    "lease-abstract": LeaseAbstract,
    "extended-lease-abstract": ExtendedLeaseAbstract,
    "historical-lease-abstract": HistoricalLeaseAbstract,
    "billing": BillingRun,
    "account-statements": AccountStatements,
}
