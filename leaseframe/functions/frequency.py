"""Billing frequencies, and the conversions to monthly and annual amounts used by each report type."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_TIME = "One Time"

# Number of billing periods per year for each recurring frequency.
BILLS_PER_YEAR = {
    "Weekly": 52,
    "Bi-weekly": 26,
    "Monthly": 12,
    "Quarterly": 4,
    "Semi-annually": 2,
    "Annually": 1,
}


def is_recurring() -> Column:
    """Return true if the row's frequency is not one-time."""
    return F.col("frequency") != ONE_TIME


def amount_if_frequency(frequency: str) -> Column:
    """Return the row's `amount` if its frequency matches, otherwise null."""
    return F.when(F.col("frequency") == frequency, F.col("amount"))


@dataclass(frozen=True)
class FrequencyConverter:
    """Multiplies an amount by the factor for the row's `frequency`, or by `otherwise` if it is unknown or null."""

    factors: Mapping[str, float]
    otherwise: float | None

    def __call__(self, amount: str = "amount") -> Column:
        when_clauses = " ".join(
            f"WHEN '{frequency}' THEN {float(factor)!r}D"
            for frequency, factor in self.factors.items()
        )
        return F.col(amount) * F.coalesce(
            F.expr(f"CASE frequency {when_clauses} END"), F.lit(self.otherwise)
        )


_BILLS_PER_MONTH = {
    frequency: bills / 12 for frequency, bills in BILLS_PER_YEAR.items()
}

# The rent roll counts one-time amounts in full and amounts with an unknown frequency as zero.
to_roll_annual = FrequencyConverter(BILLS_PER_YEAR | {ONE_TIME: 1}, otherwise=0.0)
to_roll_monthly = FrequencyConverter(_BILLS_PER_MONTH | {ONE_TIME: 1}, otherwise=0.0)

# Lease abstracts leave amounts with a one-time or unknown frequency unchanged.
to_abstract_annual = FrequencyConverter(BILLS_PER_YEAR, otherwise=1.0)
to_abstract_monthly = FrequencyConverter(_BILLS_PER_MONTH, otherwise=1.0)

# The detailed rent roll annualizes only these three frequencies and returns null for the rest.
to_detailed_annual = FrequencyConverter(
    {"Monthly": 12, "Quarterly": 4, "Annually": 1}, otherwise=None
)


def is_billed_annually() -> Column:
    """Return true for annual amounts, which projections and budgets spread evenly and never prorate."""
    return F.col("frequency") == "Annually"


def projected_monthly_rate() -> Column:
    """Return the monthly rate for projections, which treat every non-annual frequency as monthly."""
    return F.when(is_billed_annually(), F.col("amount") / 12).otherwise(F.col("amount"))
