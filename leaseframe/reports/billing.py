"""Report wrappers for the billing jobs, so that they can be run and written for a single company."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from leaseframe.billing.accounts import build_account_statements
from leaseframe.billing.arrears import compute_arrears_aging
from leaseframe.billing.audit import find_billing_discrepancies
from leaseframe.billing.late_fees import late_fees
from leaseframe.billing.percentage_rent import percentage_rent_due
from leaseframe.billing.recoveries import recovery_reconciliation
from leaseframe.billing.statement import build_operating_statement
from leaseframe.functions.columns import ColumnOrName
from leaseframe.functions.dates import year_start
from leaseframe.reports.base import LineReport, Report


@dataclass(frozen=True)
class BillingRun(Report):
    """Amounts owed on `as_of` by the leases of in-scope properties, plus the prior year's closing results."""

    SECTIONS = (
        "arrears",
        "late_fees",
        "percentage_rent",
        "billing_differences",
        "recoveries",
        "operating_statement",
    )

    as_of: date

    def arrears(self) -> DataFrame:
        """Return each lease's outstanding rent by aging bucket."""
        return compute_arrears_aging(self.portfolio, self.as_of, self.scope)

    def late_fees(self) -> DataFrame:
        """Return all late fees due by `as_of`."""
        return late_fees(self.portfolio, self.as_of, scope=self.scope)

    def percentage_rent(self) -> DataFrame:
        """Return the percentage rent owed on sales through `as_of`."""
        return percentage_rent_due(self.portfolio, last=self.as_of, scope=self.scope)

    def billing_differences(self) -> DataFrame:
        """Return overbilled and underbilled amounts since the start of the prior year."""
        return find_billing_discrepancies(
            self.portfolio, year_start(self.as_of, -1), self.as_of, self.scope
        )

    def recoveries(self) -> DataFrame:
        """Return the prior year's expense recovery reconciliation."""
        return recovery_reconciliation(self.portfolio, self.as_of.year - 1, self.scope)

    def operating_statement(self) -> DataFrame:
        """Return each property's operating statement for the prior year."""
        return build_operating_statement(
            self.portfolio, self.as_of.year - 1, self.scope
        )


@dataclass(frozen=True)
class AccountStatements(LineReport):
    """Each lease's opening balance on `start`, and its invoices and payments through `end` with a running balance."""

    start: date
    end: date

    def lines(self) -> DataFrame:
        """Return one row per lease and `line_number`."""
        return build_account_statements(
            self.portfolio, self.start, self.end, self.scope
        )

    def order(self) -> list[ColumnOrName]:
        return ["lease_id", "line_number"]
