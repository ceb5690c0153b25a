"""CPI report: the latest consumer price index adjustment for each indexed charge."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import is_true
from leaseframe.functions.tenure import is_charge_active_on
from leaseframe.functions.text import get_json_string, parse_number, utc_day
from leaseframe.operators.estate import PROPERTY_NAME_KEYS, units_in_scope, with_tenant
from leaseframe.operators.lookups import (
    INDEX_TERM_COLUMNS,
    with_index_terms,
    with_latest_adjustments,
)
from leaseframe.reports.base import LineReport
from leaseframe.selection import FlagFilter, TextFilter, matches_filter

_AMOUNT_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class CpiAdjustments(LineReport):
    """One row per charge, index term and entry of the charge's latest adjustment, even if made after `as_of`.

    Charges without index terms or adjustment history are excluded. `month_to_month` adds rows rather than filtering
    them out: terminated charges are also included for leases whose flag matches.
    """

    as_of: date
    statuses: TextFilter = None
    items: TextFilter = None
    month_to_month: FlagFilter = (True,)

    def lines(self) -> DataFrame:
        """Return the amounts, rate and index dates. Missing or malformed values in the history JSON become null."""
        leases_df = with_tenant(
            self.portfolio.leases.filter(matches_filter("status", self.statuses)),
            self.portfolio,
        )
        return (
            self._adjustments()
            .join(leases_df, "lease_id")
            .filter(
                is_charge_active_on(self.as_of)
                | matches_filter(is_true("month_to_month"), self.month_to_month)
            )
            .join(units_in_scope(self.portfolio, self.scope), "unit_id")
            .select(
                *PROPERTY_NAME_KEYS,
                "property_id",
                "unit_id",
                "unit_name",
                "lease_id",
                "lease_name",
                "tenant_name",
                "charge_id",
                "item_id",
                "adjusted_at",
                "new_amount",
                "previous_amount",
                "adjustment",
                F.try_divide("adjustment", "previous_amount").alias("rate"),
                "current_cpi_date",
                "previous_cpi_date",
                *INDEX_TERM_COLUMNS,
            )
        )

    def _adjustments(self) -> DataFrame:
        charges_df = self.portfolio.charges.filter(
            matches_filter("item_id", self.items)
        )
        parsed_df = with_latest_adjustments(charges_df, self.portfolio).withColumns(
            {
                "amounts": F.try_parse_json("charges_detail"),
                "index_dates": F.try_parse_json("calculation_details"),
            }
        )
        extracted_cols = {
            "new_amount": parse_number(
                get_json_string("amounts", "newChargeAmount"), _AMOUNT_TYPE
            ),
            "previous_amount": parse_number(
                get_json_string("amounts", "previousChargeAmount"), _AMOUNT_TYPE
            ),
            "adjustment": parse_number(
                get_json_string("amounts", "finalAdjustmentAmount"), "double"
            ),
            "current_cpi_date": utc_day(
                get_json_string("index_dates", "currentCPIDate")
            ),
            "previous_cpi_date": utc_day(
                get_json_string("index_dates", "previousCPIDate")
            ),
        }
        return with_index_terms(parsed_df.withColumns(extracted_cols), self.portfolio)
