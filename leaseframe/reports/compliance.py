"""Compliance reports for expiring lease clauses and insurance policies."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import ColumnOrName
from leaseframe.functions.entries import filter_active_entries
from leaseframe.operators.estate import (
    PROPERTY_NAME_KEYS,
    leased_units,
    leases_in_scope,
    with_lease_property,
    with_tenant,
)
from leaseframe.operators.joins import salt_for_row, explode_salts, splittable_join
from leaseframe.reports.base import LineReport
from leaseframe.selection import TextFilter, matches_filter

_POLICY_FIELDS = (
    "insurance_type",
    "policy_number",
    "effective_date",
    "expiration_date",
    "notification_date",
    "insurance_value",
    "email_to",
    "email_cc",
)


@dataclass(frozen=True)
class ExpiringClauses(LineReport):
    """Clauses that expire strictly between `start` and `end`, on leases with a property and a unit."""

    start: date
    end: date
    statuses: TextFilter = None

    def lines(self) -> DataFrame:
        """Return one row per clause. `unit_name` is the lease's first unit name in sort order."""
        portfolio = self.portfolio
        selected_leases_df = leases_in_scope(portfolio, self.scope).filter(
            matches_filter("status", self.statuses)
        )
        units_df = self.scope.narrow(
            leased_units(portfolio), "lease_id", selected_leases_df
        )
        first_units_df = units_df.groupBy("lease_id").agg(
            F.min("unit_name").alias("unit_name")
        )
        leases_df = with_tenant(selected_leases_df, portfolio, "left").join(
            first_units_df, "lease_id"
        )
        expiration_date = F.col("expiration_date")
        clauses_df = portfolio.clauses.filter(
            (expiration_date > self.start) & (expiration_date < self.end)
        )
        return splittable_join(clauses_df, leases_df, ["lease_id"]).selectExpr(
            *PROPERTY_NAME_KEYS,
            "clause_id",
            "lease_id",
            "lease_category",
            "notification_date",
            "expiration_date",
            "sent",
            "description",
            "property_manager_email",
            "tenant_name",
            "unit_name",
            "status AS lease_status",
            "clause_property_id",
            "unit_id AS clause_unit_id",
        )

    def order(self) -> list[ColumnOrName]:
        return ["property_name", "lease_category", "clause_id"]


@dataclass(frozen=True)
class ExpiringInsurance(LineReport):
    """Policies that expire between `start` and `end` (inclusive), or all policies if `ignore_end_date` is set.

    Leases without a tenant or a property are excluded.
    """

    start: date
    end: date
    statuses: TextFilter = None
    insurance_types: TextFilter = None
    ignore_end_date: bool = False

    def lines(self) -> DataFrame:
        """Return one row per policy and lease-unit row."""
        portfolio = self.portfolio

        def matches_policy_filters(policy: Column) -> Column:
            matches_date_range = policy.expiration_date.between(
                self.start, self.end
            ) | F.lit(self.ignore_end_date)
            return matches_date_range & matches_filter(
                policy.insurance_type, self.insurance_types
            )

        matching_policies = F.filter(
            filter_active_entries("insurances", "id", "company", *_POLICY_FIELDS),
            matches_policy_filters,
        )
        leases_df = portfolio.leases.filter(
            matches_filter("status", self.statuses)
        ).withColumn("policies", F.size(matching_policies))
        policies_df = leases_df.select(
            "*", F.posexplode(matching_policies).alias("position", "policy")
        )
        units_df = leased_units(portfolio).join(
            leases_df.filter("policies > 0").select("lease_id", "policies"), "lease_id"
        )
        return (
            with_tenant(
                with_lease_property(policies_df, portfolio, self.scope), portfolio
            )
            .withColumn("block", salt_for_row(F.col("position"), F.col("policies")))
            .join(
                units_df.withColumn("block", explode_salts(F.col("policies"))),
                ["lease_id", "block"],
            )
            .selectExpr(
                *PROPERTY_NAME_KEYS,
                "property_id",
                "unit_id",
                "unit_name",
                "lease_id",
                "lease_name",
                "status",
                "tenant_name",
                "policy.id AS insurance_id",
                "policy.company AS insurer",
                *(f"policy.{name} AS {name}" for name in _POLICY_FIELDS),
            )
        )
