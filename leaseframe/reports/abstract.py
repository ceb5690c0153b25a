"""Lease abstracts: everything agreed in a lease, as one nested document."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.functions.columns import carried, alias_columns
from leaseframe.functions.entries import filter_entries_visible_on, is_visible_on
from leaseframe.functions.frequency import to_abstract_annual, to_abstract_monthly
from leaseframe.functions.tenure import (
    is_charge_active_on,
    is_unexpired_on,
    occupancy_start_date,
)
from leaseframe.operators import terms
from leaseframe.operators.charges import amounts_in_scope
from leaseframe.operators.deposits import (
    deposit_terms,
    get_invoices_for_keys,
    ledger_totals_per_lease,
)
from leaseframe.operators.estate import (
    LEASE_UNIT_KEYS,
    lease_units_in_force,
    filter_by_unit_scope,
    units_in_scope,
)
from leaseframe.operators.joins import join_children, anti_join
from leaseframe.operators.nesting import (
    NestedListSpec,
    nest_children,
    sorted_distinct,
    with_distinct_values,
)
from leaseframe.operators.spans import replicate_rows
from leaseframe.reports.base import Report
from leaseframe.selection import FlagFilter, TextFilter, matches_filter

# The fields of each list in a document. A list is sorted by its fields in this order.
LIST_FIELDS = {
    "charges": (
        "unit_id",
        "charge_id",
        "effective_date",
        "item_id",
        "amount",
        "frequency",
        "charge_status",
        "terminate_date",
        "annual_psf",
        "monthly_psf",
        "property_name",
        "unit_name",
        "base_area",
    ),
    "late_charges": (
        "policy_id",
        "grace_days",
        "step_id",
        "fee",
        "frequency_label",
        "description",
        "late_charge_type",
        "calculation_type",
        "minimum_lease_balance",
        "suppress_charge_under",
        "process_by",
    ),
    "deposits": (
        "deposit_id",
        "deposit_type",
        "refundable",
        "invoice_number",
        "refunded",
        "unit_name",
    ),
    "clauses": (
        "clause_id",
        "lease_category",
        "expiration_date",
        "description",
        "notification_date",
        "unit_name",
        "note",
    ),
    "invoices": ("invoice_number", "amount_paid", "amount_refunded"),
    "recoveries": (
        "charge_id",
        "control_name",
        "base_year",
        "base_amount",
        "manual_percent",
        "item_id",
    ),
    "utilities": ("unit_id", "utility_name", "utility_description", "unit_name"),
    "credit_letters": (
        "deposit_id",
        "letter_amount",
        "letter_bank",
        "letter_expiration",
        "has_attachment",
    ),
}
# The fields that can decide that order, where the others follow from an id among them.
_SORT_KEY_FIELDS = {
    "charges": ("unit_id", "charge_id", "effective_date", "amount", "frequency"),
    "deposits": ("deposit_id",),
    "clauses": ("clause_id",),
    "invoices": ("invoice_number",),
    "recoveries": ("charge_id", "manual_percent"),
    "utilities": ("unit_id", "utility_name", "utility_description"),
    "credit_letters": ("deposit_id",),
}
_LISTINGS = {
    name: NestedListSpec(fields, _SORT_KEY_FIELDS.get(name, fields))
    for name, fields in LIST_FIELDS.items()
}
# The lists that are empty for a lease whose own property is not in scope.
_LISTS_REQUIRING_PROPERTY = ("late_charges", "recoveries", "utilities")


@dataclass(frozen=True)
class _BaseAbstract(Report):
    """Covers the leases that are in force on a unit in scope and whose month-to-month flag is filled in."""

    SECTIONS = ("documents",)

    as_of: date
    statuses: TextFilter = None
    lease_names: TextFilter = None
    month_to_month: FlagFilter = None
    ignore_end_date: bool = False

    def _selected(self) -> Column:
        by_flag = F.col("month_to_month").isNotNull() & matches_filter(
            "month_to_month", self.month_to_month
        )
        return (
            by_flag
            & matches_filter("status", self.statuses)
            & matches_filter("lease_name", self.lease_names)
        )


@dataclass(frozen=True)
class LeaseAbstract(_BaseAbstract):
    """One document per lease: header, ledger totals, charge history, late fees, deposits, clauses and invoices."""

    LISTS_UNCHARGED_UNITS: ClassVar[bool] = True

    def charges(self) -> DataFrame:
        """Every past, current and future amount of each lease-unit row in force, terminated charges included.

        Rates per square foot use the base area rounded to whole feet, with 0 and null read as 1.
        """
        history = self._described(
            self._history_in_parts(),
            F.expr("coalesce(amounts, 1) * unit_rows AS charge_rows"),
        )
        return replicate_rows(history, "copies", at_most="charge_rows").drop(
            "copies", "charge_rows"
        )

    def documents(self) -> DataFrame:
        """One row per lease in `charges`. The header is null unless the lease has a tenant and its own property."""
        lists = {
            "charges": self._described(self._history_by_charge())
        } | self._other_lists()
        documents = nest_children(
            self._headers(), "lease_id", lists, _LISTINGS, required="charges"
        )
        own = {
            name: F.expr(f"if(is_placed, {name}, array())")
            for name in _LISTS_REQUIRING_PROPERTY
            if name in lists
        }
        return documents.withColumns(own).drop("is_placed")

    @cached_property
    def _leases(self) -> DataFrame:
        return self.portfolio.leases.filter(
            self._selected() & is_unexpired_on(self.as_of, self.ignore_end_date)
        )

    @cached_property
    def _lease_units(self) -> DataFrame:
        return filter_by_unit_scope(
            self.portfolio.lease_units, self.portfolio, self.scope
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        """The pairs in force, each once, with the number of lease-unit rows that state it."""
        in_force = self._lease_units.join(self._leases, "lease_id").filter(
            occupancy_start_date() <= self.as_of
        )
        located = in_force.join(
            units_in_scope(self.portfolio, self.scope), "unit_id"
        ).groupBy(*LEASE_UNIT_KEYS)
        return located.agg(
            *carried("property_name", "unit_name", "base_area"),
            F.count("*").alias("unit_rows"),
        )

    @cached_property
    def _charges(self) -> DataFrame:
        charges = filter_by_unit_scope(
            self.portfolio.charges, self.portfolio, self.scope
        )
        return charges.select(
            "charge_id", *LEASE_UNIT_KEYS, "item_id", "terminate_date"
        )

    def _counted_amounts(self) -> DataFrame:
        amounts = amounts_in_scope(self.portfolio, self.scope)
        return amounts.groupBy(*amounts.columns).agg(F.count("*").alias("copies"))

    def _current_since(self) -> Column:
        return F.max(
            F.when(F.col("effective_date") <= self.as_of, F.col("effective_date"))
        )

    def _history_by_charge(self) -> DataFrame:
        """The charges in force with their different amounts, each in one task, as a document needs them anyway."""
        rows = self._charges.join(self._pairs, LEASE_UNIT_KEYS).join(
            self._counted_amounts(), "charge_id", "left"
        )
        dated = rows.withColumn(
            "current_since", self._current_since().over(Window.partitionBy("charge_id"))
        )
        return self._with_uncharged(dated, self._pairs, self._charges)

    def _history_in_parts(self) -> DataFrame:
        """The same rows by a join that can split a charge with very many amounts."""
        # Read from the plain amounts, these totals are combined per charge before they are shuffled.
        totals = alias_columns(
            current_since=self._current_since(), amounts=F.count("*")
        )
        latest = (
            amounts_in_scope(self.portfolio, self.scope)
            .groupBy("charge_id")
            .agg(*totals)
        )
        pairs = materialize(self._pairs, "pairs-in-force")
        charges = materialize(
            self._charges.join(pairs, LEASE_UNIT_KEYS).join(
                latest, "charge_id", "left"
            ),
            "charges-in-force",
        )
        unpriced = F.isnull("amounts")
        rows = join_children(
            charges,
            self._counted_amounts(),
            ["charge_id"],
            unpriced,
            charges.filter(unpriced),
        )
        return self._with_uncharged(rows, pairs, charges)

    def _with_uncharged(
        self, rows: DataFrame, pairs: DataFrame, charges: DataFrame
    ) -> DataFrame:
        """A history plus the pairs that have none of the `charges`, if this abstract lists them."""
        if not self.LISTS_UNCHARGED_UNITS:
            return rows
        return rows.unionByName(
            anti_join(pairs, charges, LEASE_UNIT_KEYS), allowMissingColumns=True
        )

    def _described(self, rows: DataFrame, *more: Column) -> DataFrame:
        """A history as the different rows of `charges`, each with its number of `copies` and any `more` columns."""
        area = F.expr("coalesce(nullif(rint(base_area), 0), 1)")
        figures = alias_columns(
            charge_status=F.expr(f"""CASE
                    WHEN effective_date > DATE '{self.as_of}' THEN 'Future'
                    WHEN effective_date = current_since THEN 'Current'
                    WHEN effective_date < current_since THEN 'Historical'
                END"""),
            annual_psf=to_abstract_annual() / area,
            monthly_psf=to_abstract_monthly() / area,
            copies=F.expr("coalesce(copies, 1) * unit_rows"),
        )
        return rows.select(
            "property_name",
            "unit_name",
            "base_area",
            *LEASE_UNIT_KEYS,
            "charge_id",
            "item_id",
            "terminate_date",
            "effective_date",
            "amount",
            "frequency",
            *figures,
            *more,
        )

    def _headers(self) -> DataFrame:
        """Each selected lease's header and ledger totals, and whether it `is_placed` in a property in scope."""
        portfolio = self.portfolio
        properties = self.scope.select(portfolio.properties).withColumn(
            "is_placed", F.lit(True)
        )
        tenants = portfolio.tenants.withColumn("has_tenant", F.lit(True))
        ledger = ledger_totals_per_lease(portfolio, self.scope, self._lease_units)
        return (
            self._in_scope(self._leases)
            .join(properties, F.expr("lease_property_id = property_id"), "left")
            .join(tenants, "tenant_id", "left")
            .join(ledger, "lease_id", "left")
            .selectExpr(
                "lease_id",
                *(
                    f"if(is_placed AND has_tenant, {name}, NULL) AS {name}"
                    for name in terms.HEADER_FIELDS
                ),
                "amount_paid AS ledger_paid",
                "balance AS ledger_balance",
                "is_placed",
            )
        )

    def _other_lists(self) -> dict[str, DataFrame]:
        return {
            "late_charges": terms.late_charge_terms(self._in_scope(self._leases)),
            "deposits": deposit_terms(self.portfolio, self.scope),
            "clauses": terms.unit_clauses(self.portfolio, self.scope),
            "invoices": get_invoices_for_keys(
                self.portfolio, self.scope, "lease_id", self._lease_units
            ),
        }

    def _in_scope(self, rows: DataFrame) -> DataFrame:
        return self.scope.narrow(rows, "lease_id", self._lease_units)


@dataclass(frozen=True)
class ExtendedLeaseAbstract(LeaseAbstract):
    """The abstract plus expense recoveries, utilities and letters of credit. Units without a charge are left out."""

    LISTS_UNCHARGED_UNITS = False

    def _other_lists(self) -> dict[str, DataFrame]:
        lists = super()._other_lists()
        return lists | {
            "recoveries": terms.recovery_terms_for_charges(
                self._in_scope(self.portfolio.charges)
            ),
            "utilities": terms.with_utilities(
                self._in_scope(self.portfolio.lease_units), self.portfolio
            ),
            "credit_letters": lists["deposits"],
        }


@dataclass(frozen=True)
class HistoricalLeaseAbstract(_BaseAbstract):
    """Which items, late fees and clauses a lease had on a date, including those that were deleted since.

    It reads the raw tables, as the staging views hide deleted rows. Only the lease itself must still exist.
    """

    def documents(self) -> DataFrame:
        """One row per lease, with sorted lists of distinct ids."""
        raw = self.portfolio.with_deleted_rows()
        units = raw.units.join(self.scope.select(raw.properties), "property_id").select(
            "unit_id"
        )
        leases = raw.leases.filter(F.col("deleted_at").isNull() & self._selected())
        held = lease_units_in_force(
            raw,
            self.as_of,
            ignore_end_date=self.ignore_end_date,
            leases=leases,
            scope=self.scope,
        )
        in_force = held.join(units, "unit_id").select("lease_id").distinct()

        all_steps = F.flatten(F.array_compact("policies.steps"))
        steps = F.filter(
            all_steps, lambda step: is_visible_on(self.as_of, step.deleted_at)
        )
        documents = (
            leases.filter(is_unexpired_on(self.as_of, self.ignore_end_date))
            .select(
                "lease_id",
                filter_entries_visible_on(
                    self.as_of, "late_charges", "id", "steps"
                ).alias("policies"),
            )
            .select(
                "lease_id",
                *alias_columns(
                    policy_ids=sorted_distinct(F.col("policies.id")),
                    step_ids=sorted_distinct(steps.id),
                ),
            )
            .join(in_force, "lease_id")
        )
        visible = is_visible_on(self.as_of, F.col("deleted_at"))
        charges = raw.charges.filter(visible & is_charge_active_on(self.as_of))
        clauses = raw.clauses.filter(visible).join(units, "unit_id")
        documents = with_distinct_values(
            documents, charges, "lease_id", "item_ids", "item_id"
        )
        documents = with_distinct_values(
            documents, clauses, "lease_id", "clause_ids", "clause_id"
        )
        return documents.select(
            "lease_id", "item_ids", "policy_ids", "step_ids", "clause_ids"
        )
