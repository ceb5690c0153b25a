"""Detailed rent roll report: current charges and scheduled rent steps for every active unit."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.functions.columns import ColumnOrName, carried, alias_columns
from leaseframe.functions.frequency import (
    amount_if_frequency,
    to_detailed_annual,
    is_recurring,
)
from leaseframe.functions.numbers import zero_if_null, ratio_or_zero, sum_or_zero
from leaseframe.functions.tenure import is_charge_active_on
from leaseframe.functions.text import natural_key
from leaseframe.operators import charges, space
from leaseframe.operators.deposits import deposits_held, deposit_held_on_unit
from leaseframe.operators.estate import (
    LEASE_UNIT_KEYS,
    PROPERTY_NAME_KEYS,
    lease_units_in_term,
    filter_by_unit_scope,
    with_property,
    with_tenant,
)
from leaseframe.operators.joins import (
    salt_for_row,
    explode_salts,
    join_children,
    splittable_join,
)
from leaseframe.operators.schedule import BILLING_LINE_KEYS
from leaseframe.reports.base import LineReport, shared_rows
from leaseframe.selection import FlagFilter, TextFilter, matches_filter

VACANT_LABEL = "Vacant"

_BILLED_COLUMNS = {
    "billed_weekly": "Weekly",
    "billed_monthly": "Monthly",
    "billed_quarterly": "Quarterly",
    "billed_annually": "Annually",
}


@dataclass(frozen=True)
class DetailedRentRoll(LineReport):
    """One row per active unit, in-term lease, current charge, future rent step of that item and deposit invoice.

    Charges are deduplicated on item, amount, frequency and date. Each invoiced deposit on a unit, from any lease,
    repeats the unit's rows and therefore multiplies its totals. Set `with_invoices=False` to exclude the deposits.
    """

    SECTIONS = ("detail", "headings", "charge_totals", "property_totals")

    as_of: date
    statuses: TextFilter = None
    items: TextFilter = None
    floor_plans: TextFilter = None
    month_to_month: FlagFilter = None
    with_invoices: bool = True

    def lines(self) -> DataFrame:
        """Return the detail rows. `amount_fix` divides a charge's amount across its steps so that it sums correctly.

        `deposit_held` repeats on every row of its unit and lease, so sum it from `headings` instead.
        """
        detail_df = self._invoiced_lines().select(
            *PROPERTY_NAME_KEYS,
            "property_id",
            "unit_id",
            "unit_name",
            "unit_order",
            "area",
            "available",
            "lease_id",
            "lease_name",
            "move_in",
            "lease_end",
            "item_id",
            "amount",
            "frequency",
            "effective_date",
            "next_date",
            "next_amount",
            "invoice_number",
            *alias_columns(
                **_heading_columns(),
                amount_psf=ratio_or_zero("amount", "area"),
                amount_fix=F.expr("amount / coalesce(steps, 1)"),
                annual_amount=to_detailed_annual(),
            ),
        )
        return detail_df.withColumn("annual_psf", to_detailed_annual("amount_psf"))

    def order(self) -> list[ColumnOrName]:
        return ["unit_order", "item_id", "next_date", "unit_id", "lease_id"]

    def headings(self) -> DataFrame:
        """Return the tenant, dates and deposit held for each unit and lease, or vacant unit.

        A lease's deposit is shown on the unit it is held on and is 0 on the lease's other units.
        """
        unit_leases_df = space.join_units_to_leases(
            self.portfolio,
            space.with_lease_count(self._units, self._held),
            self._tenancies(),
        )
        return unit_leases_df.withColumns(_heading_columns()).select(
            *PROPERTY_NAME_KEYS,
            "property_id",
            "unit_id",
            "unit_name",
            "area",
            "available",
            "lease_id",
            "lease_name",
            "tenant_name",
            "move_in",
            "lease_end",
            "deposit_held",
        )

    def charge_totals(self) -> DataFrame:
        """Return the `detail` row count and the raw and annualized sums of `amount_fix` per unit and lease name.

        Steps and invoices only repeat rows, so their counts are used as multipliers to avoid a join fan-out.
        """
        line_totals_df = (
            _merged(self._billing)
            .groupBy(*BILLING_LINE_KEYS)
            .agg(
                *alias_columns(
                    lines=F.count("*"),
                    amount=F.sum("amount"),
                    annual=F.sum(to_detailed_annual()),
                )
            )
        )
        step_counts_df = (
            self._stepped_charges()
            .groupBy(*BILLING_LINE_KEYS)
            .agg(*alias_columns(steps=F.sum("steps"), stepped=F.count("*")))
        )
        lease_unit_totals_df = (
            line_totals_df.join(step_counts_df, BILLING_LINE_KEYS, "left")
            .groupBy(*LEASE_UNIT_KEYS)
            .agg(
                F.expr("sum(lines * coalesce(steps, 1)) AS lines"),
                F.expr("sum(amount * coalesce(stepped, 1)) AS amount"),
                F.expr("sum(annual * coalesce(stepped, 1)) AS annual"),
            )
        )
        invoice_counts_df = (
            self._invoices().groupBy("unit_id").agg(F.count("*").alias("invoices"))
        )
        units_df = space.with_lease_count(self._units, self._held).join(
            invoice_counts_df, "unit_id", "left"
        )
        return (
            space.join_units_to_leases(
                self.portfolio,
                units_df,
                self._held.join(lease_unit_totals_df, LEASE_UNIT_KEYS, "left"),
            )
            .groupBy("unit_id", "lease_name")
            .agg(
                *carried(*PROPERTY_NAME_KEYS, "unit_name"),
                F.expr(
                    "sum(coalesce(lines, 1) * coalesce(invoices, 1)) AS detail_rows"
                ),
                F.expr("sum(amount * coalesce(invoices, 1)) AS amount_total"),
                F.expr("sum(annual * coalesce(invoices, 1)) AS annual_total"),
            )
        )

    def property_totals(self) -> DataFrame:
        """Return occupied and vacant unit counts, areas and rates per property, with current charges for all items.

        A unit is occupied if any of its leases has a named tenant and vacant if any has none, so it can be both.
        """
        billed_df = (
            _merged(self._current_charges())
            .groupBy(*LEASE_UNIT_KEYS)
            .agg(
                F.sum("amount").alias("billed_total"),
                *(
                    F.sum(amount_if_frequency(frequency)).alias(name)
                    for name, frequency in _BILLED_COLUMNS.items()
                ),
            )
        )
        unit_totals_df = (
            self._held.join(billed_df, LEASE_UNIT_KEYS, "left")
            .groupBy("unit_id")
            .agg(
                F.expr("bool_or(tenant_name IS NOT NULL) AS occupied"),
                F.expr("bool_or(tenant_name IS NULL) AS vacant"),
                *(
                    F.sum(name).alias(name)
                    for name in ("billed_total", *_BILLED_COLUMNS)
                ),
            )
        )
        totals_df = (
            self._units.join(unit_totals_df, "unit_id", "left")
            .fillna({"occupied": False, "vacant": True})
            .groupBy("property_id")
            .agg(
                *carried(*PROPERTY_NAME_KEYS),
                F.expr("count(*) AS units"),
                F.expr("count_if(occupied) AS occupied_units"),
                F.expr("count_if(vacant) AS vacant_units"),
                F.expr(
                    "coalesce(sum(area) FILTER (WHERE occupied), 0) AS occupied_area"
                ),
                F.expr("coalesce(sum(area) FILTER (WHERE vacant), 0) AS vacant_area"),
                F.sum("billed_total").alias("billed_total"),
                *(sum_or_zero(name).alias(name) for name in _BILLED_COLUMNS),
            )
        )
        return totals_df.withColumn(
            "total_area", F.expr("occupied_area + vacant_area")
        ).withColumns(
            {
                "unit_occupancy": F.try_divide("occupied_units", "units"),
                "unit_vacancy": F.try_divide("vacant_units", "units"),
                "area_occupancy": F.try_divide("occupied_area", "total_area"),
                "area_vacancy": F.try_divide("vacant_area", "total_area"),
            }
        )

    @cached_property
    def _units(self) -> DataFrame:
        """Selected active units. The natural sort key is computed here, once per unit rather than per detail row."""
        is_selected = (F.col("unit_status") == space.ACTIVE_STATUS) & matches_filter(
            "floor_plan", self.floor_plans
        )
        units_df = space.units_with_area(self.portfolio, self.as_of).filter(is_selected)
        return with_property(units_df, self.portfolio, self.scope).withColumn(
            "unit_order", natural_key("unit_name")
        )

    @shared_rows
    def _held(self) -> DataFrame:
        """In-term lease-unit pairs with their tenant. All consumers reuse the shuffle from the final `distinct`."""
        lease_units_df = lease_units_in_term(
            self.portfolio, self.as_of, self.scope, self.statuses, self.month_to_month
        )
        with_tenant_df = with_tenant(lease_units_df, self.portfolio, "left")
        return with_tenant_df.select(
            *LEASE_UNIT_KEYS, "lease_name", "move_in", "lease_end", "tenant_name"
        ).distinct()

    @cached_property
    def _amounts(self) -> DataFrame:
        """Current and future amounts of the selected charges billable on `as_of`, with each charge's `steps` count.

        The result is materialized so that the largest table is scanned only once. No shuffle of that table is needed
        if it is bucketed by charge.
        """
        portfolio = self.portfolio
        is_billable = charges.is_billable_on(self.as_of)
        is_future_step = is_recurring() & (F.col("effective_date") > self.as_of)
        amounts_df = charges.amounts_in_scope(portfolio, self.scope).filter(
            "effective_date IS NOT NULL"
        )
        amounts_df = amounts_df.filter(is_billable | is_future_step).distinct()
        charge_aggs = {
            "since": F.max(F.when(is_billable, F.col("effective_date"))),
            "steps": F.sum(F.when(is_future_step, 1)),
        }
        active_charges_df = portfolio.charges.filter(
            is_charge_active_on(self.as_of) & matches_filter("item_id", self.items)
        )
        active_charges_df = active_charges_df.select(
            "charge_id", *BILLING_LINE_KEYS
        ).dropna()
        if "lease_recurring_charge_amounts" in portfolio.bucketed:
            window_cols = {
                name: agg.over(Window.partitionBy("charge_id"))
                for name, agg in charge_aggs.items()
            }
            joined_df = amounts_df.withColumns(window_cols).join(
                active_charges_df, "charge_id"
            )
        else:
            charge_stats_df = active_charges_df.join(
                amounts_df.groupBy("charge_id").agg(*alias_columns(**charge_aggs)),
                "charge_id",
            )
            joined_df = splittable_join(amounts_df, charge_stats_df, ["charge_id"])
        return materialize(
            joined_df.filter("effective_date >= since").drop("since"), "current-charges"
        )

    @cached_property
    def _billing(self) -> DataFrame:
        # Filter null keys explicitly: joins would infer this filter for only some consumers, preventing shuffle reuse.
        current_df = self._amounts.filter(F.col("effective_date") <= self.as_of)
        return current_df.filter("lease_id IS NOT NULL AND unit_id IS NOT NULL")

    def _tenancies(self) -> DataFrame:
        """Return lease-unit pairs with their deposit. Spark eliminates the join when its columns are unused."""
        deposits_df = deposits_held(self.portfolio, self.scope).select(
            "lease_id", "deposit_unit_name", "held"
        )
        return self._held.join(deposits_df, "lease_id", "left")

    def _invoiced_lines(self) -> DataFrame:
        """Left join each unit's leases and charges to the item's future steps and the unit's deposit invoices.

        Both joins fan out, so their keys are salted to spread large groups of steps or invoices across tasks.
        """
        steps_df = self._amounts.filter(F.col("effective_date") > self.as_of).select(
            *BILLING_LINE_KEYS,
            *alias_columns(
                next_date=F.col("effective_date"),
                next_amount=F.col("amount"),
                steps=F.col("steps"),
            ),
            salt_for_row(F.hash("effective_date", "amount"), F.col("steps")).alias(
                "step_block"
            ),
        )
        invoice_counts_df = (
            self._invoices().groupBy("unit_id").agg(F.count("*").alias("invoices"))
        )
        if "lease_deposits" in self.portfolio.bucketed:
            invoices_with_count_df = self._invoices().withColumn(
                "invoices", F.count("*").over(Window.partitionBy("unit_id"))
            )
        else:
            invoices_with_count_df = splittable_join(
                self._invoices(), invoice_counts_df, ["unit_id"]
            )
        salted_invoices_df = invoices_with_count_df.select(
            "unit_id",
            "invoice_number",
            salt_for_row(F.hash("deposit_id"), F.col("invoices")).alias(
                "invoice_block"
            ),
        )
        units_df = space.with_lease_count(self._units, self._held).join(
            invoice_counts_df, "unit_id", "left"
        )
        return (
            space.join_units_to_leases(
                self.portfolio, units_df, self._charged_tenancies()
            )
            .withColumn("step_block", explode_salts(F.col("most_steps")))
            .join(steps_df, [*BILLING_LINE_KEYS, "step_block"], "left")
            .filter("steps IS NOT NULL OR most_steps IS NULL")
            .withColumn("invoice_block", explode_salts(F.col("invoices")))
            .join(salted_invoices_df, ["unit_id", "invoice_block"], "left")
            .filter("invoice_number IS NOT NULL OR invoices IS NULL")
        )

    def _charged_tenancies(self) -> DataFrame:
        """Return one row per lease-unit pair and deduplicated charge, or a single row for a pair without charges.

        `most_steps` is the maximum step count among the item's charges.
        """
        deduplicated_df = self._billing.groupBy(*_merged(self._billing).columns).agg(
            F.max("steps").alias("steps")
        )
        max_steps_df = deduplicated_df.groupBy(*BILLING_LINE_KEYS).agg(
            F.max("steps").alias("most_steps")
        )
        tenancies_df = self._tenancies().join(max_steps_df, LEASE_UNIT_KEYS, "left")
        # A struct join key is null-safe, so a pair without charges (null `item_id`) still matches its placeholder row.
        join_key = F.struct(*BILLING_LINE_KEYS).alias("line")
        return join_children(
            tenancies_df.withColumn("line", join_key),
            deduplicated_df.select(join_key, "amount", "frequency", "effective_date"),
            ["line"],
            childless=F.isnull("item_id"),
            all_keys=self._held.withColumn(
                "item_id", F.lit(None).cast("string")
            ).select(join_key),
        )

    def _current_charges(self) -> DataFrame:
        active_charges_df = charges.active_charges(
            self.portfolio, self.as_of, self.scope
        )
        in_term_charges_df = active_charges_df.join(
            self._held.select(*LEASE_UNIT_KEYS), LEASE_UNIT_KEYS
        )
        return in_term_charges_df.join(
            charges.current_amounts(self.portfolio, self.as_of, self.scope), "charge_id"
        )

    def _stepped_charges(self) -> DataFrame:
        """Return the currently billable charges that have future steps, with their step count."""
        return (
            self._billing.filter("steps > 0")
            .select("charge_id", *BILLING_LINE_KEYS, "steps")
            .distinct()
        )

    def _invoices(self) -> DataFrame:
        is_included = F.col("invoice_number").isNotNull() & F.lit(self.with_invoices)
        deposits_df = filter_by_unit_scope(
            self.portfolio.deposits.filter(is_included), self.portfolio, self.scope
        )
        return deposits_df.select("unit_id", "deposit_id", "invoice_number")


def _heading_columns() -> dict[str, Column]:
    return {
        "tenant_name": F.coalesce("tenant_name", F.lit(VACANT_LABEL)),
        "deposit_held": zero_if_null(deposit_held_on_unit()),
    }


def _merged(charges_df: DataFrame) -> DataFrame:
    """Deduplicate charges on lease, unit, item, amount, frequency and date."""
    return charges_df.drop("charge_id", "steps").distinct()
