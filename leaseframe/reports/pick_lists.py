"""Available options for each report filter, given the filters already applied."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    flag_label,
)
from leaseframe.functions.entries import filter_active_entries
from leaseframe.functions.tenure import is_charge_active_on
from leaseframe.operators.estate import (
    LEASE_UNIT_KEYS,
    leased_units,
    leases_in_scope,
    units_in_scope,
    with_lease_property,
    with_tenant,
)
from leaseframe.operators.lookups import with_area_types
from leaseframe.operators.ranking import with_row_number
from leaseframe.selection import UNFILTERED_SCOPE, Scope, TextFilter, matches_filter
from leaseframe.sources.portfolio import Portfolio

LEASE_STATUSES = ("current", "canceled", "terminated", "future")
UNKNOWN_STATUS_LABEL = "null"
_PROPERTY_KEYS = ["property_id"]

# SQL expression for each month-to-month flag format used by the report filters.
_FLAG_FORMATS = {
    "True/False": "if(month_to_month, 'True', 'False')",
    "YES/NO": "CASE month_to_month WHEN true THEN 'YES' WHEN false THEN 'NO' END",
    "true/false": "CAST(month_to_month AS string)",
    "boolean": "month_to_month",
}


def _status_label() -> Column:
    return F.when(F.col("status").isin(*LEASE_STATUSES), F.initcap("status")).otherwise(
        UNKNOWN_STATUS_LABEL
    )


def _is_active() -> Column:
    return F.expr("property_status = 'Active'")


def _select_distinct_options(
    df: DataFrame, *columns: str, descending: bool = False
) -> DataFrame:
    sort_fn = F.desc_nulls_first if descending else F.asc_nulls_last
    return df.select(*columns).distinct().orderBy(*map(sort_fn, columns))


def _build_list_entry(
    list_name: str, value: ColumnOrName, condition: Column | None = None
) -> Column:
    entry = F.struct(
        *alias_columns(list_name=F.lit(list_name), list_value=as_column(value))
    )
    return entry if condition is None else F.when(condition, entry)


def _explode_list_entries(
    df: DataFrame, keys: list[str], *entries: Column
) -> DataFrame:
    """Explode each row into one row per applicable entry, with columns `keys`, `list_name` and `list_value`."""
    return df.select(*keys, F.inline(F.array(*entries))).filter("list_name IS NOT NULL")


def _merged(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    ).distinct()


@dataclass(frozen=True)
class PickLists:
    """Filter options within a scope, including nulls. `statuses` filters the lease names and insurance types.

    The `..._lists` methods build several lists for every entity or property in one pass, ready to be stored and
    served. The other methods each return one sorted list for the whole scope.
    """

    portfolio: Portfolio
    scope: Scope = UNFILTERED_SCOPE
    statuses: TextFilter = None

    def entities(self) -> DataFrame:
        """Return the company's legal entities."""
        return _select_distinct_options(
            self.portfolio.properties.filter(self.scope.owned()), "entity_id"
        )

    def property_names(self) -> DataFrame:
        """Return the property names that pass the scope's entity, property type and `active_only` filters."""
        return _select_distinct_options(self._on_offer, "property_name")

    def property_types(self) -> DataFrame:
        """Return the types of the active, selectable properties."""
        return _select_distinct_options(
            self._on_offer.filter(_is_active()), "property_type"
        )

    def property_areas(self) -> DataFrame:
        """Return the names of active, selectable properties that have units, with the maximum base area per name."""
        areas_df = self._on_offer.filter(_is_active()).join(
            self._base_areas(), "property_id"
        )
        max_areas_df = areas_df.groupBy("property_name").agg(
            F.max("area").alias("total_area")
        )
        return _select_distinct_options(max_areas_df, "property_name", "total_area")

    def lease_statuses(
        self, with_end_only: bool = False, labels: bool = False
    ) -> DataFrame:
        """Return the statuses of leases on in-scope units.

        `with_end_only` keeps only leases with an end date, and `labels` returns capitalized display labels.
        """
        df = (
            self._tenancies.filter("lease_end IS NOT NULL")
            if with_end_only
            else self._tenancies
        )
        return _select_distinct_options(
            df.withColumn("status", _status_label()) if labels else df, "status"
        )

    def month_to_month(self, flag_format: str = "True/False") -> DataFrame:
        """Return the month-to-month flags of leases on in-scope units.

        `flag_format` is one of `True/False`, `YES/NO`, `true/false` or `boolean`.
        """
        formatted_df = self._tenancies.withColumn(
            "month_to_month", F.expr(_FLAG_FORMATS[flag_format])
        )
        return _select_distinct_options(formatted_df, "month_to_month")

    def lease_names(self) -> DataFrame:
        """Return the names of leases whose lease-level property is in scope."""
        return _select_distinct_options(self._own_leases(), "lease_name")

    def lease_names_with_charge(self) -> DataFrame:
        """Return the names of leases with a charge on an in-scope unit, in descending order."""
        return _select_distinct_options(
            self._leases_with(self.portfolio.charges), "lease_name", descending=True
        )

    def lease_names_with_deposit(self) -> DataFrame:
        """Return the names of leases with a deposit on an in-scope unit, in descending order."""
        return _select_distinct_options(
            self._leases_with(self.portfolio.deposits), "lease_name", descending=True
        )

    def items(self, as_of: date) -> DataFrame:
        """Return the item IDs of charges not terminated before `as_of`."""
        return _select_distinct_options(self._running_charges(as_of), "item_id")

    def floor_plans(self) -> DataFrame:
        """Return the floor plans. A missing floor plan appears as a single space character."""
        return _select_distinct_options(self._units, "floor_plan")

    def area_types(self, with_class: bool = False) -> DataFrame:
        """Return the area measurement types (null for unmeasured units), optionally paired with the unit class."""
        return _select_distinct_options(
            self._measured_units(), "area_type", *(["unit_class"] if with_class else [])
        )

    def deposit_types(self) -> DataFrame:
        """Return the distinct (`deposit_type`, `refundable`) pairs among the company's own deposits."""
        return _select_distinct_options(
            self._own_deposits(), "deposit_type", "refundable"
        )

    def insurance_types(self, start: date, end: date) -> DataFrame:
        """Return the types of policies that expire between `start` and `end`, inclusive."""
        return _select_distinct_options(
            self._expiring_policies(start, end), "insurance_type"
        )

    def cascade(self, as_of: date) -> DataFrame:
        """Return one company's cascading filter options as `list_name`, `list_value` and `position`.

        Each list is restricted by the preceding filters, in the order entity, property type, property, status. Here
        `statuses` filters only the lease names with a charge or a deposit, which are sorted in descending order.
        """
        if self.scope.company_id is None:
            raise ValueError(
                "pick lists need a company, so that nobody is shown another company's names"
            )
        properties_df = self.portfolio.properties
        all_types_scope = replace(self.scope, property_types=None)
        options_df = _merged(
            _explode_list_entries(
                properties_df.filter(self.scope.owned()),
                [],
                _build_list_entry("entity", "entity_id"),
            ),
            _explode_list_entries(
                properties_df.filter(all_types_scope.on_offer() & _is_active()),
                [],
                _build_list_entry("property_type", "property_type"),
            ),
            _explode_list_entries(
                self._on_offer, [], _build_list_entry("property", "property_name")
            ),
            _explode_list_entries(
                leases_in_scope(self.portfolio, self.scope),
                [],
                _build_list_entry("name", "lease_name"),
            ),
            self._lists_through_units().drop(*_PROPERTY_KEYS),
            self.unit_and_item_lists(as_of).drop(*_PROPERTY_KEYS),
        )
        desc_sort_key = F.when(
            F.col("list_name").isin("name_with_charge", "name_with_deposit"),
            F.col("list_value"),
        )
        sort_cols = [F.desc_nulls_first(desc_sort_key), F.asc_nulls_last("list_value")]
        company_col = (
            F.lit(self.scope.company_id).cast("long").alias("company_relation_id")
        )
        return with_row_number(
            options_df.select(company_col, "*"), "list_name", sort_cols, "position"
        )

    def property_lists(self) -> DataFrame:
        """Build the `property`, `property_type` and `active_property` (with base area) lists per company and entity."""
        entries_df = _explode_list_entries(
            self._on_offer.join(self._base_areas(), "property_id", "left"),
            ["company_relation_id", "entity_id", "area"],
            _build_list_entry("property", "property_name"),
            _build_list_entry("active_property", "property_name", _is_active()),
            _build_list_entry("property_type", "property_type", _is_active()),
        )
        return entries_df.groupBy(
            "company_relation_id", "entity_id", "list_name", "list_value"
        ).agg(
            F.expr(
                "max(area) FILTER (WHERE list_name = 'active_property') AS total_area"
            )
        )

    def lease_lists(self) -> DataFrame:
        """Build three status lists, the month-to-month list and three lease name lists per property."""
        names_df = _explode_list_entries(
            self._own_leases(), _PROPERTY_KEYS, _build_list_entry("name", "lease_name")
        )
        return _merged(self._lists_through_units(), names_df)

    def _lists_through_units(self) -> DataFrame:
        has_lease_unit = F.col("holds")
        matches_status = matches_filter("status", self.statuses)
        return _explode_list_entries(
            self._lease_unit_links()
            .join(self._units, "unit_id")
            .join(self.portfolio.leases, "lease_id"),
            _PROPERTY_KEYS,
            _build_list_entry("status", "status", has_lease_unit),
            _build_list_entry(
                "status_with_end",
                "status",
                has_lease_unit & F.col("lease_end").isNotNull(),
            ),
            _build_list_entry("status_label", _status_label(), has_lease_unit),
            _build_list_entry(
                "month_to_month", F.expr(_FLAG_FORMATS["True/False"]), has_lease_unit
            ),
            _build_list_entry(
                "name_with_charge", "lease_name", matches_status & F.col("has_charge")
            ),
            _build_list_entry(
                "name_with_deposit", "lease_name", matches_status & F.col("has_deposit")
            ),
        )

    def unit_and_item_lists(self, as_of: date) -> DataFrame:
        """Build the `floor_plan`, `unit_class`, `area_type` and `item` lists per property."""
        return _merged(
            _explode_list_entries(
                self._units,
                _PROPERTY_KEYS,
                _build_list_entry("floor_plan", "floor_plan"),
                _build_list_entry("unit_class", "unit_class"),
            ),
            _explode_list_entries(
                self._measured_units(),
                _PROPERTY_KEYS,
                _build_list_entry("area_type", "area_type"),
            ),
            _explode_list_entries(
                self._running_charges(as_of),
                _PROPERTY_KEYS,
                _build_list_entry("item", "item_id"),
            ),
        )

    def deposit_and_insurance_lists(self, start: date, end: date) -> DataFrame:
        """Build the `deposit_type` (with its `refundable` flag) and `insurance_type` lists per property."""
        return _merged(
            _explode_list_entries(
                self._expiring_policies(start, end),
                _PROPERTY_KEYS,
                _build_list_entry("insurance_type", "insurance_type"),
            ),
            _explode_list_entries(
                self._own_deposits(),
                [*_PROPERTY_KEYS, "refundable"],
                _build_list_entry("deposit_type", "deposit_type"),
            ),
        )

    @cached_property
    def _on_offer(self) -> DataFrame:
        return self.portfolio.properties.filter(self.scope.on_offer())

    @cached_property
    def _units(self) -> DataFrame:
        return units_in_scope(self.portfolio, self.scope)

    @cached_property
    def _tenancies(self) -> DataFrame:
        return self.portfolio.lease_units.join(self._units, "unit_id").join(
            self.portfolio.leases, "lease_id"
        )

    def _lease_unit_links(self) -> DataFrame:
        """Return distinct lease-unit pairs with a flag per source table, so a single join covers all three tables."""
        portfolio = self.portfolio
        tables_by_flag = {
            "holds": portfolio.lease_units,
            "has_charge": portfolio.charges,
            "has_deposit": portfolio.deposits,
        }
        pair_dfs = (
            df.select(*LEASE_UNIT_KEYS, F.lit(flag).alias("flag"))
            for flag, df in tables_by_flag.items()
        )
        flag_aggs = (
            F.bool_or(F.col("flag") == flag).alias(flag) for flag in tables_by_flag
        )
        return (
            self.scope.narrow(reduce(DataFrame.union, pair_dfs), "unit_id", self._units)
            .groupBy(*LEASE_UNIT_KEYS)
            .agg(*flag_aggs)
        )

    def _base_areas(self) -> DataFrame:
        return self.portfolio.units.groupBy("property_id").agg(
            F.sum("base_area").alias("area")
        )

    def _own_leases(self) -> DataFrame:
        return leases_in_scope(self.portfolio, self.scope).filter(
            matches_filter("status", self.statuses)
        )

    def _leases_with(self, df: DataFrame) -> DataFrame:
        leases_df = self.portfolio.leases.filter(
            matches_filter("status", self.statuses)
        )
        return df.join(self._units, "unit_id").join(leases_df, "lease_id")

    def _running_charges(self, as_of: date) -> DataFrame:
        return self.portfolio.charges.filter(is_charge_active_on(as_of)).join(
            self._units, "unit_id"
        )

    def _measured_units(self) -> DataFrame:
        return with_area_types(self._units, self.portfolio)

    def _own_deposits(self) -> DataFrame:
        deposits_df = self.portfolio.deposits.withColumn(
            "refundable", flag_label("refundable")
        )
        scoped_deposits_df = deposits_df.join(
            leases_in_scope(self.portfolio, self.scope), "lease_id"
        )
        return scoped_deposits_df.filter("deposit_company_id = company_relation_id")

    def _expiring_policies(self, start: date, end: date) -> DataFrame:
        portfolio = self.portfolio
        policies = filter_active_entries(
            "insurances", "insurance_type", "expiration_date"
        )
        expiring_types = F.filter(
            policies, lambda policy: policy.expiration_date.between(start, end)
        ).insurance_type
        policies_df = portfolio.leases.filter(
            matches_filter("status", self.statuses)
        ).withColumn("insurance_type", F.explode(expiring_types))
        policies_with_units_df = policies_df.join(
            leased_units(portfolio).select("lease_id").distinct(), "lease_id"
        )
        return with_tenant(
            with_lease_property(policies_with_units_df, portfolio, self.scope),
            portfolio,
        )
