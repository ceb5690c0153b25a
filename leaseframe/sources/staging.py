"""The 23 staging views, one per application table, which rename columns and filter out soft-deleted rows.

Views are lazy plans over the source tables and are not materialized. A nested record is filtered on its own
`deleted_at` only, never on its parent's, as if it came from a separate table.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.functions.columns import get_scalar_columns, quoted

TableReader = Callable[[str], DataFrame]
TableSqlProvider = Callable[[str], str]

NO_FLOOR_PLAN = " "
_HAS_RECOVERY_CONTROL = (
    "recovery_control_id IS NOT NULL AND recovery_control IS NOT NULL"
)


@dataclass(frozen=True)
class _TableView:
    """A view over a top-level table of the export."""

    table: str
    renames: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, staging: "Staging", name: str) -> DataFrame:
        df = staging.read(self.table).withColumnsRenamed(dict(self.renames))
        return df.fillna(dict(self.defaults)) if self.defaults else df

    def statement(
        self, staging: "Staging", name: str, get_table_sql: TableSqlProvider
    ) -> str:
        return _build_projection_sql(
            get_table_sql(self.table), staging, name, self.defaults
        )


@dataclass(frozen=True)
class _ExplodedView:
    """A view that explodes a nested array into one row per element, including the parent's keys."""

    parent: str
    entries: str
    parent_keys: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, staging: "Staging", name: str) -> DataFrame:
        if staging.read_entries:
            return staging.read_entries(name.removeprefix("stg_")).withColumnsRenamed(
                dict(self.renames)
            )
        exploded_df = staging.all_rows(self.parent).select(
            *self.parent_keys, F.explode(self.entries).alias("entry")
        )
        return exploded_df.select(*self.parent_keys, "entry.*").withColumnsRenamed(
            dict(self.renames)
        )

    def statement(
        self, staging: "Staging", name: str, get_table_sql: TableSqlProvider
    ) -> str:
        if staging.read_entries:
            source_sql = get_table_sql(name.removeprefix("stg_"))
        else:
            parent_sql = VIEWS[self.parent].statement(
                staging, self.parent, get_table_sql
            )
            source_sql = f"SELECT {', '.join(self.parent_keys)}, inline({self.entries}) FROM ({parent_sql})"
        return _build_projection_sql(source_sql, staging, name, {})


@dataclass(frozen=True)
class _RecoveryControlView:
    """A view that deduplicates the recovery controls nested in charges, keeping the copy with the lowest charge id."""

    renames: Mapping[str, str]

    def __call__(self, staging: "Staging", name: str) -> DataFrame:
        if staging.read_entries:
            return staging.read_entries(name.removeprefix("stg_")).withColumnsRenamed(
                dict(self.renames)
            )
        return (
            staging.read("lease_recurring_charges")
            .filter(_HAS_RECOVERY_CONTROL)
            .groupBy("recovery_control_id")
            .agg(F.min_by("recovery_control", "id").alias("control"))
            .selectExpr("recovery_control_id AS id", "control.*")
            .withColumnsRenamed(dict(self.renames))
        )

    def statement(
        self, staging: "Staging", name: str, get_table_sql: TableSqlProvider
    ) -> str:
        if staging.read_entries:
            return _build_projection_sql(
                get_table_sql(name.removeprefix("stg_")), staging, name, {}
            )
        controls_sql = (
            "SELECT recovery_control_id, min_by(recovery_control, id) AS control "
            f"FROM ({get_table_sql('lease_recurring_charges')}) WHERE {_HAS_RECOVERY_CONTROL} GROUP BY recovery_control_id"
        )
        return _build_projection_sql(
            f"SELECT recovery_control_id AS id, control.* FROM ({controls_sql})",
            staging,
            name,
            {},
        )


# View definitions. Each produces rows with staging column names, before the soft-delete filter is applied.
VIEWS: Mapping[str, _TableView | _ExplodedView | _RecoveryControlView] = {
    "stg_properties": _TableView(
        "properties",
        {
            "id": "property_id",
            "name": "prop_name",
            "property_location_id": "location_id",
            "department": "department_id",
            "status": "property_status",
        },
    ),
    "stg_property_charge_controls": _ExplodedView(
        "stg_properties", "charge_controls", ("property_id",)
    ),
    "stg_property_square_footage_items": _ExplodedView(
        "stg_properties",
        "square_footage_items",
        ("property_id",),
        {"sq_ft": "property_sq_ft_value"},
    ),
    "stg_units": _TableView(
        "units",
        {
            "id": "unit_id",
            "name": "unit_name",
            "floorplan": "floor_plan",
            "total_square_footage": "base_unit_sq_ft",
            "status": "unit_status_raw",
        },
        defaults={"floor_plan": NO_FLOOR_PLAN},
    ),
    "stg_unit_square_footage_items": _ExplodedView(
        "stg_units", "square_footage_items", ("unit_id",), {"sq_ft": "unit_sq_ft_value"}
    ),
    "stg_unit_utilities": _ExplodedView(
        "stg_units",
        "utilities",
        ("unit_id",),
        {"name": "utility_name", "description": "utility_description"},
    ),
    "stg_tenants": _TableView(
        "tenants",
        {"tenant_id": "external_tenant_id", "id": "tenant_id", "name": "tenant_name"},
    ),
    "stg_leases": _TableView(
        "leases",
        {
            "id": "lease_id",
            "name": "lease_name",
            "created_at": "lease_created_at",
            "status": "lease_raw_status",
            "month_to_month": "month_to_month_flag",
        },
    ),
    "stg_rent_percentages": _ExplodedView(
        "stg_leases", "rent_percentages", ("lease_id",)
    ),
    "stg_insurances": _ExplodedView(
        "stg_leases", "insurances", ("lease_id", "property_id"), {"id": "insurance_id"}
    ),
    "stg_lease_late_charges": _ExplodedView(
        "stg_leases", "late_charges", ("lease_id",), {"id": "lease_late_charge_id"}
    ),
    "stg_lease_late_charge_steps": _ExplodedView(
        "stg_lease_late_charges",
        "steps",
        ("lease_late_charge_id",),
        {"id": "lease_late_charge_step_id"},
    ),
    "stg_lease_units": _TableView("lease_units"),
    "stg_lease_recurring_charges": _TableView(
        "lease_recurring_charges",
        {"id": "recurring_charge_id", "order_entry_item_id": "item_id"},
    ),
    "stg_lease_recurring_charge_cpi_controls": _ExplodedView(
        "stg_lease_recurring_charges",
        "cpi_controls",
        ("recurring_charge_id",),
        {"recurring_charge_id": "lease_recurring_charge_id"},
    ),
    "stg_cpi_history": _ExplodedView(
        "stg_lease_recurring_charges",
        "cpi_history",
        ("recurring_charge_id",),
        {"created_at": "cpi_history_created_at"},
    ),
    "stg_lease_recovery_control": _RecoveryControlView(
        {"id": "lease_recovery_control_id", "name": "recovery_control_name"}
    ),
    "stg_recovery_control_expense_category": _ExplodedView(
        "stg_lease_recovery_control",
        "expense_categories",
        ("lease_recovery_control_id",),
    ),
    "stg_lease_recurring_charge_amounts": _TableView("lease_recurring_charge_amounts"),
    "stg_lease_deposits": _TableView("lease_deposits", {"id": "lease_deposit_id"}),
    "stg_lease_deposit_refunds": _ExplodedView(
        "stg_lease_deposits",
        "refunds",
        ("lease_deposit_id",),
        {"id": "lease_deposit_refund_id"},
    ),
    "stg_lease_options": _TableView("lease_options", {"id": "lease_option_id"}),
    "stg_sales_entry": _TableView("sales_entry"),
}


def get_source_column_names(
    view: str, columns: list[str], flat: bool = True
) -> list[str]:
    """Map a view's columns to their source names. In a flat child table, parent keys already have the staged name."""
    parent_keys = getattr(VIEWS[view], "parent_keys", ()) if flat else ()
    staged_to_source = {
        staged: name
        for name, staged in VIEWS[view].renames.items()
        if name not in parent_keys
    }
    return [staged_to_source.get(column, column) for column in columns]


def build_view_sql(
    staging: "Staging", name: str, get_table_sql: TableSqlProvider
) -> str:
    """Build the SQL for a flat catalog view. `get_table_sql` returns the SQL for each source table of `staging`."""
    columns = ", ".join(map(quoted, get_scalar_columns(staging.all_rows(name))))
    return f"SELECT {columns} FROM ({VIEWS[name].statement(staging, name, get_table_sql)}) WHERE deleted_at IS NULL"


def _build_projection_sql(
    source_sql: str, staging: "Staging", name: str, defaults: Mapping[str, str]
) -> str:
    """Build the SQL that projects the result of `source_sql` onto a view's columns."""
    flat = staging.read_entries is not None
    staged_columns = (
        get_scalar_columns(staging.all_rows(name))
        if flat
        else staging.all_rows(name).columns
    )
    exprs = dict(
        zip(
            staged_columns,
            map(quoted, get_source_column_names(name, staged_columns, flat)),
        )
    )
    exprs |= {
        column: f"coalesce({exprs[column]}, '{default}')"
        for column, default in defaults.items()
    }
    return f"SELECT {', '.join(f'{expr} AS {quoted(column)}' for column, expr in exprs.items())} FROM ({source_sql})"


class Staging:
    """Staging views over the tables that `read` loads by name. `read_entries`, if given, loads flat child tables."""

    def __init__(self, read: TableReader, read_entries: TableReader | None = None):
        self.read = read
        self.read_entries = read_entries
        self._built: dict[str, DataFrame] = {}

    def all_rows(self, name: str) -> DataFrame:
        """Return a view's rows, including soft-deleted ones."""
        if name not in self._built:
            self._built[name] = VIEWS[name](self, name)
        return self._built[name]

    def view(self, name: str) -> DataFrame:
        """Return a view without soft-deleted rows. Nested arrays are kept so reports can read them without a join."""
        return self.all_rows(name).filter("deleted_at IS NULL")

    def publish(self) -> None:
        """Register every view as a flat temporary view for SQL users, replacing any earlier registration."""
        for name in VIEWS:
            view_df = self.view(name)
            view_df.select(*get_scalar_columns(view_df)).createOrReplaceTempView(name)

    def counts(self) -> DataFrame:
        """Return the source, staged and soft-deleted row counts for each view, including empty views."""
        count_dfs = [
            self.all_rows(name).selectExpr(
                f"'{name}' AS view_name",
                "count(*) AS source_rows",
                "count(*) - count(deleted_at) AS staged_rows",
                "count(deleted_at) AS deleted_rows",
            )
            for name in VIEWS
        ]
        return reduce(DataFrame.union, count_dfs)

    def orphan_counts(self) -> DataFrame:
        """Count staged rows with no parent row (`orphan_rows`) for each direct child view of a top-level table."""

        def count_orphans(name: str, view: _ExplodedView) -> DataFrame:
            parents_df = (
                self.all_rows(view.parent)
                .select(view.parent_keys[0])
                .withColumnsRenamed(dict(view.renames))
            )
            orphans_df = self.view(name).join(parents_df, parents_df.columns, "anti")
            return orphans_df.selectExpr(
                f"'{name}' AS view_name", "count(*) AS orphan_rows"
            )

        child_views = {
            name: view
            for name, view in VIEWS.items()
            if isinstance(view, _ExplodedView)
        }
        count_dfs = [
            count_orphans(name, view)
            for name, view in child_views.items()
            if isinstance(VIEWS[view.parent], _TableView)
        ]
        return reduce(DataFrame.union, count_dfs)
