"""The staged tables that serve as input to every report."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from leaseframe.sources.application import entry_rows, export_table
from leaseframe.sources.export import read_table
from leaseframe.sources.staging import Staging, TableReader


@dataclass(frozen=True, eq=False)
class Portfolio:
    """The staging views, the two feeds and the billing tables, with the column names used in reports.

    A column name has the same meaning in every table, so tables join on shared keys without other columns colliding.
    Tables are loaded lazily. With `keep_deleted`, soft-deleted rows and their `deleted_at` column are retained.

    `read` loads the export tables, and `read_entries` loads child tables if the source stores them separately.
    `supplied_ledger` replaces the per-lease invoice totals. `bucketed` lists the tables that are bucketed by their
    first join key and have no hot key.
    """

    read: TableReader
    keep_deleted: bool = False
    read_entries: TableReader | None = None
    supplied_ledger: DataFrame | None = None
    bucketed: frozenset[str] = frozenset()

    @classmethod
    def from_export(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "Portfolio":
        """Create a portfolio from an export folder."""
        return cls(partial(read_table, spark, folder, file_format=file_format))

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Portfolio") -> "Portfolio":
        """Return `source` if it is already a portfolio, otherwise load it as an export folder."""
        return source if isinstance(source, cls) else cls.from_export(spark, source)

    @classmethod
    def from_application(cls, read_flat: TableReader) -> "Portfolio":
        """Create a portfolio from the application's flat tables and the feeds, using a reader such as `spark.table`."""
        read_flat = cache(read_flat)
        return cls(
            partial(export_table, read_flat),
            read_entries=partial(entry_rows, read_flat),
        )

    @classmethod
    def from_flat_files(cls, spark: SparkSession, folder: str) -> "Portfolio":
        """Create a portfolio from the application's flat tables and the feeds, stored as `<folder>/<table>.parquet`."""
        return cls.from_application(
            lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
        )

    def with_deleted_rows(self) -> "Portfolio":
        """Return a copy of this portfolio that includes soft-deleted rows."""
        return self.replace(keep_deleted=True)

    def replace(self, **changes) -> "Portfolio":
        """Return a copy of this portfolio with the given fields replaced."""
        return replace(self, **{"read": self.raw} | changes)

    @cached_property
    def raw(self) -> TableReader:
        """A memoized reader for the raw export tables."""
        return cache(self.read)

    @cached_property
    def staging(self) -> Staging:
        """The 23 staging views."""
        return Staging(self.raw, self.read_entries)

    @property
    def is_flat(self) -> bool:
        """Whether child records are stored in separate tables and must be aggregated to build the nested arrays."""
        return self.read_entries is not None

    def _view(self, name: str, renames: Mapping[str, str]) -> DataFrame:
        df = (
            self.staging.all_rows(name)
            if self.keep_deleted
            else self.staging.view(name).drop("deleted_at")
        )
        return df.withColumnsRenamed(dict(renames))

    @cached_property
    def properties(self) -> DataFrame:
        """Buildings. `company_relation_id` identifies the owner, which all reports use as the company."""
        return self._view(
            "stg_properties",
            {
                "prop_name": "property_name",
                "square_footage_items": "property_measurements",
            },
        )

    @cached_property
    def units(self) -> DataFrame:
        """Leasable spaces, each belonging to one property."""
        return self._view(
            "stg_units",
            {
                "base_unit_sq_ft": "base_area",
                "unit_status_raw": "unit_status",
                "square_footage_items": "measurements",
            },
        )

    @cached_property
    def tenants(self) -> DataFrame:
        """Tenants. `customer_id` is their identifier in the accounting service."""
        return self._view(
            "stg_tenants",
            {
                "external_tenant_id": "customer_id",
                "email": "tenant_email",
                "balance": "tenant_balance",
            },
        )

    @cached_property
    def leases(self) -> DataFrame:
        """Leases with their primary tenant. `lease_property_id` may differ from the property of their units."""
        renames = {
            "property_id": "lease_property_id",
            "company_relation_id": "lease_company_id",
            "primary_tenant_id": "tenant_id",
            "lease_raw_status": "status",
            "month_to_month_flag": "month_to_month",
        }
        return self._view("stg_leases", renames)

    @cached_property
    def lease_units(self) -> DataFrame:
        """The bridge table between leases and units. May contain duplicate pairs."""
        return self._view("stg_lease_units", {"move_in": "unit_move_in"})

    @cached_property
    def charges(self) -> DataFrame:
        """Recurring charges, each for one item of one lease and unit."""
        return self._view(
            "stg_lease_recurring_charges", {"recurring_charge_id": "charge_id"}
        )

    @cached_property
    def amounts(self) -> DataFrame:
        """Historical and scheduled future amounts for each charge."""
        return self._view(
            "stg_lease_recurring_charge_amounts", {"recurring_charge_id": "charge_id"}
        )

    @cached_property
    def deposits(self) -> DataFrame:
        """Deposits with their refunds. Deposit amounts are stored in the ledger."""
        renames = {
            "lease_deposit_id": "deposit_id",
            "tenant_id": "deposit_tenant_id",
            "company_relation_id": "deposit_company_id",
        }
        return self._view("stg_lease_deposits", renames)

    @cached_property
    def clauses(self) -> DataFrame:
        """Lease clauses, such as renewal rights."""
        return self._view(
            "stg_lease_options",
            {"lease_option_id": "clause_id", "property_id": "clause_property_id"},
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Sales reported by tenants."""
        return self._view("stg_sales_entry", {})

    @cached_property
    def invoices(self) -> DataFrame:
        """The accounting service's deposit ledger, deduplicated by invoice number."""
        return self.raw("invoice_ledger").dropDuplicates(["invoice_number"])

    @cached_property
    def status_feed(self) -> DataFrame:
        """The accounting service's unit statuses, keyed only by company and unit name."""
        return self.raw("unit_status_feed").withColumnsRenamed(
            {
                "name": "unit_name",
                "unit_location_id": "feed_location_id",
                "status": "feed_status",
            }
        )

    @cached_property
    def tiers(self) -> DataFrame:
        """The breakpoints and percentages of percentage-rent terms."""
        return self._booked("percentage_rent_tiers")

    @cached_property
    def rent_invoices(self) -> DataFrame:
        """Invoices for recurring charges, with their line items. A negative invoice is a credit."""
        return self._booked("rent_invoices").withColumnRenamed("id", "invoice_id")

    @cached_property
    def rent_payments(self) -> DataFrame:
        """Deduplicated rent payments. A payment without an invoice is a payment on account."""
        return (
            self._booked("rent_payments")
            .distinct()
            .withColumnRenamed("id", "payment_id")
        )

    @cached_property
    def expenses(self) -> DataFrame:
        """Operating expense postings by property, category and year."""
        return self._booked("operating_expenses").withColumnRenamed("id", "expense_id")

    def _booked(self, table: str) -> DataFrame:
        df = self.raw(table)
        return (
            df
            if self.keep_deleted
            else df.filter("deleted_at IS NULL").drop("deleted_at")
        )
