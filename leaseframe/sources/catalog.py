"""Source tables and staging views in the Spark catalog, available by name to every session that shares it."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseframe.folders import Folder
from leaseframe.functions.columns import quoted
from leaseframe.session import run_concurrently
from leaseframe.sources.application import build_cast_expressions
from leaseframe.sources.portfolio import Portfolio
from leaseframe.sources.schemas import LEASE_LEDGER, SCHEMAS
from leaseframe.sources.staging import VIEWS, get_source_column_names, build_view_sql

# Each table is bucketed by the key of its first join or aggregation.
BUCKET_KEYS = {
    "properties": "id",
    "units": "id",
    "tenants": "id",
    "leases": "id",
    "lease_units": "lease_id",
    "lease_recurring_charges": "id",
    "lease_recurring_charge_amounts": "recurring_charge_id",
    "lease_deposits": "unit_id",
    "invoice_ledger": "invoice_number",
}

log = logging.getLogger(__name__)


class SourceSchema:
    """A catalog schema containing the export tables or, if `flat`, the application's 23 tables and the feeds."""

    def __init__(self, spark: SparkSession, name: str, flat: bool = False):
        self.spark = spark
        self.name = name
        self.flat = flat

    def portfolio(self) -> Portfolio:
        """Return a portfolio over the current tables. A `lease_ledger` table replaces the per-lease invoice totals."""
        ledger_df = self.table(LEASE_LEDGER) if self._has(LEASE_LEDGER) else None
        portfolio = (
            Portfolio.from_application(self.table)
            if self.flat
            else Portfolio(self.table)
        )
        return portfolio.replace(
            supplied_ledger=ledger_df,
            bucketed=frozenset(filter(self._is_bucketed, BUCKET_KEYS)),
        )

    def table(self, name: str) -> DataFrame:
        """Refresh and read a table, so that rows added by other sessions are visible."""
        return _read_refreshed_table(self.spark, _qualified_name(self.name, name))

    def load(
        self,
        portfolio: Portfolio,
        folder: Folder,
        buckets: int,
        least_hot_rows: int = 1_000_000,
    ) -> None:
        """Copy the 16 tables into `folder` and register them, bucketed to avoid a shuffle in their first join.

        Each bucket is read by a single task, so a skewed table is left unbucketed to keep its joins splittable. A table
        is skewed if one key has at least `least_hot_rows` rows and exceeds the average bucket size. Existing tables are
        skipped, so a rerun resumes an interrupted load.
        """
        if self.flat:
            raise ValueError("tables are loaded in the export's nested layout")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_qualified_name(self.name)}")

        def load_table(table: str) -> None:
            df = portfolio.raw(table)
            key = BUCKET_KEYS.get(table)
            if key and not _has_hot_key(df, key, buckets, least_hot_rows):
                writer = (
                    df.repartition(buckets, key)
                    .write.bucketBy(buckets, key)
                    .sortBy(key)
                )
            else:
                log.info("%s is not bucketed", table)
                writer = df.write
            writer.saveAsTable(
                _qualified_name(self.name, table),
                "parquet",
                path=f"{folder.path}/{table}-{uuid.uuid4().hex}",
            )

        run_concurrently(
            self.spark, load_table, [table for table in SCHEMAS if not self._has(table)]
        )

    def statement(self, table: str) -> str:
        """Build a SELECT statement that reads a table with the export's column names and types."""
        columns = (
            build_cast_expressions(table, self.table(table).columns)
            if self.flat
            else ["*"]
        )
        return f"SELECT {', '.join(columns)} FROM {_qualified_name(self.name, table)}"

    def _has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(_qualified_name(self.name, table))

    def _is_bucketed(self, table: str) -> bool:
        columns = (
            self.spark.catalog.listColumns(_qualified_name(self.name, table))
            if self._has(table)
            else []
        )
        return [column.name for column in columns if column.isBucket] == [
            BUCKET_KEYS[table]
        ]


class ReportingSchema:
    """A catalog schema with the 23 staging views. They persist across sessions and always reflect their sources."""

    def __init__(self, spark: SparkSession, name: str = "reporting"):
        self.spark, self.name = spark, name

    def publish(self, source_schema: SourceSchema) -> None:
        """Create or replace the views. All are validated first, so a missing table or column changes nothing."""
        staging = source_schema.portfolio().staging
        statements = {
            view: build_view_sql(staging, view, source_schema.statement)
            for view in VIEWS
        }
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_qualified_name(self.name)}")
        for view, statement in statements.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {_qualified_name(self.name, view)} AS {statement}"
            )

    def view(self, name: str) -> DataFrame:
        """Refresh and read a view, so that it reflects the current source data."""
        return _read_refreshed_table(self.spark, _qualified_name(self.name, name))

    def portfolio(self, source_schema: SourceSchema | None = None) -> Portfolio:
        """Return a portfolio over the views. Feeds and billing tables have no view and come from `source_schema`."""

        def read_flat(table: str) -> DataFrame:
            if f"stg_{table}" in VIEWS:
                df = self.view(f"stg_{table}")
                return df.toDF(*get_source_column_names(f"stg_{table}", df.columns))
            if source_schema is None:
                raise LookupError(
                    f"{table} has no staging view, so the schema that holds it must be named"
                )
            return source_schema.table(table)

        portfolio = Portfolio.from_application(read_flat)
        return (
            portfolio.replace(supplied_ledger=source_schema.portfolio().supplied_ledger)
            if source_schema
            else portfolio
        )


def _qualified_name(schema: str, *table: str) -> str:
    return ".".join(map(quoted, (*schema.split("."), *table)))


def _read_refreshed_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)


def _has_hot_key(df: DataFrame, key: str, buckets: int, min_rows: int) -> bool:
    max_count, total_count = (
        df.groupBy(key).count().select(F.max("count"), F.sum("count")).first()
    )
    return (
        bool(total_count)
        and max_count >= min_rows
        and max_count > total_count / buckets
    )
