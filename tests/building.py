"""Helpers for building small test exports row by row. All names and amounts are synthetic."""

import uuid
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaseframe import Portfolio
from leaseframe.sources.schemas import SCHEMAS

day = date.fromisoformat

DEFAULT_START_DATE = day("2020-01-01")
DELETED_AT = datetime(2021, 1, 1)


@cache
def arrow_schema(table: str) -> pa.Schema:
    """Return a table's declared schema as an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def amount(
    value: float | None,
    effective_from: str | None = None,
    frequency: str | None = "Monthly",
    **columns,
) -> dict:
    """Build an amount row for `ExportBuilder.charge`."""
    return {
        "amount": value,
        "effective_date": day(effective_from) if effective_from else DEFAULT_START_DATE,
        "frequency": frequency,
        **columns,
    }


class ExportBuilder:
    """Buffers rows for a test export. Each method supplies typical defaults and leaves other columns null."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.rows: dict[str, list[dict]] = defaultdict(list)

    def add(self, table: str, **columns) -> None:
        unknown_columns = set(columns) - set(arrow_schema(table).names)
        assert not unknown_columns, f"{table} has no column {unknown_columns}"
        self.rows[table].append(columns)

    def property(self, row_id: int, **columns) -> None:
        controls = [
            {"item_id": "RENT", "base_rent": True},
            {"item_id": "CAM", "base_rent": False},
        ]
        defaults = {
            "name": f"P{row_id}",
            "company_relation_id": 1,
            "status": "Active",
            "charge_controls": controls,
        }
        self.add("properties", id=row_id, **defaults | columns)

    def unit(
        self,
        row_id: int,
        area: float | None = 1000.0,
        feed: str | None = "active",
        **columns,
    ) -> None:
        """Add a unit and, if `feed` is set, its row in company 1's status feed."""
        unit = {
            "name": f"U{row_id}",
            "property_id": 1,
            "status": "active",
            "total_square_footage": area,
        } | columns
        self.add("units", id=row_id, **unit)
        if feed:
            self.add(
                "unit_status_feed",
                name=unit["name"],
                company_relation_id=1,
                status=feed,
            )

    def tenant(self, row_id: int, **columns) -> None:
        self.add("tenants", id=row_id, **{"name": f"T{row_id}"} | columns)

    def lease(self, row_id: int, units: Iterable[int] = (), **columns) -> None:
        """Add a current, open-ended lease for tenant 1 and its lease-unit rows."""
        defaults = {
            "name": f"L{row_id}",
            "property_id": 1,
            "company_relation_id": 1,
            "primary_tenant_id": 1,
            "created_at": datetime(2019, 12, 1),
            "lease_start": DEFAULT_START_DATE,
            "status": "current",
            "month_to_month": False,
        }
        self.add("leases", id=row_id, **defaults | columns)
        for unit in units:
            self.add("lease_units", lease_id=row_id, unit_id=unit)

    def charge(
        self,
        row_id: int,
        *amounts: dict,
        lease: int = 1,
        unit: int = 1,
        item: str = "RENT",
        **columns,
    ) -> None:
        """Add a recurring charge and its amounts."""
        keys = {
            "id": row_id,
            "lease_id": lease,
            "unit_id": unit,
            "order_entry_item_id": item,
        }
        self.add("lease_recurring_charges", **keys | columns)
        for row in amounts:
            self.add(
                "lease_recurring_charge_amounts", recurring_charge_id=row_id, **row
            )

    def letting(self, row_id: int, *amounts: dict, **lease_columns) -> None:
        """Add a unit, a lease on it and a rent charge, all with the same id."""
        self.unit(row_id)
        self.lease(row_id, [row_id], **lease_columns)
        self.charge(row_id, *amounts, lease=row_id, unit=row_id)

    def deposit(self, row_id: int, refunds: Iterable[float] = (), **columns) -> None:
        defaults = {
            "lease_id": 1,
            "unit_id": 1,
            "tenant_id": 1,
            "company_relation_id": 1,
            "invoice_number": f"I{row_id}",
        }
        self.add(
            "lease_deposits",
            id=row_id,
            refunds=[{"amount": refund} for refund in refunds],
            **defaults | columns,
        )

    def invoice(self, number: int, **columns) -> None:
        self.add(
            "invoice_ledger", invoice_number=f"I{number}", **{"lease_id": 1} | columns
        )

    def sale(
        self, lease: int | None, sale_date: str, volume: float | None, **columns
    ) -> None:
        self.add(
            "sales_entry",
            lease_id=lease,
            transaction_date=day(sale_date),
            sales_volume=volume,
            **columns,
        )

    def write(self) -> str:
        """Flush the buffered rows to a new Parquet file per table and return the export path."""
        for table in SCHEMAS:
            table_dir = self.folder / f"{table}.parquet"
            rows = self.rows.pop(table, [])
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    pa.Table.from_pylist(rows, arrow_schema(table)),
                    table_dir / f"{uuid.uuid4().hex}.parquet",
                )
        return str(self.folder)

    def portfolio(self) -> Portfolio:
        """Write the buffered rows and load the export as a `Portfolio`."""
        return Portfolio.from_export(self.spark, self.write())
