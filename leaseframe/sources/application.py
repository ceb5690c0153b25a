"""Convert the application's 23 flat tables to the nested export schema.

Use this to report directly from a catalog or database connection, or to build the export from one. Staging views read
their own source table, so they retain orphaned rows. A parent's nested arrays are aggregated only for reports that read
them, because Spark eliminates a join whose columns are unused. Areas, charge controls, CPI history and refunds are
looked up directly in their tables instead (see `operators.lookups`).
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from leaseframe.functions.columns import quoted
from leaseframe.sources.schemas import SCHEMAS
from leaseframe.sources.staging import TableReader


class ChildTable(NamedTuple):
    """A child table and its foreign key to the parent table."""

    table: str
    parent_key: str


# Parent table -> nested array column -> child table that populates it.
CHILD_TABLES: Mapping[str, Mapping[str, ChildTable]] = {
    "properties": {
        "charge_controls": ChildTable("property_charge_controls", "property_id"),
        "square_footage_items": ChildTable(
            "property_square_footage_items", "property_id"
        ),
    },
    "units": {
        "square_footage_items": ChildTable("unit_square_footage_items", "unit_id"),
        "utilities": ChildTable("unit_utilities", "unit_id"),
    },
    "leases": {
        "rent_percentages": ChildTable("rent_percentages", "lease_id"),
        "insurances": ChildTable("insurances", "lease_id"),
        "late_charges": ChildTable("lease_late_charges", "lease_id"),
    },
    "lease_late_charges": {
        "steps": ChildTable("lease_late_charge_steps", "lease_late_charge_id")
    },
    "lease_recurring_charges": {
        "cpi_controls": ChildTable(
            "lease_recurring_charge_cpi_controls", "lease_recurring_charge_id"
        ),
        "cpi_history": ChildTable("cpi_history", "recurring_charge_id"),
    },
    "lease_recovery_control": {
        "expense_categories": ChildTable(
            "recovery_control_expense_category", "lease_recovery_control_id"
        )
    },
    "lease_deposits": {
        "refunds": ChildTable("lease_deposit_refunds", "lease_deposit_id")
    },
}

# Columns that the export renames because they are SQL keywords: export name -> application name.
_KEYWORD_COLUMN_NAMES = {
    "lease_start": "start",
    "lease_end": "end",
    "deposit_type": "type",
    "sq_ft": "value",
}


def export_table(read_flat: TableReader, table: str) -> DataFrame:
    """Build one export table with its declared schema. Orphaned child rows are dropped."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return _conform_to_schema(read_flat, table, schema).select(*schema.names)


def entry_rows(read_flat: TableReader, table: str) -> DataFrame:
    """Read one of the 13 child tables without nesting it, applying the export's column names and types."""
    df = read_flat(table)
    return df.selectExpr(*build_cast_expressions(table, df.columns))


def build_cast_expressions(table: str, source_columns: list[str]) -> list[str]:
    """Build SQL expressions that cast and alias a flat table's `source_columns` to its scalar export columns."""
    fields = [
        field
        for field in _entry_schema(table)
        if not isinstance(field.dataType, ArrayType | StructType)
    ]
    return [
        f"CAST({quoted(_resolve_source_name(field.name, source_columns))} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in fields
    ]


def _entry_schema(table: str) -> StructType:
    """Return a schema with the table's key columns and exported fields."""
    if table in SCHEMAS:
        return StructType.fromDDL(SCHEMAS[table])
    if table == "lease_recovery_control":
        keys, child_schema = ["id"], _entry_schema("lease_recurring_charges")[
            "recovery_control"
        ].dataType
    else:
        parent, column, key = next(
            (parent, column, child.parent_key)
            for parent, children in CHILD_TABLES.items()
            for column, child in children.items()
            if child.table == table
        )
        keys = [key, "property_id"] if table == "insurances" else [key]
        child_schema = _entry_schema(parent)[column].dataType.elementType
    return StructType([*(StructField(key, LongType()) for key in keys), *child_schema])


def _cast_field(field: StructField, source_columns: list[str]) -> Column:
    return F.col(_resolve_source_name(field.name, source_columns)).cast(field.dataType)


def _conform_to_schema(
    read_flat: TableReader, table: str, schema: StructType
) -> DataFrame:
    """Read a table, nest its children and cast to `schema`. Extra columns, such as join keys, are preserved."""
    df = read_flat(table)
    for column, child in CHILD_TABLES.get(table, {}).items():
        child_schema = schema[column].dataType.elementType
        children_df = (
            _conform_to_schema(read_flat, child.table, child_schema)
            .filter(F.col(child.parent_key).isNotNull())
            .groupBy(child.parent_key)
            .agg(F.collect_list(F.struct(*child_schema.names)).alias(column))
        )
        df = df.join(
            children_df.withColumnRenamed(child.parent_key, "id"), "id", "left"
        )
    if "recovery_control" in schema.names:
        control_schema = schema["recovery_control"].dataType
        controls_df = _conform_to_schema(
            read_flat, "lease_recovery_control", control_schema
        ).select(
            F.col("id").alias("recovery_control_id"),
            F.struct(*control_schema.names).alias("recovery_control"),
        )
        df = df.join(controls_df, "recovery_control_id", "left")
    return df.withColumns(
        {field.name: _cast_field(field, df.columns) for field in schema}
    )


def _resolve_source_name(name: str, source_columns: list[str]) -> str:
    """Resolve an export column to its source name. Both feeds and a few tables use camelCase, such as `leaseId`."""
    first, *rest = name.split("_")
    candidates = (
        name,
        _KEYWORD_COLUMN_NAMES.get(name),
        first + "".join(word.title() for word in rest),
    )
    return next(
        (candidate for candidate in candidates if candidate in source_columns), name
    )
