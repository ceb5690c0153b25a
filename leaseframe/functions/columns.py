"""Small helpers for building column expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .filter("false")
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def carried(*names: str) -> list[Column]:
    """Aggregate columns that are constant per group with `any_value`. Unlike grouping keys, unused ones are pruned."""
    return [F.any_value(name).alias(name) for name in names]


def numbered_column_names(prefix: str, count: int) -> list[str]:
    """Return `count` column names numbered from 1, such as `month_1`, `month_2`."""
    return [f"{prefix}_{number}" for number in range(1, count + 1)]


def get_scalar_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that are neither arrays nor structs."""
    return [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, ArrayType | StructType)
    ]


def is_true(flag: ColumnOrName) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def flag_label(
    flag: ColumnOrName, true_label: str = "YES", false_label: str = "NO"
) -> Column:
    """Map a boolean flag to a label, treating null as false."""
    return F.when(as_column(flag), true_label).otherwise(false_label)
