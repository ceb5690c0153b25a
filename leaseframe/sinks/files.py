"""File sink that writes a DataFrame to a new folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaseframe.folders import Folder
from leaseframe.functions.columns import ColumnOrName, get_scalar_columns
from leaseframe.operators.ranking import sort_nulls_last

# CSV dialect for spreadsheets and accounting systems: header row, quotes escaped by doubling, whitespace preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}
_READ_OPTIONS = {"csv": _CSV_OPTIONS | {"multiLine": "true"}}

log = logging.getLogger(__name__)


def write_rows(
    df: DataFrame,
    folder: Folder,
    file_format: str = "parquet",
    split_by: Sequence[str] = (),
    order: Sequence[ColumnOrName] = (),
) -> None:
    """Write `df` atomically to a folder that must not already exist.

    Output is partitioned by the `split_by` columns and sorted by `order` within each partition. Rows are first
    range-partitioned if `order` is given, or else rebalanced on `split_by`, so small partitions produce few files and
    large ones are written by many tasks. For CSV, arrays and structs are serialized as JSON strings.
    """
    with folder.publishing() as path:
        build_writer(
            cast_unsupported_types(df, file_format), file_format, split_by, order
        ).save(path)


def build_writer(
    df: DataFrame,
    file_format: str,
    split_by: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrameWriter:
    """Build a writer with the partitioning and sort order described in `write_rows`."""
    if order:
        df = sort_nulls_last(df, *order, within=split_by)
    elif split_by:
        df = df.hint("rebalance", *split_by)
    return (
        df.write.format(file_format)
        .options(**_WRITE_OPTIONS.get(file_format, {}))
        .partitionBy(*split_by)
    )


def build_reader(
    spark: SparkSession, schema: StructType, file_format: str
) -> DataFrameReader:
    """Build a reader for files written with `build_writer`."""
    return (
        spark.read.schema(schema)
        .format(file_format)
        .options(**_READ_OPTIONS.get(file_format, {}))
    )


def write_if_absent(
    df: DataFrame,
    folder: Folder,
    file_format: str = "parquet",
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Like `write_and_read_back`, but reuse the output if an earlier attempt of the same job completed it."""
    if not folder.exists():
        return write_and_read_back(df, folder, file_format, split_by)
    log.info("kept %s from an earlier run", folder.path)
    return read_rows(
        folder, cast_unsupported_types(df, file_format).schema, file_format
    )


def read_rows(
    folder: Folder, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a folder written by `write_rows`, selecting the columns of `schema` in schema order."""
    reader = build_reader(folder.spark, schema, file_format)
    return reader.load(folder.path).select(*(f"`{name}`" for name in schema.names))


def write_and_read_back(
    df: DataFrame,
    folder: Folder,
    file_format: str = "parquet",
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` and read it back, so downstream steps do not recompute it."""
    write_rows(df, folder, file_format, split_by)
    return read_rows(
        folder, cast_unsupported_types(df, file_format).schema, file_format
    )


def cast_unsupported_types(df: DataFrame, file_format: str) -> DataFrame:
    """Serialize nested columns as JSON strings for CSV. Other formats need no conversion."""
    nested_cols = (
        set(df.columns) - set(get_scalar_columns(df)) if file_format == "csv" else ()
    )
    return df.withColumns({name: F.to_json(name) for name in nested_cols})
