"""Read the export from storage, where each table is a file or folder named `<table>.<format>`."""

from pyspark.sql import DataFrame, SparkSession

from leaseframe.folders import Folder
from leaseframe.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession, folder: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with its declared schema. The format must support nested arrays (parquet, orc or json)."""
    return (
        spark.read.schema(SCHEMAS[table])
        .format(file_format)
        .load(f"{folder}/{table}.{file_format}")
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table with its declared schema as a stream that picks up new files as they arrive."""
    path = f"{folder}/{table}.{file_format}"
    if not Folder(spark, path).exists():
        # The streaming file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{folder}/{{{table}}}.{file_format}"
    reader = spark.readStream.schema(SCHEMAS[table]).format(file_format)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
