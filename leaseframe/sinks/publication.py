"""Publish multiple tables atomically through a manifest file, without relying on atomic renames.

Each attempt writes to its own folder, which is invisible to readers. It commits by creating a small manifest,
`edition-<number>.json`, that lists every file of every table. Readers open the latest complete manifest and read only
the files it lists. They therefore see either the previous version or all of the new one, even on an object store, and
orphan files from a failed attempt are never read.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaseframe.folders import Folder
from leaseframe.functions.columns import (
    ColumnOrName,
    get_scalar_columns,
    create_empty_df,
)
from leaseframe.operators.ranking import sort_nulls_last
from leaseframe.selection import matches_filter
from leaseframe.sinks.files import build_reader, cast_unsupported_types, build_writer

_MANIFEST_PATTERN = re.compile(r"edition-(\d+)\.json")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


class DatasetVersion:
    """One version of a set of tables, each described by its `folder`, `format`, `schema`, `split_by` and `files`.

    A range-partitioned table also has `ranges`: each file's min and max `split_by` value, and whether it has nulls.
    """

    def __init__(self, folder: Folder, tables: dict[str, dict]):
        self.folder = folder
        self.tables = tables

    def files(
        self, name: str, parts: Sequence[int | str | None] | None = None
    ) -> list[str]:
        """Return a table's file paths in row order, optionally pruned to the `split_by` values in `parts`.

        Files of a range-partitioned table may also contain other values, which `read` filters out.
        """
        metadata = self.tables[name]
        files = metadata["files"]
        if parts is not None and "ranges" in metadata:
            files = [
                file
                for file in files
                if file in metadata["ranges"]
                and _overlaps_partitions(parts, *metadata["ranges"][file])
            ]
        elif parts is not None:
            partition_values = {
                _NULL_PARTITION if value is None else str(value) for value in parts
            }
            files = [
                file
                for file in files
                if _parse_partition_value(file) in partition_values
            ]
        return [f"{self.folder.path}/{metadata['folder']}/{file}" for file in files]

    def read(
        self, name: str, parts: Sequence[int | str | None] | None = None
    ) -> DataFrame:
        """Read a table, or only the partitions in `parts`. Other partition folders are never listed."""
        spark = self.folder.spark
        metadata = self.tables[name]
        files = self.files(name, parts)
        schema = StructType.fromJson(metadata["schema"])
        if not files:
            return create_empty_df(spark, schema)
        reader = build_reader(spark, schema, metadata["format"]).option(
            "basePath", f"{self.folder.path}/{metadata['folder']}"
        )
        df = reader.load(files).select(*(f"`{column}`" for column in schema.names))
        return (
            df.filter(matches_filter(metadata["split_by"], parts))
            if "ranges" in metadata
            else df
        )


class DraftVersion(DatasetVersion):
    """An uncommitted version, visible only to its writer."""

    def __init__(self, folder: Folder):
        super().__init__(folder, {})
        self._attempt = f"attempt-{uuid.uuid4().hex}"

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        split_by: str | None = None,
        order: Sequence[ColumnOrName] = (),
    ) -> None:
        """Write a table with the same layout as `write_rows`. Multiple threads may write tables concurrently."""
        df = cast_unsupported_types(df, file_format)
        relative_path = f"{self._attempt}/{name}"
        target = self.folder / relative_path
        partition_columns = [split_by] if split_by else []
        build_writer(df, file_format, partition_columns, order).save(target.path)
        self.tables[name] = {
            "folder": relative_path,
            "format": file_format,
            "split_by": split_by,
            "schema": df.schema.jsonValue(),
            "files": target.data_files(len(partition_columns)),
        }

    def write_ranges(
        self,
        name: str,
        df: DataFrame,
        split_by: str,
        order: Sequence[ColumnOrName] = (),
    ) -> None:
        """Write a table sorted by the ids in `split_by` and then by `order`, recording each file's min and max id.

        The file count scales with table size rather than id cardinality. An id with many rows spans multiple files.
        """
        self.write(
            name,
            sort_nulls_last(
                df, *(order or [F.hash(*get_scalar_columns(df))]), within=[split_by]
            ),
        )
        ids_df = (
            self.read(name)
            .select(F.substring_index(F.input_file_name(), "/", -1), split_by)
            .toDF("file", "id")
        )
        file_stats = (
            ids_df.groupBy("file")
            .agg(F.min("id"), F.max("id"), F.bool_or(F.isnull("id")))
            .collect()
        )
        self.tables[name] |= {
            "split_by": split_by,
            "ranges": {file: stats for file, *stats in file_stats},
        }

    def include(self, version: DatasetVersion) -> None:
        """Add the tables of a version stored in a subfolder, referencing its files without copying them."""
        subfolder = version.folder.path.removeprefix(f"{self.folder.path}/")
        self.tables |= {
            name: metadata | {"folder": f"{subfolder}/{metadata['folder']}"}
            for name, metadata in version.tables.items()
        }


class VersionedDataset:
    """The versions published in a folder. They are never modified or deleted, so readers of older ones are safe."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def latest(self) -> DatasetVersion | None:
        """Return the latest version, or None if there is none. Partially written manifests are skipped."""
        for version_number in reversed(self._numbers()):
            try:
                return DatasetVersion(
                    self.folder,
                    json.loads(self.folder.read_file(_manifest_name(version_number))),
                )
            except json.JSONDecodeError:
                log.warning(
                    "skipped the unfinished edition %d of %s",
                    version_number,
                    self.folder.path,
                )
        return None

    def current(self) -> DatasetVersion:
        """Return the latest version, raising FileNotFoundError if nothing has been published."""
        if version := self.latest():
            return version
        raise FileNotFoundError(f"nothing has been published in {self.folder.path}")

    @contextmanager
    def drafting(self) -> Iterator[DraftVersion]:
        """Yield a writable draft and commit it as the next version if the block succeeds."""
        draft = DraftVersion(self.folder)
        yield draft
        name = _manifest_name(max(self._numbers(), default=0) + 1)
        log.info(
            "published %s",
            self.folder.write_file(
                name, json.dumps(draft.tables, sort_keys=True).encode()
            ),
        )

    def _numbers(self) -> list[int]:
        return sorted(
            int(match[1])
            for match in map(_MANIFEST_PATTERN.fullmatch, self.folder.names())
            if match
        )


def _manifest_name(version_number: int) -> str:
    return f"edition-{version_number:06d}.json"


def _overlaps_partitions(
    parts: Sequence[int | str | None],
    min_id: int | None,
    max_id: int | None,
    has_nulls: bool,
) -> bool:
    return any(
        (
            has_nulls
            if value is None
            else min_id is not None and min_id <= int(value) <= max_id
        )
        for value in parts
    )


def _parse_partition_value(file: str) -> str:
    return unquote(file.partition("/")[0].partition("=")[2])
