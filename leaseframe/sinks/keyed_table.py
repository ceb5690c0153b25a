"""A merge-on-read table that supports upserts and deletes on plain Parquet folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaseframe.folders import Folder
from leaseframe.functions.columns import create_empty_df
from leaseframe.operators.ranking import first_per_group
from leaseframe.sinks.files import write_rows

IS_REMOVED = "is_removed"
_VERSION_COLUMN = "table_version"
_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class KeyedTable:
    """A versioned, single-writer table with one row per key. Null is a valid key.

    Each version is a folder containing only the changed rows, so write cost is proportional to the changes and files
    visible to readers are never modified. Reads return the latest row for each key. A full snapshot is written every
    `snapshot_every` versions, and later reads start from it. Older folders are retained for time travel.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: list[str],
        snapshot_every: int = 20,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self._snapshot_every = snapshot_every

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._numbers(_CHANGES)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, or its latest state by default."""
        spark = self.folder.spark
        paths = self._paths(version)
        if not paths:
            return create_empty_df(spark, self.schema)
        stored_schema = (
            StructType(list(self.schema))
            .add(IS_REMOVED, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        df = spark.read.schema(stored_schema).parquet(*paths)
        latest_df = (
            df
            if len(paths) == 1
            else first_per_group(df, self.keys, [F.desc(_VERSION_COLUMN)])
        )
        return latest_df.filter(~F.col(IS_REMOVED)).select(*self.schema.names)

    def commit(self, changes_df: DataFrame, version: int) -> bool:
        """Commit `changes_df` as `version` and return True, or return False if that version is already committed.

        `changes_df` must have at most one row per key. Each row is upserted, or deletes its key if `is_removed` is true.
        """
        committed_versions = self.versions()
        if version in committed_versions:
            return False
        if committed_versions and version < committed_versions[-1]:
            raise ValueError(
                f"version {version} is older than version {committed_versions[-1]} of {self.folder.path}"
            )
        self._write(changes_df, _CHANGES, version)
        if len(self._paths(version)) > self._snapshot_every:
            self._write(self.read(version), _SNAPSHOT, version)
        return True

    def _write(self, df: DataFrame, prefix: str, version: int) -> None:
        is_removed_expr = (
            IS_REMOVED if IS_REMOVED in df.columns else f"false AS {IS_REMOVED}"
        )
        versioned_df = df.selectExpr(
            *self.schema.names, is_removed_expr, f"{version}L AS {_VERSION_COLUMN}"
        )
        write_rows(versioned_df, self.folder / self._name(prefix, version))

    def _paths(self, version: int | None) -> list[str]:
        """Return the paths of the latest snapshot, if any, and all subsequent changes, up to `version`."""

        def list_versions(prefix: str) -> list[int]:
            return [v for v in self._numbers(prefix) if version is None or v <= version]

        snapshot = list_versions(_SNAPSHOT)[-1:]
        names = [self._name(_SNAPSHOT, v) for v in snapshot]
        names += [
            self._name(_CHANGES, v)
            for v in list_versions(_CHANGES)
            if not snapshot or v > snapshot[0]
        ]
        return [f"{self.folder.path}/{name}" for name in names]

    def _numbers(self, prefix: str) -> list[int]:
        return [
            int(name.removeprefix(f"{prefix}-"))
            for name in self.folder.names()
            if name.startswith(f"{prefix}-")
        ]

    @staticmethod
    def _name(prefix: str, version: int) -> str:
        return f"{prefix}-{version:012d}"
