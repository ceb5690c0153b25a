"""Folder utilities for any Hadoop-compatible file system. They never overwrite, and delete only what they created."""

import hashlib
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
_RUN_FOLDER_CONF_KEY = "leaseframe.run.folder"
_DATE_MARKER_PREFIX = "_as-of-"
_OPTIONS_MARKER_PREFIX = "_choices-"
# Py4J sends bytes to the JVM as text and copies them several times, so write them in chunks.
_IO_CHUNK_BYTES = 1 << 17

log = logging.getLogger(__name__)


class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._location)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def data_files(self, depth: int = 0) -> list[str]:
        """Return the sorted relative paths of the Spark part files nested `depth` subfolders deep."""
        # JVM calls are slow, so list each directory level in one call and fetch all paths as a single string.
        jvm = self.spark._jvm
        stat_to_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        hadoop_paths = stat_to_paths(self._files.listStatus(self._location))
        for _ in range(depth):
            hadoop_paths = stat_to_paths(self._files.listStatus(hadoop_paths))
        object_array = self.spark.sparkContext._gateway.new_array(
            jvm.java.lang.Object, len(hadoop_paths)
        )
        jvm.java.lang.System.arraycopy(
            hadoop_paths, 0, object_array, 0, len(hadoop_paths)
        )
        paths = jvm.org.apache.commons.lang3.StringUtils.join(
            object_array, "/\n"
        ).split("/\n")
        relative_parts = (path.split("/")[-depth - 1 :] for path in paths)
        return sorted(
            "/".join(parts) for parts in relative_parts if parts[-1].startswith("part-")
        )

    def write_file(self, name: str, content: bytes) -> str:
        """Write a new file to the folder and return its fully qualified URI."""
        qualified_path = self._files.makeQualified((self / name)._location)
        with closing(self._files.create(qualified_path, False)) as stream:
            for start in range(0, len(content), _IO_CHUNK_BYTES):
                stream.write(content[start : start + _IO_CHUNK_BYTES])
        return qualified_path.toString()

    def read_file(self, name: str) -> bytes:
        """Read a small file from the folder into memory."""
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes())

    def reserved_date(self) -> date | None:
        """Return the reporting date from the folder's date marker, or None if there is no marker."""
        marker_dates = [
            name.removeprefix(_DATE_MARKER_PREFIX)
            for name in self.names()
            if name.startswith(_DATE_MARKER_PREFIX)
        ]
        return date.fromisoformat(marker_dates[0]) if marker_dates else None

    def reserve_for(self, as_of: date) -> None:
        """Write a reporting date marker, so that a restart with a different date fails instead of mixing results."""
        if (existing_date := self.reserved_date()) not in (None, as_of):
            raise ValueError(
                f"{self.path} holds results as of {existing_date}, not {as_of}"
            )
        (self / f"{_DATE_MARKER_PREFIX}{as_of}").create()

    def reserve_for_choices(self, run_options: str) -> None:
        """Write a marker with a hash of the run's options, so that it can only be resumed with the same options."""
        marker = (
            _OPTIONS_MARKER_PREFIX
            + hashlib.sha256(run_options.encode()).hexdigest()[:16]
        )
        if any(
            name.startswith(_OPTIONS_MARKER_PREFIX) and name != marker
            for name in self.names()
        ):
            raise ValueError(
                f"{self.path} holds the results of other choices than {run_options}"
            )
        (self / marker).create()

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a staging path, and commit it to this folder with a single rename if the block succeeds.

        The folder therefore exists only once it is complete. A failed attempt is left in a sibling folder with an
        underscore prefix, which Spark's readers ignore.
        """
        if self._files.exists(self._location):
            raise FileExistsError(
                f"{self.path} exists already and is never overwritten"
            )
        staging_name = f"_attempt-{self._location.getName()}-{uuid.uuid4().hex}"
        staging_folder = (
            Folder(
                self.spark,
                self._files.makeQualified(self._location).getParent().toString(),
            )
            / staging_name
        )
        yield staging_folder.path
        if not self._files.rename(staging_folder._location, self._location):
            raise OSError(f"could not rename {staging_folder.path} to {self.path}")
        # If a concurrent run created the target first, the rename moves the staging folder inside it.
        if (self / staging_name).exists():
            raise FileExistsError(f"another run published {self.path} first")
        log.info("wrote %s", self.path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder for intermediate data. Only local sessions fall back to a temp folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="leaseframe-")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the folder at `path`, or a new work folder if `path` is None."""
    return Folder(spark, new_work_folder(spark, prefix) if path is None else path)


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Store the DataFrames materialized during the block in a temporary run folder, and delete it on exit.

    Write all results inside the block, since those DataFrames cannot be read afterwards.
    """
    run_folder = Folder(spark, new_work_folder(spark, "run"))
    previous_path = spark.conf.get(_RUN_FOLDER_CONF_KEY, "")
    spark.conf.set(_RUN_FOLDER_CONF_KEY, run_folder.path)
    try:
        yield
    finally:
        spark.conf.set(_RUN_FOLDER_CONF_KEY, previous_path)
        run_folder._files.delete(run_folder._location, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back.

    This truncates the lineage and gives all downstream readers the same rows, even after executor loss.
    """
    spark = df.sparkSession
    run_folder = spark.conf.get(_RUN_FOLDER_CONF_KEY, "")
    path = (
        f"{run_folder}/{prefix}-{uuid.uuid4().hex}"
        if run_folder
        else new_work_folder(spark, prefix)
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(
    df: DataFrame, prefix: str, partition_column: str
) -> DataFrame:
    """Like `materialize`, but partition the output by `partition_column` to enable partition pruning."""
    spark = df.sparkSession
    folder = spark.conf.get(_RUN_FOLDER_CONF_KEY, "") or get_shared_folder(
        spark
    ).rstrip("/")
    path = f"{folder}/{prefix}-{uuid.uuid4().hex}"
    df.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
