"""Helpers for running NumPy code in Spark tasks over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaseframe.folders import Folder, new_work_folder
from leaseframe.llm.arrays import lengths_to_offsets, iter_batch_slices
from leaseframe.llm.texts import Texts

MB = 1 << 20
CHUNK_ROWS = 512
_CELLS_PER_PART = 1 << 14
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def text_column() -> Column:
    """Return the `text` column coerced to valid UTF-8."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def document_id_columns(keep_rows: bool = False) -> list[Column]:
    """Return the columns that identify a document: `doc_id` and, with `keep_rows`, the full row as `document`."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        *([F.struct("*").alias("document")] if keep_rows else []),
    ]


def map_batches(
    df: DataFrame,
    schema: str | StructType,
    func: Callable[[Batches], Iterable[Columns]],
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield lists of columns in `schema` order."""
    distribute_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from (to_record_batch(columns, arrow_schema) for columns in func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    # Sharing the system allocator lets Arrow and NumPy reuse each other's freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, converting each column to its type in `schema`."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def iter_text_chunks(
    batches: Batches, max_bytes: int = MB
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield (batch, texts) chunks of at most `max_bytes` (or a single larger text) and `CHUNK_ROWS` rows per MB."""
    for batch in batches:
        texts = Texts.of(batch["text"])
        for chunk in iter_batch_slices(
            texts.offsets, max_bytes, max(max_bytes // MB, 1) * CHUNK_ROWS
        ):
            yield batch[chunk], texts[chunk]


def annotate(
    docs: DataFrame,
    passthrough_columns: Sequence[Column],
    schema: str,
    func: Callable[[Texts], Columns],
    max_bytes: int = MB,
) -> DataFrame:
    """Return each document's `passthrough_columns` plus the `schema` columns, which `func` computes per chunk of texts."""
    input_df = docs.select(
        F.struct(*passthrough_columns).alias("carried"), text_column()
    )

    def annotate_batches(batches: Batches) -> Iterator[Columns]:
        return (
            [batch["carried"], *func(texts)]
            for batch, texts in iter_text_chunks(batches, max_bytes)
        )

    result_schema = StructType.fromDDL(schema)
    return map_batches(
        input_df,
        StructType([input_df.schema["carried"], *result_schema]),
        annotate_batches,
    ).select("carried.*", *result_schema.names)


def sum_over_partitions(
    df: DataFrame,
    vector_size: int,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Aggregate `df` into a fixed-size integer vector, which `accumulate` updates in place for each batch.

    The per-partition vectors are summed slice by slice on the executors, so the driver collects only one vector.
    Integer addition keeps the result independent of the partitioning.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        vector = np.zeros(vector_size, np.int64)
        for batch in batches:
            accumulate(batch, vector)
        for start in range(0, vector_size, _CELLS_PER_PART):
            if (part := vector[start : start + _CELLS_PER_PART]).any():
                yield [start], [part.tobytes()]

    def merge_partial_sums(batches: Batches) -> Iterator[Columns]:
        parts: dict[int, np.ndarray] = {}
        for start, part in _iter_vector_parts(batches):
            parts[start] = parts.get(start, 0) + part
        return (([start], [part.tobytes()]) for start, part in parts.items())

    schema = "start long, part binary"
    sums_df = map_batches(
        map_batches(df, schema, compute_partial_sums).repartition("start"),
        schema,
        merge_partial_sums,
    )
    total = np.zeros(vector_size, np.int64)
    for start, part in _iter_vector_parts(sums_df.toArrow().to_batches()):
        total[start : start + len(part)] = part
    return total


def _iter_vector_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, part in zip(batch["start"].to_pylist(), batch["part"]):
            yield start, np.frombuffer(part.as_buffer(), np.int64)


def distribute_file(spark: SparkSession, label: str, content: bytes) -> str:
    """Ship a file to all current and future executors via the shared folder. Return its name for `SparkFiles.get`."""
    uri = _write_unique_file(spark, label, content)
    spark.sparkContext.addFile(uri)
    return uri.rpartition("/")[2]


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the Python workers so they can import it without it being installed.

    Also caps Arrow batches at the largest chunk size, unless the session already sets a limit.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 8 * MB)
    _add_library_zip_once(spark.sparkContext)


@cache
def _add_library_zip_once(context: SparkContext) -> None:
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files(package), package):
            archive.writestr(name, source)
    context.addPyFile(
        _write_unique_file(SparkSession.active(), package, buffer.getvalue(), ".zip")
    )


def _write_unique_file(
    spark: SparkSession, label: str, content: bytes, suffix: str = ""
) -> str:
    """Write a uniquely named file, since executors store all added files in a single directory."""
    folder = new_work_folder(spark, label)
    return Folder(spark, folder).write_file(folder.rpartition("/")[2] + suffix, content)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith((".py", ".txt")):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
