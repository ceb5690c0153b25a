"""PCA whitening of embeddings without materializing the covariance matrix.

The vectors are written once as packed blocks. The eigensolver only needs the product of the covariance with a few
directions, and each product takes one pass: every task centers and multiplies its blocks, and Spark sums the partial
results element-wise. Memory use on the tasks and the driver is O(dimensions x components), regardless of row count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaseframe.folders import materialize
from leaseframe.llm.arrays import lengths_to_offsets, iter_batch_slices
from leaseframe.llm.jacobi_davidson import compute_top_eigenpairs, residual_tolerance
from leaseframe.llm.tasks import Batches, Columns, to_list_array, map_batches
from leaseframe.llm.vectors import is_finite, vector_sizes, to_matrix

# Keep blocks small, because Parquet is read in batches of thousands of rows.
_ENTRIES_PER_BLOCK = 1 << 13


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model fitted on `count` vectors, with `components` as columns and `variances` in descending order.

    Input DataFrames need a `vector` column. Rows are dropped if the vector is null or has a null or non-finite element.
    Duplicate rows are all counted. Shorter vectors are padded with `fill`, and other columns are ignored.

    Each component's largest-magnitude element is positive. Components with equal variance form an arbitrary orthonormal
    basis of their eigenspace. `identity_error` is the maximum absolute difference between the whitened covariance and
    the identity matrix. A zero-variance component (e.g. with fewer vectors than components) maps every vector to 0,
    which makes `identity_error` 1. Empty input yields no components.
    """

    count: int
    centring: "_Centring"
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @classmethod
    def fit(cls, df: DataFrame, components: int = 32, fill: float = 0.0) -> "Whitening":
        """Fit the requested number of components, capped at the vector dimension, using the population covariance."""
        if components < 1:
            raise ValueError("at least one component is needed")
        blocks = _MatrixBlocks(df, fill)
        if not blocks.width:
            return cls(
                blocks.count,
                _Centring(np.zeros(0), np.zeros(0), fill),
                np.zeros((0, 0)),
                np.zeros(0),
                0.0,
                0.0,
            )
        approx_mean = blocks.mean(lambda rows: rows.sum(axis=0))
        correction, second_moment = blocks.mean(
            lambda rows: np.stack(
                [((rows - approx_mean) ** power).sum(axis=0) for power in (1, 2)]
            )
        )
        center = _Centring(approx_mean, correction, fill)

        def apply_covariance(directions: np.ndarray) -> np.ndarray:
            return blocks.mean(
                lambda rows: (deviations := center(rows)).T @ (deviations @ directions)
            )

        variances, eigenvectors = compute_top_eigenpairs(
            apply_covariance, blocks.width, min(components, blocks.width)
        )
        variances = np.where(
            variances > residual_tolerance(blocks.width) * variances[0], variances, 0.0
        )
        eigenvectors = eigenvectors * np.sign(
            eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(variances))]
        )
        projection = _scale_components(eigenvectors, variances)
        covariance = blocks.mean(
            lambda rows: (whitened := center(rows) @ projection).T @ whitened
        )
        error = float(np.abs(covariance - np.eye(len(variances))).max())
        return cls(
            blocks.count,
            center,
            eigenvectors,
            variances,
            float((second_moment - correction**2).sum()),
            error,
        )

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.total_variance or np.inf)

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the valid rows with `vector` replaced by `whitened`, which has one value per component.

        An existing `whitened` column is overwritten. Dimensions beyond those seen during fitting are ignored.
        """
        passthrough_cols = [
            f"`{name}`" for name in df.columns if name not in ("vector", "whitened")
        ]
        valid_df = _filter_valid_vectors(df).select(
            "vector",
            *[F.struct(*passthrough_cols).alias("carried")] * bool(passthrough_cols),
        )
        center = self.centring
        projection = _scale_components(self.components, self.variances)

        def whiten(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                whitened = (
                    center(to_matrix(batch["vector"], len(projection), center.fill))
                    @ projection
                )
                yield *batch.columns[1:], to_list_array(
                    whitened.ravel(), np.full(len(batch), projection.shape[1])
                )

        schema = StructType(
            [*valid_df.schema.fields[1:], *StructType.fromDDL("whitened array<double>")]
        )
        whitened_df = map_batches(valid_df, schema, whiten)
        return (
            whitened_df.select("carried.*", "whitened")
            if passthrough_cols
            else whitened_df
        )


def squared_deviation(df: DataFrame, fill: float = 0.0) -> Column:
    """Return the exact sum of (n * x - S)^2 for an integer-valued `vector` x, where `df`'s n valid vectors sum to S.

    This equals n^2 times the squared distance from the mean. It is null if any step overflows a long.
    """
    int_vector = F.transform("vector", lambda value: (value - fill).try_cast("long"))
    elements_df = _filter_valid_vectors(df).select(
        F.posexplode(F.array_prepend(int_vector, 1)).alias("place", "level")
    )
    totals_df = elements_df.groupBy("place").agg(
        F.expr("if(count(level) = count(*), try_sum(level), NULL)")
    )
    count, *sums = [total for _, total in sorted(totals_df.collect())] or [0]

    def squared_difference(value: Column, total: Column) -> Column:
        difference = F.try_subtract(
            F.try_multiply(F.coalesce(value, F.lit(0)), F.lit(count)), total
        )
        return F.try_multiply(difference, difference)

    squares = F.zip_with(
        int_vector, F.lit(sums).cast("array<long>"), squared_difference
    )
    return F.aggregate(squares, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x))


@dataclass(frozen=True)
class _Centring:
    """Subtracts a two-part mean. `rest` corrects the rounding error in `rough`, which matters far from the origin."""

    rough: np.ndarray
    rest: np.ndarray
    fill: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return rows - self.rough - self.rest


class _MatrixBlocks:
    """Valid vectors materialized in shared storage as packed matrices, which are much cheaper to rescan than arrays."""

    def __init__(self, df: DataFrame, fill: float):
        def pack_blocks(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                lengths = vector_sizes(batch["vector"])
                slices = iter_batch_slices(
                    lengths_to_offsets(lengths), _ENTRIES_PER_BLOCK
                )
                blocks = [
                    to_matrix(
                        batch["vector"][row_slice], lengths[row_slice].max(), fill
                    )
                    for row_slice in slices
                ]
                yield *zip(*(block.shape for block in blocks)), [
                    block.tobytes() for block in blocks
                ]

        packed_df = map_batches(
            _filter_valid_vectors(df).select("vector"),
            "rows long, width long, entries binary",
            pack_blocks,
        )
        self._table = materialize(packed_df, "vectors")
        self._fill = fill
        self.count, self.width = (
            value or 0
            for value in self._table.select(F.sum("rows"), F.max("width")).first()
        )

    def mean(self, block_sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum `block_sum_fn` over all blocks and divide by the number of vectors."""
        full_width, fill = self.width, self._fill
        shape = block_sum_fn(np.zeros((0, full_width))).shape

        def sum_partition(batches: Batches) -> Iterator[Columns]:
            total = np.zeros(shape)
            for batch in batches:
                for num_rows, width, buffer in zip(*batch.to_pydict().values()):
                    block = np.full((num_rows, full_width), fill, float)
                    block[:, :width] = np.frombuffer(buffer).reshape(num_rows, width)
                    total += block_sum_fn(block)
            yield np.arange(total.size), total.ravel()

        sums_df = (
            map_batches(self._table, "cell long, value double", sum_partition)
            .groupBy("cell")
            .agg(F.sum("value"))
        )
        return (
            sums_df.toArrow().sort_by("cell").column(1).to_numpy().reshape(shape)
            / self.count
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", F.col("vector").cast("array<double>")).filter(
        is_finite("vector")
    )


def _scale_components(components: np.ndarray, variances: np.ndarray) -> np.ndarray:
    return components / np.sqrt(np.where(variances > 0, variances, np.inf))
