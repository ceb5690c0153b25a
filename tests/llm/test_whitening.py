"""Test the eigensolver and whitening against dense linear algebra."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from leaseframe.llm import queries
from leaseframe.llm.jacobi_davidson import compute_top_eigenpairs, minres
from leaseframe.llm.whitening import Whitening

SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "flat": np.linspace(100, 90, 300),
    "tied": np.repeat([5.0, 3.0, 2.0, 1.0], [3, 4, 5, 288]),
    "low rank": np.append([4.0, 2.0], np.zeros(298)),
    "zero": np.zeros(300),
}


def build_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return rotation * eigenvalues @ rotation.T


def collect_whitened_rows(spark, directory, rows) -> list:
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings.selectExpr("*", "1 AS vector", "2 AS n").coalesce(2).write.parquet(
        f"{directory}/embeddings.parquet"
    )
    return queries.whitened_embeddings(spark, str(directory)).collect()


def test_minres_solves_indefinite_system_with_multiple_right_hand_sides():
    matrix = build_matrix_with_spectrum(np.array([-3.0, -1, 0.5, 2, 4, 7]))
    rhs = np.eye(6)[:, :3] * [1, 0, 5]
    assert minres(matrix.__matmul__, rhs, 1e-13, steps=20) == approx(
        np.linalg.solve(matrix, rhs), abs=1e-11
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_with_bounded_block_size(name):
    matrix = build_matrix_with_spectrum(SPECTRA[name])
    block_sizes = []

    def matmul(columns: np.ndarray) -> np.ndarray:
        block_sizes.append(columns.shape[1])
        return matrix @ columns

    eigenvalues, eigenvectors = compute_top_eigenpairs(matmul, size=300, wanted=10)
    assert eigenvalues == approx(SPECTRA[name][:10], abs=1e-13 * SPECTRA[name][0])
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-13 * SPECTRA[name][0]
    )
    assert (
        eigenvectors.T @ eigenvectors == approx(np.eye(10), abs=1e-13)
        and max(block_sizes) == 10
    )


def test_query_matches_dense_eigendecomposition(spark, corpus):
    table = pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    count = len(quantized)
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scaled_deviations.T @ scaled_deviations / count**3
    )
    expected = (scaled_deviations / count @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-33:-1
    ]

    result = queries.whitened_embeddings(spark, corpus)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    rows = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: rows[name].to_numpy().reshape(count, 32) for name in rows.column_names
    }
    assert (actual["vec_id"].T == table["vec_id"].to_numpy()).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert (actual["n"] == count).all() and (
        actual["deviation"].T == (scaled_deviations**2).sum(axis=1)
    ).all()
    assert actual["whitened"] == approx(
        expected * np.sign((expected * actual["whitened"]).sum(axis=0)), abs=1e-10
    )
    assert actual["explained"] == approx(
        np.tile(eigenvalues[:-33:-1] / eigenvalues.sum(), (count, 1)), rel=1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_preserves_precision_for_vectors_with_large_mean(spark):
    offsets = np.random.default_rng(2).integers(-5, 6, (301, 4)) * [1, 2, 3, 4]
    vectors = spark.createDataFrame(
        [(row,) for row in (offsets + 10**15).tolist()], "vector array<long>"
    )
    model = Whitening.fit(vectors, components=3)
    assert model.variances == approx(
        np.linalg.eigvalsh(np.cov(offsets.T, bias=True))[:0:-1], rel=1e-12
    )
    whitened = np.array([row.whitened for row in model.transform(vectors).collect()])
    assert whitened.mean(axis=0) == approx(0, abs=1e-12) and np.cov(
        whitened.T, bias=True
    ) == approx(np.eye(3))


def test_edge_case_embeddings(spark, tmp_path):
    invalid_rows = enumerate([None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]], 10)
    rows = collect_whitened_rows(
        spark,
        tmp_path,
        [(1, [1.0, 0.001]), (1, [1.0, 0.001]), (None, []), (2, [0.0]), *invalid_rows],
    )
    assert sorted(
        (row.vec_id or 0, row.component, row.whitened, row.explained) for row in rows
    ) == [
        (
            vec_id,
            component,
            approx(value * (component == 1)),
            approx(float(component == 1)),
        )
        for vec_id, value, components in [
            (0, -1, (1, 2)),
            (1, 1, (1, 1, 2, 2)),
            (2, -1, (1, 2)),
        ]
        for component in components
    ]
    assert {(row.n, row.deviation, row.identity_error) for row in rows} == {
        (4, 128**2, 1.0)
    }


def test_whitens_large_values_when_deviation_overflows_int64(spark, tmp_path):
    rows = collect_whitened_rows(spark, tmp_path, [(1, [3e38]), (2, [-1.0])])
    assert sorted((row.vec_id, row.whitened, row.deviation) for row in rows) == [
        (1, 1.0, None),
        (2, -1.0, None),
    ]


def test_single_embedding_has_zero_variance_and_empty_input_returns_no_rows(
    spark, tmp_path
):
    assert collect_whitened_rows(spark, tmp_path / "one", [(1, [0.5])]) == [
        (1, 1, 1, 0, 0.0, 0.0, 1.0)
    ]
    assert collect_whitened_rows(spark, tmp_path / "none", []) == []
