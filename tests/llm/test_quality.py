"""Test the quality classifier's kernel approximation, calibration and held-out accuracy."""

import numpy as np
import pyarrow as pa
from pytest import approx

from leaseframe.llm import queries
from leaseframe.llm.quality import (
    STATISTIC_COLUMNS,
    FourierFeatures,
    QualityModel,
    compute_document_statistics,
    fit_isotonic_regression,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ID_COUNTS,
    column_by_id,
    documents,
    held_out_accuracy,
    count_doc_ids,
    copy_with_altered_held_out_labels,
)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(5, 2, (20, 3))
    cosines = FourierFeatures.draw(np.full(3, 5.0), np.full(3, 4.0), 20_000, seed=1)(
        points
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / 4) ** 2).sum(axis=2) / 2)
    assert cosines @ cosines.T * 2 / 20_000 == approx(kernel, abs=0.03)


def test_isotonic_fit_pools_violators_by_weight():
    knots, values = fit_isotonic_regression(
        np.arange(4.0), np.array([0.1, 0.8, 0.4, 0.9]), np.array([1.0, 1, 3, 1])
    )
    assert (list(knots), list(values)) == (
        approx([0, 1.75, 3]),
        approx([0.1, 0.5, 0.9]),
    )


def test_document_statistics_match_hand_computed_values(spark):
    row = compute_document_statistics(
        documents(spark, [(1, "Go go go\nGo go go\n12.")])
    ).first()
    squares = [
        row[f"{name}_share"] ** 2
        for name in ("digit", "top_word", "repeated_line", "unfinished_line")
    ]
    assert squares == approx([2 / 21, 4 / 7, 1 / 3, 2 / 3])


def test_scores_match_dense_ridge_solution_with_leave_one_out_calibration(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(120, len(STATISTIC_COLUMNS)))
    labels = (points[:90, 0] + rng.normal(0, 0.5, 90) > 0).astype(float)
    statistics_df = spark.createDataFrame(
        pa.table([np.arange(120), *points.T.copy()], ["doc_id", *STATISTIC_COLUMNS])
    )
    labels_df = spark.createDataFrame(
        pa.table({"doc_id": np.arange(90), "label": labels})
    )
    model = QualityModel.fit(
        statistics_df.repartition(3), labels_df, feature_count=24, penalty=0.1
    )

    features = model.features(points)
    penalty = np.diag([0.1 * 24 / 2] * 24 + [1])

    def fit_ridge(indices: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            features[indices].T @ features[indices] + penalty,
            features[indices].T @ labels[indices],
        )

    loo_predictions = [
        features[i] @ fit_ridge(np.delete(np.arange(90), i)) for i in range(90)
    ]
    bins, bin_indices, bin_counts = np.unique(
        np.rint(np.array(loo_predictions) * 200) / 200,
        return_inverse=True,
        return_counts=True,
    )
    calibration_curve = fit_isotonic_regression(
        bins, np.bincount(bin_indices, labels) / bin_counts, bin_counts
    )
    scores = model.score(statistics_df).toArrow().sort_by("doc_id")["score"].to_numpy()
    assert scores == approx(
        np.interp(features @ fit_ridge(np.arange(90)), *calibration_curve), abs=1e-9
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path
):
    rows = queries.quality_scores(spark, corpus).collect()
    assert len(rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        held_out_accuracy(rows, column_by_id(corpus, "labels", "quality"), "predicted")
        >= 0.95
    )
    altered_corpus = copy_with_altered_held_out_labels(
        corpus, tmp_path, "labels", 5, 0, quality=0
    )
    assert sorted(queries.quality_scores(spark, altered_corpus).collect()) == sorted(
        rows
    )


def test_handles_edge_case_documents_and_labels(spark, odd_docs):
    edge_case_labels = [
        (4, 1),
        (4, 1),
        (6, 0),
        (6, 1),
        (2, 0),
        (7, None),
        (None, 1),
        (99, 0),
    ]
    labels_df = spark.createDataFrame(edge_case_labels, "doc_id long, label int")
    rows = score_quality(odd_docs, labels_df, feature_count=64).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert count_doc_ids(rows) == EDGE_CASE_ID_COUNTS and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[1] == scores[2]


def test_handles_empty_labels_and_documents(spark, no_docs):
    labels_df = spark.createDataFrame([], "doc_id long, label int")
    assert (
        score_quality(documents(spark, [(1, "a")]), labels_df, feature_count=8)
        .first()
        .score
        == 0.5
    )
    assert score_quality(no_docs, labels_df, feature_count=8).collect() == []
