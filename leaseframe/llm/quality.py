"""Document quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training only needs the normal
equations, which are summed across the partitions of all labelled documents. The text is read once and never shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    reduce_segments,
    find_runs,
)
from leaseframe.llm.rows import positive_label_rates
from leaseframe.llm.tasks import (
    Batches,
    Columns,
    annotate,
    document_id_columns,
    map_batches,
    sum_over_partitions,
)
from leaseframe.llm.texts import Texts
from leaseframe.operators.joins import splittable_join

_SENTENCE_TERMINATORS = ".!?\"'"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": " \t",
    "line_break_share": "\n",
    "stop_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+=@^_~\\/",
    "markup_share": "|<>{}[]",
}
STATISTIC_COLUMNS = (
    *_BYTE_CLASSES,
    "repeated_word_share",
    "top_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    "unfinished_line_share",
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "byte_entropy",
)
# Features and labels are rounded to multiples of 1 / _QUANTIZATION_SCALE so their products sum exactly in any order.
_QUANTIZATION_SCALE = 1 << 10
_CALIBRATION_BINS = 200


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `STATISTIC_COLUMNS`. Ratios are square-rooted; empty text gives all zeros."""
    return annotate(
        docs,
        document_id_columns(),
        ", ".join(f"{name} double" for name in STATISTIC_COLUMNS),
        _compute_text_statistics,
    )


def score_quality(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Train on `labels` (`doc_id`, `label`) and return each document's `doc_id` and `score`, the probability of label 1.

    Null and empty texts are scored like any other, and identical texts get identical scores. Null labels and labels
    for unknown documents are ignored; conflicting labels are averaged. With no labels, every score is 0.5. Duplicate
    rows, empty input and extra columns follow the package conventions. `fit_kwargs` are passed to `QualityModel.fit`.
    """
    statistics_df = materialize(compute_document_statistics(docs), "statistics")
    return QualityModel.fit(statistics_df, labels, **fit_kwargs).score(statistics_df)


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections whose inner products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, scale: np.ndarray, feature_count: int, seed: int
    ) -> "FourierFeatures":
        """Sample features whose inner product times 2 / feature_count approximates exp(-|(x - y) / scale|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(mean), feature_count)) / scale[:, None]
        phases = rng.uniform(0, 2 * np.pi, feature_count) - mean @ frequencies
        return cls(np.pad(frequencies, ((0, 0), (0, 1))), np.append(phases, 0))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return (
            np.rint(
                np.cos(points @ self.frequencies + self.phases) * _QUANTIZATION_SCALE
            )
            / _QUANTIZATION_SCALE
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression on Fourier features, with a monotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        statistics_df: DataFrame,
        labels: DataFrame,
        feature_count: int = 512,
        bandwidth: float = 5.0,
        penalty: float = 0.1,
        seed: int = 1,
    ) -> "QualityModel":
        """Fit on the labelled rows of `statistics_df`. `bandwidth` is in standard deviations computed over all rows."""
        mean, stddev = _moments(statistics_df)
        features = FourierFeatures.draw(mean, stddev * bandwidth, feature_count, seed)
        training_df = materialize(
            splittable_join(
                statistics_df,
                _normalize_labels(positive_label_rates(labels)),
                ["doc_id"],
            ),
            "examples",
        )
        gram, moments = _build_normal_equations(training_df, features)
        # Invert by eigendecomposition: threaded LU in some OpenBLAS versions hangs in a process that has forked.
        gram_inverse = np.linalg.pinv(
            gram + np.diag([penalty * feature_count / 2] * feature_count + [1]),
            hermitian=True,
        )
        weights = gram_inverse @ moments
        return cls(
            features,
            weights,
            *_fit_calibration(training_df, features, weights, gram_inverse),
        )

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Return the `doc_id` and calibrated `score` for each row of `statistics_df`."""

        def score_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                ridge_scores = (self.features(_points(batch)) * self.weights).sum(
                    axis=1
                )
                yield batch["doc_id"], np.interp(
                    ridge_scores, self.knots, self.probabilities
                )

        return map_batches(
            statistics_df.select("doc_id", *STATISTIC_COLUMNS),
            "doc_id long, score double",
            score_batches,
        )


def fit_isotonic_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing sequence with pool adjacent violators (PAVA); return each block's weighted mean x and y."""
    blocks: list[np.ndarray] = []
    for block in np.column_stack([x * weights, y * weights, weights]):
        while blocks and blocks[-1][1] * block[2] > block[1] * blocks[-1][2]:
            block = block + blocks.pop()
        blocks.append(block)
    x_sums, y_sums, weight_sums = np.transpose(blocks)
    return x_sums / weight_sums, y_sums / weight_sums


def _normalize_labels(labels: DataFrame) -> DataFrame:
    return labels.select(
        *document_id_columns(),
        (F.round(F.col("label") * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE).alias(
            "label"
        ),
    )


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTIC_COLUMNS])


def _moments(statistics_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    row = statistics_df.select(
        *map(F.avg, STATISTIC_COLUMNS), *map(F.stddev_pop, STATISTIC_COLUMNS)
    ).first()
    mean, stddev = np.round([value or 0.0 for value in row], 4).reshape(2, -1)
    return mean, np.maximum(stddev, 0.01)


def _build_normal_equations(
    training_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    num_features = len(features.phases)

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        scaled = (
            np.column_stack([features(_points(batch)), batch["label"].to_numpy()])
            * _QUANTIZATION_SCALE
        )
        total += (scaled[:, :-1].T @ scaled).astype(np.int64).ravel()

    equations = (
        sum_over_partitions(
            training_df, num_features * (num_features + 1), accumulate
        ).reshape(num_features, -1)
        / _QUANTIZATION_SCALE**2
    )
    return equations[:, :-1], equations[:, -1]


def _fit_calibration(
    training_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on leave-one-out scores in fixed bins. These approximate scores on unseen documents."""

    def score_leave_one_out(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            feature_matrix = features(_points(batch))
            labels = batch["label"].to_numpy()
            leverage = ((feature_matrix @ gram_inverse) * feature_matrix).sum(axis=1)
            ridge_scores = (feature_matrix @ weights - leverage * labels) / (
                1 - leverage
            )
            yield np.rint(
                np.clip(ridge_scores, -1, 2) * _CALIBRATION_BINS
            ) / _CALIBRATION_BINS, labels

    scores_df = map_batches(
        training_df, "ridge double, label double", score_leave_one_out
    )
    bins = sorted(
        scores_df.groupBy("ridge").agg(F.avg("label"), F.count("*")).collect()
    )
    return fit_isotonic_regression(*np.array(bins or [(0, 0.5, 1)], float).T)


def _compute_text_statistics(texts: Texts) -> Columns:
    num_texts = len(texts)
    histogram = np.bincount(
        lengths_to_segment_ids(texts.lengths) * 256 + texts.data,
        minlength=256 * num_texts,
    ).reshape(num_texts, 256)
    byte_ratios = histogram / np.maximum(texts.lengths, 1)[:, None]
    words, lines = texts.words(), texts.lines()
    hashes = words.hashes()
    text_indices = words.owners()
    is_same_text = text_indices[:-2] == text_indices[2:]
    trigram_hashes = mix64(
        (hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]) * GOLDEN_RATIO_64 + hashes[2:]
    )
    is_unterminated = ~np.isin(
        texts.data[lines.starts + lines.lengths - 1],
        list(_SENTENCE_TERMINATORS.encode()),
    )
    word_count = np.maximum(words.counts, 1)
    line_count = np.maximum(lines.counts, 1)
    ratios = [
        *(
            byte_ratios[:, list(chars.encode())].sum(axis=1)
            for chars in _BYTE_CLASSES.values()
        ),
        *_compute_repetition_ratios(hashes, text_indices, num_texts),
        _compute_repetition_ratios(
            trigram_hashes[is_same_text], text_indices[2:][is_same_text], num_texts
        )[0],
        _compute_repetition_ratios(lines.hashes(), lines.owners(), num_texts)[0],
        np.bincount(lines.owners()[is_unterminated], minlength=num_texts) / line_count,
    ]
    mean_word_bytes = reduce_segments(np.add, words.lengths, words.offsets) / word_count
    entropy = -(byte_ratios * np.log2(np.maximum(byte_ratios, 1e-300))).sum(axis=1)
    return [
        *np.sqrt(ratios),
        *np.log1p([words.counts, mean_word_bytes, words.counts / line_count]),
        entropy,
    ]


def _compute_repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that duplicate an earlier one and the top item's relative frequency."""
    run_starts, run_lengths = find_runs(
        np.sort(text_indices.view(np.uint64) << 48 | hashes >> 16)
    )
    item_counts = np.bincount(text_indices, minlength=num_texts)
    distinct_counts = np.bincount(text_indices[run_starts], minlength=num_texts)
    max_counts = reduce_segments(
        np.maximum, run_lengths, lengths_to_offsets(distinct_counts)
    )
    return (item_counts - distinct_counts) / np.maximum(
        item_counts, 1
    ), max_counts / np.maximum(item_counts, 1)
