"""Toxicity scoring with a bidirectional GRU with attention, applied to overlapping windows of each text.

Each word is represented by its hash and by its hashed character n-grams, which generalize to unseen spellings. Both have
a learned embedding and a fixed *evidence* feature, the Naive Bayes log-count ratio of toxic to clean documents that
contain them (Wang and Manning, 2012). A document's score is the maximum over its windows, so long clean text cannot
dilute a toxic passage. Training uses the same max pooling: a document's label applies to its current top-scoring window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from leaseframe.llm import gru
from leaseframe.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    sigmoid,
)
from leaseframe.llm.rows import positive_label_rates
from leaseframe.llm.shared import Shared, serialize, deserialize
from leaseframe.llm.tasks import (
    MB,
    Batches,
    Columns,
    annotate,
    document_id_columns,
    map_batches,
    text_column,
)
from leaseframe.llm.texts import SPACE, Texts

_HASH_BUCKETS = 1 << 20
_EMBEDDING_BUCKETS = 1 << 16
_NGRAM_BYTES = 6
_WINDOWS_PER_CHUNK = 512
_BATCH_WINDOWS = 48
# Additive smoothing for the log-count ratios: the number of pseudo-documents per word, split by the class prior.
_PRIOR_DOCUMENTS = 4.0


@dataclass(frozen=True)
class ModelConfig:
    """Model architecture and training hyperparameters.

    The training set is sampled by id hash and capped at `sample_documents` documents and `sample_bytes` bytes, with up
    to half of each budget per class. Texts are never truncated, so those over an eighth of `sample_bytes` are excluded.
    """

    window_words: int = 192
    stride_words: int = 160
    vector_size: int = 6
    units: int = 8
    sample_documents: int = 6000
    sample_bytes: int = 16 * MB
    rounds: int = 4
    steps_per_round: int = 40
    learning_rate: float = 0.05
    vector_rate: float = 0.5
    seed: int = 1


class ToxicityModel:
    """A GRU classifier with word and character n-gram lookup tables, which have a fixed size of about 12 MB."""

    def __init__(
        self,
        texts: Texts,
        toxic: np.ndarray,
        toxic_prior: float,
        config: ModelConfig = ModelConfig(),
    ):
        """Train on labeled texts. Scores are calibrated for a corpus whose fraction of toxic texts is `toxic_prior`."""
        rng = np.random.default_rng(config.seed)
        self._settings = config
        self._vectors = np.zeros(
            (2, _EMBEDDING_BUCKETS, config.vector_size), np.float32
        )
        self._evidence = np.zeros((2, _HASH_BUCKETS), np.float32)
        self._weights = gru.init_weights(2 * config.vector_size + 2, config.units, rng)
        if toxic.all() or not toxic.any():
            self._weights["output"][:] = 0
        else:
            self._learn(_Words(texts), toxic, rng)
        self._weights["offset"] += np.log(toxic_prior / (1 - toxic_prior))

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, config: ModelConfig = ModelConfig()
    ) -> "ToxicityModel":
        """Train on a bounded sample of the documents that have `labels` (`doc_id`, `label`), where 1 is toxic.

        Null labels are ignored. Conflicting labels are resolved by majority vote, with ties counted as toxic. If the
        sample is missing a class, the model predicts the smoothed toxic rate for every text (0.1 if there are no labels).
        The sample stays on the executors; only the trained model is collected to the driver.
        """
        doc_labels = positive_label_rates(labels).select(
            *document_id_columns(), (F.col("label") >= 0.5).alias("toxic")
        )
        num_labeled, num_toxic = doc_labels.select(
            F.count("*"), F.count_if("toxic")
        ).first()
        hashed_labels = doc_labels.withColumn(
            "draw", F.xxhash64("doc_id", F.lit(config.seed))
        )
        docs_per_class = config.sample_documents // 2
        class_samples = [
            hashed_labels.where(condition).orderBy("draw").limit(docs_per_class)
            for condition in ("toxic", "NOT toxic")
        ]
        sampled_labels = F.broadcast(class_samples[0].union(class_samples[1]))
        within_size_limit = (
            F.coalesce(F.octet_length("text"), F.lit(0)) <= config.sample_bytes // 8
        )
        texts = (
            docs.select(*document_id_columns(), "text")
            .join(sampled_labels, "doc_id")
            .where(within_size_limit)
        )
        texts = texts.groupBy("toxic", "draw").agg(
            F.coalesce(F.min(text_column()), F.lit("")).alias("text")
        )
        cumulative_bytes = F.sum(F.octet_length("text")).over(
            Window.partitionBy("toxic").orderBy("draw")
        )
        sample = texts.withColumn("used", cumulative_bytes).where(
            F.col("used") <= config.sample_bytes // 2
        )
        schema = to_arrow_schema(sample.schema)
        toxic_prior = (num_toxic + 0.1) / (num_labeled + 1)

        def train(batches: Batches) -> Iterator[Columns]:
            table = pa.Table.from_batches(
                (batch.cast(schema) for batch in batches), schema
            )
            table = table.sort_by([("draw", "ascending"), ("toxic", "ascending")])
            yield [
                [
                    serialize(
                        cls(
                            Texts.of(table["text"]),
                            table["toxic"].to_numpy(),
                            toxic_prior,
                            config,
                        )
                    )
                ]
            ]

        model_rows = map_batches(sample.repartition(1), "model binary", train).collect()
        return (
            deserialize(model_rows[0].model)
            if model_rows
            else cls(Texts.of([]), np.zeros(0, bool), toxic_prior, config)
        )

    def score(self, docs: DataFrame, keep_rows: bool = False) -> DataFrame:
        """Return each document's `doc_id` and `score`, the probability that it is toxic.

        Null texts and texts without words score 0. Duplicate rows, empty input and extra columns follow the package
        conventions.
        """
        shared_model = Shared.of(docs.sparkSession, "toxicity", self)
        return annotate(
            docs,
            document_id_columns(keep_rows),
            "score double",
            lambda texts: [shared_model.value.scores(texts)],
            2 * MB,
        )

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows."""
        words = _Words(texts)
        windows = _Windows(words, self._settings)
        logits = self._logits(self._inputs(words, self._evidence), windows)
        max_probabilities = reduce_segments(
            np.maximum, sigmoid(logits.astype(np.float64)), windows.offsets
        )
        return np.round(max_probabilities, 6)

    def _inputs(self, words: "_Words", log_count_ratios: np.ndarray) -> np.ndarray:
        """Build the feature matrix: one row per distinct word, plus a final row of zeros for padding."""
        inputs = np.zeros(
            (len(words.slots) + 1, 2 * self._settings.vector_size + 2), np.float32
        )
        inputs[:-1, :-2] = self._word_vectors(words, np.arange(len(words.slots)))
        inputs[:-1, -2] = log_count_ratios[0, words.slots]
        inputs[:-1, -1] = reduce_segments(
            np.maximum, log_count_ratios[1, words.gram_slots], words.gram_offsets
        )
        return inputs

    def _word_vectors(self, words: "_Words", word_ids: np.ndarray) -> np.ndarray:
        ngram_buckets, counts = words.grams_of(word_ids)
        ngram_sums = reduce_segments(
            np.add,
            self._vectors[1].take(ngram_buckets % _EMBEDDING_BUCKETS, axis=0),
            lengths_to_offsets(counts),
        )
        return np.hstack(
            [
                self._vectors[0].take(
                    words.slots[word_ids] % _EMBEDDING_BUCKETS, axis=0
                ),
                ngram_sums / counts[:, None],
            ]
        )

    def _logits(
        self,
        inputs: np.ndarray,
        windows: "_Windows",
        window_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        window_indices = (
            np.arange(windows.offsets[-1]) if window_indices is None else window_indices
        )
        logits = np.zeros(len(window_indices), np.float32)
        for start in range(0, len(window_indices), _WINDOWS_PER_CHUNK):
            chunk = slice(start, start + _WINDOWS_PER_CHUNK)
            word_ids = windows.steps(window_indices[chunk])
            logits[chunk] = gru.ForwardPass(
                self._weights, inputs.take(word_ids, axis=0), word_ids >= 0
            ).logits
        return logits

    def _learn(
        self, words: "_Words", toxic: np.ndarray, rng: np.random.Generator
    ) -> None:
        config = self._settings
        windows = _Windows(words, self._settings)
        clean_doc_freq = words.holders(~toxic)
        toxic_doc_freq = words.holders(toxic)
        self._evidence = _evidence(toxic_doc_freq, clean_doc_freq, toxic.mean())
        # Leave-one-out counts avoid target leakage: as at inference, a document's features come only from other documents.
        inputs_by_class = [
            self._inputs(
                words, _evidence(toxic_doc_freq, clean_doc_freq - 1, toxic.mean())
            ),
            self._inputs(
                words, _evidence(toxic_doc_freq - 1, clean_doc_freq, toxic.mean())
            ),
        ]
        indices_by_class = [
            np.flatnonzero((toxic == label) & (np.diff(windows.offsets) > 0))
            for label in (0, 1)
        ]
        if not all(map(len, indices_by_class)):
            return
        optimizer = gru.Adam(self._weights)
        windows_per_class = _BATCH_WINDOWS // 2
        targets = np.repeat(np.float32([0, 1]), windows_per_class)
        lr_schedule = np.linspace(
            1, 0.1, config.rounds * config.steps_per_round
        ).reshape(config.rounds, -1)
        for lr_scales in lr_schedule.tolist():
            class_samples = [
                np.resize(rng.permutation(indices), (len(lr_scales), windows_per_class))
                for indices in indices_by_class
            ]
            top_windows = [
                self._worst_windows(words, windows, *args)
                for args in zip(inputs_by_class, class_samples)
            ]
            for batch, lr_scale in zip(np.hstack(top_windows), lr_scales):
                word_ids = windows.steps(batch)
                mask = word_ids >= 0
                unique_ids, inverse = np.unique(word_ids[mask], return_inverse=True)
                features = np.hstack(
                    [
                        table.take(ids, axis=0)
                        for table, ids in zip(inputs_by_class, np.hsplit(word_ids, 2))
                    ]
                )
                features[mask, :-2] = self._word_vectors(words, unique_ids)[inverse]
                forward = gru.ForwardPass(
                    self._weights, features, mask, for_learning=True
                )
                weight_grads, input_grads = forward.gradients(
                    (sigmoid(forward.logits) - targets) / _BATCH_WINDOWS
                )
                optimizer.step(weight_grads, config.learning_rate * lr_scale)
                embedding_grads = np.column_stack(
                    [
                        np.bincount(inverse, column)
                        for column in input_grads[mask, :-2].T
                    ]
                )
                self._move_vectors(
                    words,
                    unique_ids,
                    (-config.vector_rate * lr_scale * embedding_grads).astype(
                        np.float32
                    ),
                )

    def _worst_windows(
        self,
        words: "_Words",
        windows: "_Windows",
        inputs: np.ndarray,
        text_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the index of the highest-scoring window for each text in `text_indices`."""
        inputs[:-1, :-2] = self._word_vectors(words, np.arange(len(words.slots)))
        unique_indices, inverse = np.unique(text_indices, return_inverse=True)
        counts = np.diff(windows.offsets)[unique_indices]
        window_indices = concat_ranges(windows.offsets[unique_indices], counts)
        order = np.lexsort(
            (
                -self._logits(inputs, windows, window_indices),
                lengths_to_segment_ids(counts),
            )
        )
        return window_indices[order[lengths_to_offsets(counts)[:-1]]][inverse]

    def _move_vectors(
        self, words: "_Words", word_ids: np.ndarray, updates: np.ndarray
    ) -> None:
        word_updates, pooled_updates = np.hsplit(updates, 2)
        ngram_buckets, counts = words.grams_of(word_ids)
        ngram_updates = np.repeat(
            pooled_updates / counts[:, None].astype(np.float32), counts, axis=0
        )
        for table, buckets, values in zip(
            self._vectors,
            (words.slots[word_ids], ngram_buckets),
            (word_updates, ngram_updates),
        ):
            flat_indices = (buckets % _EMBEDDING_BUCKETS * table.shape[1])[
                :, None
            ] + np.arange(table.shape[1])
            np.add.at(table.ravel(), flat_indices.ravel(), values.ravel())


class _Words:
    """Tokenized texts: the sequence of word ids, plus the hash buckets of each distinct word and its character n-grams."""

    def __init__(self, texts: Texts):
        terms = texts.terms()
        encoded = pa.array(terms.hashes()).dictionary_encode()
        self.sequence = encoded.indices.to_numpy()
        self.offsets = terms.offsets
        self.slots = _slots(encoded.dictionary.to_numpy())
        representative_indices = np.empty(len(self.slots), np.int64)
        representative_indices[self.sequence] = np.arange(len(self.sequence))
        unique_terms = terms.take(representative_indices)
        padded = np.insert(unique_terms.data, unique_terms.offsets, SPACE)
        lengths = unique_terms.lengths + 2
        counts = np.maximum(lengths - _NGRAM_BYTES + 1, 1)
        starts = concat_ranges(
            unique_terms.offsets[:-1] + np.arange(len(unique_terms)), counts
        )
        self.gram_slots = _slots(
            hash_spans(
                padded, starts, np.repeat(np.minimum(lengths, _NGRAM_BYTES), counts)
            )
        )
        self.gram_offsets = lengths_to_offsets(counts)

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-gram buckets of the given words and the n-gram count of each word."""
        counts = self.gram_offsets[word_ids + 1] - self.gram_offsets[word_ids]
        return (
            self.gram_slots[concat_ranges(self.gram_offsets[word_ids], counts)],
            counts,
        )

    def holders(self, text_mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of each word and n-gram bucket among the texts selected by `text_mask`."""
        doc_freq = np.zeros((2, _HASH_BUCKETS), np.float32)
        for text_index in np.flatnonzero(text_mask).tolist():
            word_ids = self.sequence[
                self.offsets[text_index] : self.offsets[text_index + 1]
            ]
            doc_freq[0, self.slots[word_ids]] += 1
            doc_freq[1, self.grams_of(word_ids)[0]] += 1
        return doc_freq


class _Windows:
    """Overlapping windows that cover each text. The last is aligned to the text's end, so only short texts need padding."""

    def __init__(self, words: _Words, config: ModelConfig):
        self._words = words
        self._width = config.window_words
        lengths = np.diff(words.offsets)
        max_starts = np.maximum(lengths - self._width, 0)
        counts = -(-max_starts // config.stride_words) + (lengths > 0)
        text_indices = lengths_to_segment_ids(counts)
        self.offsets = lengths_to_offsets(counts)
        self._starts = words.offsets[text_indices] + np.minimum(
            concat_ranges(0, counts) * config.stride_words, max_starts[text_indices]
        )
        self._stops = words.offsets[text_indices + 1]

    def steps(self, window_indices: np.ndarray) -> np.ndarray:
        """Return the word ids of the given windows as a (time step, window) matrix, padded with -1."""
        positions = self._starts[window_indices] + np.arange(self._width)[:, None]
        return np.where(
            positions < self._stops[window_indices],
            self._words.sequence.take(positions, mode="clip"),
            -1,
        )


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % _HASH_BUCKETS).view(np.int64)


def _evidence(
    toxic_doc_freq: np.ndarray, clean_doc_freq: np.ndarray, toxic_prior: float
) -> np.ndarray:
    toxic_pseudocount = np.float32(_PRIOR_DOCUMENTS * toxic_prior)
    clean_pseudocount = np.float32(_PRIOR_DOCUMENTS * (1 - toxic_prior))
    return np.log1p(np.maximum(toxic_doc_freq, 0) / toxic_pseudocount) - np.log1p(
        np.maximum(clean_doc_freq, 0) / clean_pseudocount
    )
