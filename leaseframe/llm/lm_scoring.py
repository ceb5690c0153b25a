"""Score documents with a context-mixing language model and a unigram baseline.

Both models are trained on all training documents. The byte n-gram and word count tables grow with the corpus, so they
stay in Spark. Only fixed-size structures are broadcast: the hashed counters, the mixer, and the most frequent words.
All other words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.llm.arrays import lengths_to_offsets, reduce_segments, find_runs
from leaseframe.llm.context_mixing import (
    CONTEXT_BITS,
    END,
    NUM_PARAMETERS,
    HuffmanCode,
    ContextMixer,
    ContextCounters,
    grams_of,
)
from leaseframe.llm.rows import top_by_count
from leaseframe.llm.tasks import (
    MB,
    Batches,
    Columns,
    annotate,
    iter_text_chunks,
    document_id_columns,
    to_list_array,
    map_batches,
    sum_over_partitions,
    text_column,
)
from leaseframe.llm.texts import Spans, Texts
from leaseframe.operators.joins import splittable_join

_MAX_BUFFERED_NGRAMS = 1 << 20
_NGRAMS_PER_SHARD = 1 << 17
_PARAMETER_SCALE = 1 << 20
_GAIN_SCALE = 1 << 34


@dataclass(frozen=True)
class LanguageModel:
    """Language model over texts that are ASCII-lowercased, split on ASCII whitespace and terminated by an end token."""

    mixer: Broadcast
    words: DataFrame
    frequent_words: Broadcast
    documents: int
    tokens: int
    different_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        counter_slots: int = 1 << 22,
        frequent_words: int = 200_000,
    ) -> "LanguageModel":
        """Train on every row of `docs`, including duplicates. Empty input gives a uniform distribution over bytes.

        Each counter slot uses 8 bytes per executor core. `frequent_words` only affects join size, not the results.
        """
        sc = docs.sparkSession.sparkContext
        partial_counts_df = map_batches(
            docs.select(text_column()),
            "gram long, word binary, count long",
            _count_ngrams_and_words,
        )
        counts_df = materialize(
            partial_counts_df.groupBy("gram", "word").agg(
                F.sum("count").alias("count")
            ),
            "counts",
        )
        ngrams_df = counts_df.filter("gram IS NOT NULL").select("gram", "count")
        words_df = counts_df.filter("word IS NOT NULL").select("word", "count")

        byte_counts = np.zeros(256, np.int64)
        num_distinct_ngrams = 0
        byte_stats_df = ngrams_df.groupBy(F.shiftright("gram", CONTEXT_BITS)).agg(
            F.sum("count"), F.count("*")
        )
        for byte, count, num_distinct in byte_stats_df.collect():
            byte_counts[byte] = count
            num_distinct_ngrams += num_distinct
        counters_bc = sc.broadcast(
            _predictors(ngrams_df, HuffmanCode(byte_counts), counter_slots)
        )
        parameters = _train_mixing_parameters(
            ngrams_df,
            counters_bc,
            math.ceil(num_distinct_ngrams / _NGRAMS_PER_SHARD) or 1,
        )
        mixer_bc = sc.broadcast(ContextMixer(counters_bc.value, parameters))
        counters_bc.destroy()

        top_words = top_by_count(
            words_df.filter("length(word) <= 64"), frequent_words
        ).toArrow()
        frequent_words_bc = sc.broadcast(
            (Texts.of(top_words["word"]), top_words["count"].to_numpy())
        )
        num_docs, (num_words, num_distinct) = (
            int(byte_counts[END]),
            words_df.select(F.sum("count"), F.count("*")).first(),
        )
        num_tokens = (num_words or 0) + num_docs
        vocab_size = num_distinct + (num_docs > 0)
        return cls(
            mixer_bc, words_df, frequent_words_bc, num_docs, num_tokens, vocab_size
        )

    def release(self) -> None:
        """Unpersist the broadcast variables. Executors fetch them again if the model is reused."""
        self.mixer.unpersist()
        self.frequent_words.unpersist()

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return each document's `doc_id` and language model metrics.

        `score` is the mixer's log10 probability of the words, each followed by a space, plus the end token. `bits` is
        the equivalent code length, and `bits_per_byte` divides it by `n_bytes`, the length of that byte sequence.
        `n_tokens` counts the words plus the end token, and `n_known` counts the tokens seen in training. `base_score`
        is the log10 probability under a unigram model with additive `smoothing` and a single out-of-vocabulary class.

        Null or blank text consists of the end token only. Duplicate rows, empty input and extra columns follow the
        package conventions.
        """
        mixer_bc = self.mixer
        frequent_words_bc = self.frequent_words
        num_docs = self.documents
        smoothed_total = self.tokens + smoothing * (self.different_tokens + 1)

        def score_texts(texts: Texts) -> Columns:
            words = texts.ascii_lower().words()
            streams = _to_byte_streams(words)
            bits = mixer_bc.value.bits(streams)
            distinct_words, word_ids = words.distinct()
            lookup_indices = (
                pc.index_in(distinct_words, frequent_words_bc.value[0].to_arrow())
                .fill_null(-1)
                .to_numpy()
            )
            counts = np.append(frequent_words_bc.value[1], 0)[lookup_indices]
            base_scores = reduce_segments(
                np.add,
                np.log10((counts + smoothing) / smoothed_total)[word_ids],
                words.offsets,
            )
            is_rare = (counts == 0)[word_ids]
            rare_counts = np.diff(lengths_to_offsets(is_rare)[words.offsets])
            known_counts = words.counts - rare_counts + (num_docs > 0)
            rare_words = to_list_array(
                distinct_words.take(word_ids[is_rare]).cast(pa.binary()), rare_counts
            )
            base_scores += math.log10((num_docs + smoothing) / smoothed_total)
            return (
                words.counts + 1,
                known_counts,
                base_scores,
                bits,
                streams.lengths,
                rare_words,
            )

        schema = "n_tokens long, n_known long, base_score double, bits double, n_bytes long, rare array<binary>"
        scores_df = annotate(
            docs, document_id_columns(), schema, score_texts, 2 * MB
        ).withColumn("row", F.monotonically_increasing_id())
        scores_df = materialize(scores_df, "scores")
        # Rare words were scored as out-of-vocabulary. Quantize their corrections so the sum is order-independent.
        matched_df = splittable_join(
            scores_df.select("row", F.explode("rare").alias("word")),
            self.words,
            ["word"],
        )
        gain = (
            F.rint(F.log10(F.col("count") / smoothing + 1) * _GAIN_SCALE) / _GAIN_SCALE
        )
        gains_df = matched_df.groupBy("row").agg(
            F.count("*").alias("found"), F.sum(gain).alias("gain")
        )
        return scores_df.join(gains_df, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(found, 0) AS n_known",
            "base_score + coalesce(gain, 0) AS base_score",
            "-bits * log10(2) AS score",
            "bits",
            "n_bytes",
            "bits / n_bytes AS bits_per_byte",
        )


def _to_byte_streams(words: Spans) -> Texts:
    spaced = words.spaced()
    return Texts(
        np.insert(spaced.data, spaced.offsets[1:], END),
        lengths_to_offsets(spaced.lengths + 1),
    )


def _count_ngrams_and_words(batches: Batches) -> Iterator[Columns]:
    """Count n-grams and words. N-grams are far more numerous, so their counts are pre-aggregated across chunks."""
    ngrams = counts = empty = np.zeros(0, np.int64)
    for _, texts in iter_text_chunks(batches, 8 * MB):
        words = texts.ascii_lower().words()
        ngrams, counts = _merge_counts(
            ngrams, counts, grams_of(_to_byte_streams(words))
        )
        if len(ngrams) >= _MAX_BUFFERED_NGRAMS:
            yield ngrams, pa.nulls(len(ngrams), pa.binary()), counts
            ngrams = counts = empty
        distinct_words, word_ids = words.distinct()
        yield pa.nulls(len(distinct_words), pa.int64()), distinct_words, np.bincount(
            word_ids
        )
    yield ngrams, pa.nulls(len(ngrams), pa.binary()), counts


def _merge_counts(
    ngrams: np.ndarray, counts: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    occurrences.sort()
    run_starts, run_lengths = find_runs(occurrences)
    ngrams = np.append(ngrams, occurrences[run_starts])
    counts = np.append(counts, run_lengths)
    order = np.argsort(ngrams, kind="stable")
    run_starts, _ = find_runs(ngrams[order])
    return ngrams[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _predictors(
    ngrams_df: DataFrame, code: HuffmanCode, num_slots: int
) -> ContextCounters:
    def accumulate(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        lengths, _, bits, slots_by_order = code.decisions(
            batch["gram"].to_numpy(), num_slots
        )
        counts = np.repeat(batch["count"].to_numpy(), lengths)
        for slot_indices in slots_by_order:
            np.add.at(counters, 2 * slot_indices + bits, counts)

    return ContextCounters(
        code,
        sum_over_partitions(ngrams_df, 2 * num_slots, accumulate)
        .astype(np.float32)
        .reshape(num_slots, 2),
    )


def _train_mixing_parameters(
    ngrams_df: DataFrame, counters_bc: Broadcast, num_shards: int
) -> np.ndarray:
    """Hash-partition the n-grams into shards, train online on each shard, and average the parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_parameters = counters_bc.value.learn_mixing(
            shard["gram"].to_numpy(), shard["count"].to_numpy()
        )
        return pa.table(
            {
                "cell": np.arange(NUM_PARAMETERS),
                "value": np.rint(shard_parameters * _PARAMETER_SCALE).astype(np.int64),
            }
        )

    sharded = ngrams_df.withColumn(
        "shard", F.pmod(F.xxhash64("gram"), F.lit(num_shards))
    ).groupBy("shard")
    means_df = (
        sharded.applyInArrow(train_shard, "cell long, value long")
        .groupBy("cell")
        .agg(F.avg("value").alias("mean"))
    )
    table = means_df.toArrow()
    parameters = np.zeros(NUM_PARAMETERS, np.float32)
    parameters[table["cell"].to_numpy()] = table["mean"].to_numpy() / _PARAMETER_SCALE
    return parameters
