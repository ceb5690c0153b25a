"""Exact substring deduplication: remove long word sequences that occur in an earlier document, using sharded FM-indexes.

Querying every shard with every document would be quadratic, so text is partitioned by content:

1. A window's *anchor* is its minimizer, the lowest hash among its shorter n-grams, so equal windows have equal anchors.
   Consecutive windows with the same anchor form a *passage*. Passages whose anchor occurs in only one document are pruned.
2. The remaining passages are sharded by anchor. Each shard indexes its distinct passages and queries the index with all
   of them, emitting an interval wherever the matching statistics against earlier documents reach the window length.
3. Skewed anchors are salted across several *lanes* (salt buckets), which map to different shards. A window with no
   earlier match in its lane moves to the next round individually, keyed by its own hash and with far fewer lanes.

Hashes are used only for partitioning. All removed text has been matched word for word in an index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaseframe.folders import materialize
from leaseframe.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    iter_batch_slices,
)
from leaseframe.llm.fm_index import FMIndex
from leaseframe.llm.rows import document_key, split_by_keys
from leaseframe.llm.tasks import (
    MB,
    Batches,
    Columns,
    annotate,
    iter_text_chunks,
    to_list_array,
    map_batches,
    to_record_batch,
    text_column,
)
from leaseframe.llm.texts import Spans, Texts
from leaseframe.operators.joins import splittable_join

# The word range [start, stop) of a document. `text` is set for candidates and null for confirmed duplicates.
_PASSAGES_SCHEMA = "key struct<doc_id: long, text_hash: long>, start long, stop long, anchor long, lanes long, text binary"
_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, stop: long>>, kept string"
_LANES_PER_SHARD = 4
_STREAM_CHUNK_BYTES = 4 * MB


@dataclass(frozen=True)
class RepeatedSubstrings:
    """Finds the words covered by any `min_words`-word window that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows never cross document boundaries and
    are matched against the original input, not the deduplicated output. Repeats within a document, or between rows with
    the same id, are kept. Duplicate rows get the same result. Rows with a null id are unchanged and never cause a
    removal. Null and empty texts have no words; empty input and extra columns follow the package conventions.

    `shard_passages` controls task memory (about 300 bytes per word in a shard) and does not affect results.
    """

    min_words: int = 50
    shard_passages: int = 8192

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.shard_passages < 2 * _LANES_PER_SHARD:
            raise ValueError(
                f"a window needs a word, and a shard at least {2 * _LANES_PER_SHARD} passages"
            )

    def find(
        self, docs: DataFrame, single_spaced: bool = False, keep_rows: bool = False
    ) -> DataFrame:
        """Return each document's `doc_id`, `n_words`, `n_removed`, maximal removed word `spans` and `kept` text.

        Each removed word's trailing whitespace is removed too. With `single_spaced`, the remaining words are joined by
        a single space instead.
        """
        duplicates = self._repeats(
            docs.select("doc_id", "text").where("doc_id IS NOT NULL")
        )
        candidate_docs, unmatched_docs = split_by_keys(
            docs if keep_rows else docs.select("doc_id", "text"), duplicates
        )
        with_intervals = splittable_join(
            candidate_docs, duplicates, ["key"], "left"
        ).unionByName(unmatched_docs, allowMissingColumns=True)
        passthrough = F.struct("key.doc_id", *["document"] * keep_rows).alias("carried")
        input_df = with_intervals.withColumn("text", F.col("document.text")).select(
            passthrough, "starts", "stops", text_column()
        )

        def remove_duplicates(batches: Batches) -> Iterator[Columns]:
            return (
                [batch["carried"], *_remove_spans(texts, batch, single_spaced)]
                for batch, texts in iter_text_chunks(batches)
            )

        result_schema = StructType.fromDDL(_RESULT_SCHEMA)
        return map_batches(
            input_df,
            StructType([input_df.schema["carried"], *result_schema]),
            remove_duplicates,
        ).select("carried.*", *result_schema.names)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate substrings, preserving all columns. Documents that lose all their words are dropped."""
        results = self.find(docs, keep_rows=True).where(
            "n_removed = 0 OR n_removed < n_words"
        )
        text = F.expr("if(n_removed = 0, document.text, kept)")
        return results.select(
            F.col("document").withField("text", text).alias("document")
        ).select("document.*")

    @property
    def _lane_passages(self) -> int:
        return self.shard_passages // _LANES_PER_SHARD

    def _repeats(self, docs: DataFrame) -> DataFrame:
        """Return the `starts` and `stops` of the duplicate intervals for each document `key` that has any."""
        passages, num_passages = self._passages_in_question(docs)
        schema = to_arrow_schema(passages.schema)
        round_results = []

        def search_shard(shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                (to_record_batch(columns, schema) for columns in self._search(shard)),
                schema,
            )

        while num_passages or not round_results:
            num_shards = max(math.ceil(num_passages / self.shard_passages), 1)
            shard_id = F.expr(
                f"pmod(xxhash64(anchor, pmod(xxhash64(key, start), lanes)), {num_shards})"
            )
            matches = (
                passages.withColumn("shard", shard_id)
                .groupBy("shard")
                .applyInArrow(search_shard, _PASSAGES_SCHEMA)
            )
            round_results.append(materialize(matches, "matches"))
            passages = round_results[-1].where("text IS NOT NULL")
            num_passages = passages.count()
        intervals = (
            reduce(DataFrame.union, round_results).where("text IS NULL").groupBy("key")
        )
        bound_aggs = F.collect_list("start").alias("starts"), F.collect_list(
            "stop"
        ).alias("stops")
        return materialize(intervals.agg(*bound_aggs), "repeats")

    def _passages_in_question(self, docs: DataFrame) -> tuple[DataFrame, int]:
        """Return the candidate passages, whose anchor occurs under multiple ids, and an upper bound on their count."""
        doc_anchors = materialize(
            annotate(docs, [document_key()], "anchors array<long>", self._anchor_lists),
            "anchors",
        )
        exploded_anchors = doc_anchors.select(
            "key", F.explode("anchors").alias("anchor")
        )
        num_lanes = F.ceil(F.count("*") / self._lane_passages).alias("lanes")
        anchor_stats = exploded_anchors.groupBy("anchor").agg(
            num_lanes, F.expr("min(key.doc_id) < max(key.doc_id) AS is_shared")
        )
        shared_by_doc = splittable_join(
            exploded_anchors, anchor_stats.where("is_shared"), ["anchor"]
        ).groupBy("key")
        shared_anchors = F.collect_set(F.struct("anchor", "lanes")).alias("shared")
        candidates = materialize(
            shared_by_doc.agg(shared_anchors, F.count("*").alias("passages")),
            "suspects",
        )
        texts = (
            split_by_keys(docs, candidates)[0]
            .select("key", "document.text")
            .dropDuplicates(["key"])
        )
        passages = map_batches(
            texts.join(candidates, "key").select("key", "shared", text_column()),
            _PASSAGES_SCHEMA,
            self._cut,
        )
        return passages, candidates.select(F.sum("passages")).first()[0] or 0

    def _passages(
        self, words: Spans
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index, word count and anchor of each passage."""
        ngram_size = math.ceil(self.min_words / 3)
        ngrams_per_window = self.min_words - ngram_size + 1
        window_counts = np.maximum(words.counts - self.min_words + 1, 0)
        text_indices = lengths_to_segment_ids(window_counts)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        anchors = _sliding_minima(
            _ngram_hashes(words.hashes(), ngram_size), ngrams_per_window
        )[starts]
        run_starts, run_lengths = find_runs(anchors, text_indices)
        # Periodic text can keep the same anchor indefinitely, so split runs at the maximum length for non-periodic text.
        split_counts = -(-run_lengths // ngrams_per_window)
        split_offsets = concat_ranges(0, split_counts) * ngrams_per_window
        run_starts = np.repeat(run_starts, split_counts) + split_offsets
        run_lengths = np.minimum(
            np.repeat(run_lengths, split_counts) - split_offsets, ngrams_per_window
        )
        return (
            text_indices[run_starts],
            starts[run_starts],
            run_lengths + self.min_words - 1,
            anchors[run_starts],
        )

    def _anchor_lists(self, texts: Texts) -> Columns:
        text_indices, _, _, anchors = self._passages(texts.words())
        return [to_list_array(anchors, np.bincount(text_indices, minlength=len(texts)))]

    def _cut(self, batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_text_chunks(batches):
            words = texts.words()
            shared_anchors = batch["shared"].flatten()
            passages = self._passages(words)
            anchor_indices = (
                pc.index_in(passages[-1], shared_anchors.field("anchor"))
                .fill_null(-1)
                .to_numpy()
            )
            text_indices, first_words, word_counts, anchors = (
                column[anchor_indices >= 0] for column in passages
            )
            starts = first_words - words.offsets[text_indices]
            num_lanes = shared_anchors.field("lanes").take(
                anchor_indices[anchor_indices >= 0]
            )
            columns = (
                batch["key"].take(text_indices),
                starts,
                starts + word_counts,
                anchors,
                num_lanes,
            )
            yield from _iter_batches_with_text(
                columns, words, first_words, first_words + word_counts - 1
            )

    def _search(self, shard: pa.Table) -> Iterator[Columns]:
        """Yield a shard's intervals that duplicate an earlier document, and the unresolved windows for the next round."""
        texts = Texts.of(shard["text"])
        doc_ids = pc.struct_field(shard["key"], "doc_id").to_numpy()
        index, alphabet = _index(texts, doc_ids)
        for chunk in iter_batch_slices(texts.offsets, _STREAM_CHUNK_BYTES):
            words = texts[chunk].words()
            passages = shard[chunk]
            unique_words, inverse = words.distinct()
            symbols = (
                pc.index_in(unique_words, alphabet).to_numpy().astype(np.int64)[inverse]
            )
            is_duplicate = (
                index.matching_statistics(symbols, words.offsets, doc_ids[chunk])
                >= self.min_words
            )

            keys = passages["key"].combine_chunks()
            passage_indices = words.owners()
            num_lanes = passages["lanes"].to_numpy()
            word_positions = concat_ranges(passages["start"].to_numpy(), words.counts)
            matches = np.flatnonzero(is_duplicate)
            run_starts, run_lengths = find_runs(
                matches - np.arange(len(matches)), passage_indices[matches]
            )
            starts = word_positions[matches[run_starts]]
            null_columns = [[None] * len(run_starts)] * 3
            yield keys.take(
                passage_indices[matches[run_starts]]
            ), starts, starts + run_lengths + self.min_words - 1, *null_columns

            unresolved = concat_ranges(
                words.offsets[:-1],
                (words.counts - self.min_words + 1) * (num_lanes > 1),
            )
            if len(unresolved := unresolved[~is_duplicate[unresolved]]):
                starts = word_positions[unresolved]
                anchors = _ngram_hashes(words.hashes(), self.min_words)[unresolved]
                next_num_lanes = -(
                    -num_lanes[passage_indices[unresolved]] // self._lane_passages
                )
                columns = (
                    keys.take(passage_indices[unresolved]),
                    starts,
                    starts + self.min_words,
                    anchors,
                    next_num_lanes,
                )
                yield from _iter_batches_with_text(
                    columns, words, unresolved, unresolved + self.min_words - 1
                )


def _index(passages: Texts, doc_ids: np.ndarray) -> tuple[FMIndex, pa.Array]:
    """Return an FM-index of the distinct passages, each tagged with its lowest `doc_id`, and its symbol-to-word table."""
    encoded = passages.to_arrow().dictionary_encode()
    min_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(min_doc_ids, encoded.indices.to_numpy(), doc_ids)
    words = Texts.of(encoded.dictionary).words()
    alphabet, symbols = words.distinct()
    return FMIndex(symbols, words.offsets, min_doc_ids), alphabet


def _iter_batches_with_text(
    columns: Columns, words: Spans, first_words: np.ndarray, last_words: np.ndarray
) -> Iterator[Columns]:
    """Yield the columns in batches of about 1 MB, appending each row's text from its first through its last word."""
    starts = words.starts[first_words]
    lengths = words.starts[last_words] + words.lengths[last_words] - starts
    for chunk in iter_batch_slices(lengths_to_offsets(lengths), MB):
        text = Texts(
            words.data[concat_ranges(starts[chunk], lengths[chunk])],
            lengths_to_offsets(lengths[chunk]),
        )
        yield *(column[chunk] for column in columns), text.to_arrow()


def _remove_spans(
    texts: Texts, intervals: pa.RecordBatch, single_spaced: bool
) -> Columns:
    """Remove the word intervals given by `starts` and `stops` from each text and return the result columns."""
    words = texts.words()

    def count_boundaries(column_name: str) -> np.ndarray:
        text_indices = lengths_to_segment_ids(
            pc.list_value_length(intervals[column_name]).fill_null(0).to_numpy()
        )
        positions = (
            words.offsets[text_indices] + intervals[column_name].flatten().to_numpy()
        )
        return np.bincount(positions, minlength=words.offsets[-1] + 1)[:-1]

    is_removed = np.cumsum(count_boundaries("starts") - count_boundaries("stops")) > 0
    removed_indices = np.flatnonzero(is_removed)
    text_indices = np.searchsorted(words.offsets, removed_indices, "right") - 1
    removed_counts = np.bincount(text_indices, minlength=len(texts))
    run_starts, run_lengths = find_runs(
        removed_indices - np.arange(len(removed_indices)), text_indices
    )
    run_starts, text_indices = removed_indices[run_starts], text_indices[run_starts]
    starts = run_starts - words.offsets[text_indices]
    span_counts = np.bincount(text_indices, minlength=len(texts))
    spans = to_list_array(
        pa.StructArray.from_arrays([starts, starts + run_lengths], ["start", "stop"]),
        span_counts,
    )
    if single_spaced:
        remaining_words = to_list_array(
            words.take(np.flatnonzero(~is_removed)).to_arrow(pa.large_string()),
            words.counts - removed_counts,
        )
        return (
            words.counts,
            removed_counts,
            spans,
            pc.binary_join(remaining_words, pa.scalar(" ", pa.large_string())),
        )
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[run_starts + run_lengths],
        texts.offsets[text_indices + 1],
    )
    byte_lengths = byte_ends - words.starts[run_starts]
    data = np.delete(texts.data, concat_ranges(words.starts[run_starts], byte_lengths))
    remaining_texts = Texts(
        data,
        texts.offsets
        - lengths_to_offsets(byte_lengths)[lengths_to_offsets(span_counts)],
    )
    return (
        words.counts,
        removed_counts,
        spans,
        remaining_texts.to_arrow(pa.large_string()),
    )


def _ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of `ngram_size` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes).view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
