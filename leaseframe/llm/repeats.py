"""Deduplicate passages across documents, using a suffix ordering built by prefix-free parsing.

Documents are hash-partitioned once into blocks of a few megabytes. The blocks then exchange small packed messages:

1. Each block parses its texts, reports a fingerprint for each distinct trigger, and learns which triggers occur in
   more than one document. No other trigger can be part of a repeat, so most of the corpus is pruned at this stage.
2. Each block sends every distinct phrase between shared triggers, plus the bytes that follow it, to the shard of the
   phrase's trigger. To avoid skew, the suffixes of a hot trigger are partitioned individually by their own content.
3. Each shard sorts its suffixes, finds runs with a common prefix, and tells the blocks which suffixes also occur in an
   earlier document.

Fingerprints are only used to prune candidates. Every removed passage has been compared byte for byte.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaseframe.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    find_runs,
    iter_batch_slices,
)
from leaseframe.llm.messages import MESSAGE_SCHEMA, MessageRouter
from leaseframe.llm.prefix_free import PrefixFreeParser, spans_to_padded_matrix
from leaseframe.llm.tasks import (
    MB,
    Columns,
    document_id_columns,
    to_list_array,
    to_record_batch,
    release_memory,
    distribute_library,
    text_column,
)
from leaseframe.llm.texts import Texts
from leaseframe.operators.spans import replicate_rows

# `documents` is the trigger's document frequency: within the block in a report, and corpus-wide in the response.
_TRIGGER_DTYPE = np.dtype(
    [("target", "<i4"), ("sender", "<i4"), ("fingerprint", "<u8"), ("documents", "<u2")]
)
# Marks `count` suffixes from `start` as repeats. If `source` is set, they copy the flags of the suffixes at `source`.
_MATCH_RESULT_DTYPE = np.dtype(
    [("start", "<i4"), ("count", "u1"), ("source", "<i4"), ("target", "<i4")]
)
_NO_SOURCE = -1
_SUFFIX_BATCH_SIZE = 1 << 17
# Truncate 64-bit fingerprints to the bit length of the corpus size plus this margin, for under 1% false positives.
_SPARE_BITS = 3


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds all bytes covered by a substring of `min_bytes` bytes that occurs in a document with a smaller `doc_id`.

    Matches never cross document boundaries and are computed on the original input, not the deduplicated text. Repeats
    within a document, or between rows with the same id, are kept. Rows with a null id are left unchanged and are never
    matched against. Null and empty texts, empty input and extra columns follow the package conventions.

    `block_bytes` controls task memory, which is about 50 times the block size. A trigger that occurs in at least
    `hot_documents` documents is treated as a hot key, and each task writes to at most `fan_out` other tasks. None of
    these tuning parameters affects the result.
    """

    min_bytes: int = 50
    block_bytes: int = 4 * MB
    hot_documents: int = 10_000
    fan_out: int = 512

    def find(
        self, docs: DataFrame, whole_characters: bool = False, keep_rows: bool = False
    ) -> DataFrame:
        """Return each document's `doc_id`, `n_bytes`, maximal removed `spans` (`start`, `stop`) and `kept` bytes.

        If `whole_characters` is set, spans shrink to character boundaries so the remaining text is valid UTF-8.
        If `keep_rows` is set, the input row is returned in `document`, with non-null text replaced by an empty string.
        """
        distribute_library(docs.sparkSession)
        passthrough = F.struct(*document_id_columns(keep_rows))
        if keep_rows:
            passthrough = passthrough.withField(
                "document.text", F.when(F.col("text").isNotNull(), "")
            )
        rows = docs.select(passthrough.alias("carried"), text_column())
        row_hash = F.xxhash64(F.to_json("carried"), "text")
        row_bytes = F.zeroifnull(F.octet_length("text")) + self.min_bytes
        size_stats = rows.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("bytes"), F.count("*").alias("copies")
        )
        corpus_bytes, max_duplicate_bytes = size_stats.selectExpr(
            "zeroifnull(sum(bytes))", "max(if(copies > 1, bytes, 0))"
        ).first()
        # Collapsing duplicate rows shuffles the texts, so only do it when the duplicates would overflow their block.
        if is_skewed := (max_duplicate_bytes or 0) > self.block_bytes:
            row_counts = rows.groupBy("carried", "text").count()
            rows = row_counts.select(
                F.col("carried").withField("copies", F.col("count")).alias("carried"),
                "text",
            )
        job = self._job(corpus_bytes)
        rows = rows.withColumn(
            "block", F.pmod(row_hash, F.lit(job.network.size)).cast("int")
        )
        route = job.network.carry

        reports = route(_apply_per_group(rows, "block", job.report_triggers))
        shared_triggers = route(_apply_per_group(reports, "target", job.find_shared))
        phrases = route(
            _cogroup_messages(shared_triggers, rows, job.send_phrases, MESSAGE_SCHEMA)
        )
        matches = route(_apply_per_group(phrases, "target", job.judge))

        result_fields = StructType.fromDDL(
            "n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
        )
        schema = StructType([rows.schema["carried"], *result_fields])
        arrow_schema = to_arrow_schema(schema)

        def apply_matches(documents: pa.Table, messages: pa.Table) -> pa.Table:
            return pa.table(
                to_record_batch(
                    job.apply(documents, messages, whole_characters), arrow_schema
                )
            )

        results = _cogroup_messages(matches, rows, apply_matches, schema).select(
            "carried.*", *result_fields.names
        )
        return (
            replicate_rows(results, "copies").drop("copies") if is_skewed else results
        )

    def remove(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Remove repeated passages, preserving all columns and dropping documents whose text is entirely removed.

        If `length_column` exists, it is updated to the new character count for every modified text.
        """
        results = self.find(docs, whole_characters=True, keep_rows=True).where(
            "n_bytes = 0 OR length(kept) > 0"
        )
        text = F.when(F.col("document.text").isNotNull(), F.col("kept").cast("string"))
        document = F.col("document").withField("text", text)
        if length_column in docs.columns:
            length = F.when(
                F.size("spans") > 0,
                F.length(text).cast(docs.schema[length_column].dataType),
            )
            document = document.withField(
                length_column, length.otherwise(F.col("document")[length_column])
            )
        return results.select(document.alias("document")).select("document.*")

    def _job(self, corpus_bytes: int) -> "_Job":
        parser = PrefixFreeParser(self.min_bytes)
        num_blocks = max(math.ceil(corpus_bytes / self.block_bytes), 1)
        message_dtypes = {
            "trigger": _TRIGGER_DTYPE,
            "phrase": _phrase_dtype(parser),
            "verdict": _MATCH_RESULT_DTYPE,
        }
        router = MessageRouter(num_blocks, message_dtypes, self.fan_out)
        return _Job(
            parser,
            router,
            min(max(corpus_bytes.bit_length() + _SPARE_BITS, 32), 64),
            self.hot_documents,
        )


def _apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def process_group(group: pa.Table) -> pa.Table:
        return _run_and_release_memory(func, group)

    return df.groupBy(key).applyInArrow(process_group, MESSAGE_SCHEMA)


def _cogroup_messages(
    messages: DataFrame,
    rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
        return _run_and_release_memory(func, block, block_messages)

    return (
        rows.groupBy("block")
        .cogroup(messages.groupBy("target"))
        .applyInArrow(process_block, schema)
    )


def _run_and_release_memory(
    func: Callable[..., pa.Table], *tables: pa.Table
) -> pa.Table:
    result = func(*tables)
    release_memory()
    return result


class _DocumentBlock:
    """The documents of one block, sorted deterministically so that every read sees the same order."""

    def __init__(self, rows: pa.Table):
        ids = pc.struct_field(rows["carried"], "doc_id")
        sort_keys = pa.table({"id": ids, "text": rows["text"]})
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        self.carried = rows["carried"].take(order).combine_chunks()
        self.texts = Texts.of(rows["text"].take(order))
        self.ids = ids.take(order).drop_null().to_numpy()

    def triggers(
        self, parser: PrefixFreeParser, bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offset, document index and fingerprint of each trigger inside a document with a non-null id."""
        offsets = self.texts.offsets[: len(self.ids) + 1]
        starts = parser.triggers(self.texts.data[: offsets[-1]])
        doc_indices = lengths_to_segment_ids(np.diff(np.searchsorted(starts, offsets)))
        in_bounds = starts + parser.width <= offsets[1:][doc_indices]
        fingerprints = _hash_substrings(
            self.texts.data, starts[in_bounds], parser.width
        )
        return (
            starts[in_bounds],
            doc_indices[in_bounds],
            fingerprints >> 64 - bits << 64 - bits,
        )


@dataclass(frozen=True)
class _Job:
    """Executor-side steps of the job. There are as many shards as blocks, so shards are at most block-sized."""

    parser: PrefixFreeParser
    network: MessageRouter
    fingerprint_bits: int
    hot_documents: int

    def report_triggers(self, rows: pa.Table) -> pa.Table:
        _, doc_indices, fingerprints = _DocumentBlock(rows).triggers(
            self.parser, self.fingerprint_bits
        )
        unique_fingerprints, inverse = np.unique(fingerprints, return_inverse=True)
        trigger_doc_pairs = np.sort(inverse << 32 | doc_indices)
        doc_counts = np.bincount(
            trigger_doc_pairs[find_runs(trigger_doc_pairs)[0]] >> 32
        )
        block_id = rows["block"][0].as_py()
        reports = _to_structured_array(
            _TRIGGER_DTYPE,
            self._shard_of(unique_fingerprints >> 32),
            block_id,
            unique_fingerprints,
            np.minimum(doc_counts, 0xFFFF),
        )
        return self.network.pack("trigger", reports, block_id)

    def find_shared(self, messages: pa.Table) -> pa.Table:
        reports = self.network.unpack(messages, "trigger")
        shard_id = messages["target"][0].as_py()
        order = np.argsort(reports["fingerprint"])
        run_starts, run_lengths = find_runs(reports["fingerprint"][order])
        totals = np.add.reduceat(
            reports["documents"][order].astype(np.int64), run_starts
        )
        reports["documents"][order] = np.repeat(np.minimum(totals, 0xFFFF), run_lengths)
        reports["target"] = reports["sender"]
        return self.network.pack("trigger", reports[reports["documents"] > 1], shard_id)

    def send_phrases(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        block_id = rows["block"][0].as_py()
        phrases = [np.zeros(0, self.network.kinds["phrase"])]
        matches = [np.zeros(0, _MATCH_RESULT_DTYPE)]
        for batch in self._phrases(
            block, block_id, self.network.unpack(messages, "trigger")
        ):
            # Shuffle only the first occurrence of each phrase. The results for its duplicates are derived from it.
            first_indices = _find_first_occurrences(batch)
            is_duplicate = first_indices != np.arange(len(batch))
            sources = np.where(
                batch["doc_id"] > batch["doc_id"][first_indices],
                _NO_SOURCE,
                batch["start"][first_indices],
            )
            matches.append(
                _to_structured_array(
                    _MATCH_RESULT_DTYPE,
                    batch["start"],
                    batch["count"],
                    sources,
                    block_id,
                )[is_duplicate]
            )
            phrases.append(batch[~is_duplicate])
        outgoing = {"phrase": phrases, "verdict": matches}
        return pa.concat_tables(
            self.network.pack(kind, np.concatenate(arrays), block_id)
            for kind, arrays in outgoing.items()
        )

    def judge(self, messages: pa.Table) -> pa.Table:
        phrases = self.network.unpack(messages, "phrase")
        matches = [np.zeros(0, _MATCH_RESULT_DTYPE)]
        order = np.argsort(phrases["key"])
        bounds = lengths_to_offsets(find_runs(phrases["key"][order])[1])
        for key_slice in iter_batch_slices(
            bounds, _SUFFIX_BATCH_SIZE // self.parser.gap
        ):
            batch = phrases[order[bounds[key_slice.start] : bounds[key_slice.stop]]]
            counts = batch["count"].astype(np.int64)
            repeats = np.flatnonzero(self._repeated(batch))
            phrase_indices = lengths_to_segment_ids(counts)[repeats]
            suffix_offsets = concat_ranges(0, counts)[repeats]
            run_starts, run_lengths = find_runs(
                phrase_indices, suffix_offsets - np.arange(len(suffix_offsets))
            )
            starts = (
                batch["start"][phrase_indices[run_starts]] + suffix_offsets[run_starts]
            )
            block_ids = batch["block"][phrase_indices[run_starts]]
            matches.append(
                _to_structured_array(
                    _MATCH_RESULT_DTYPE, starts, run_lengths, _NO_SOURCE, block_ids
                )
            )
        match_messages = self.network.pack(
            "verdict", np.concatenate(matches), messages["target"][0].as_py()
        )
        return pa.concat_tables(
            [match_messages, messages.filter(pc.equal(messages["kind"], "verdict"))]
        )

    def apply(
        self, rows: pa.Table, messages: pa.Table, whole_characters: bool
    ) -> Columns:
        block = _DocumentBlock(rows)
        data = block.texts.data
        offsets = block.texts.offsets
        starts, stops = self._spans(offsets, self.network.unpack(messages, "verdict"))
        if whole_characters:
            is_continuation = np.append(data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation[starts]
                stops = stops - is_continuation[stops]
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        deduplicated = Texts(
            np.delete(data, concat_ranges(starts, stops - starts)),
            offsets - lengths_to_offsets(stops - starts)[span_offsets],
        )
        return (
            block.carried,
            block.texts.lengths,
            to_list_array(spans, np.diff(span_offsets)),
            deduplicated.to_arrow(),
        )

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.int64) * self.network.size >> 32

    def _phrases(
        self, block: _DocumentBlock, block_id: int, shared_triggers: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of the suffixes whose prefix contains only shared triggers, grouped by phrase."""
        depth = self.parser.depth
        offsets = block.texts.offsets
        triggers, doc_indices, fingerprints = block.triggers(
            self.parser, self.fingerprint_bits
        )
        shared_indices = pc.index_in(
            fingerprints, pa.array(shared_triggers["fingerprint"])
        )
        doc_counts = np.append(shared_triggers["documents"], 0)[
            shared_indices.fill_null(-1).to_numpy()
        ]
        cutoffs = np.where(
            doc_counts > 0, offsets[-1], triggers + self.parser.width - 1
        )
        limits = np.minimum(
            np.minimum.accumulate(cutoffs[::-1])[::-1], offsets[1:][doc_indices]
        )
        phrase_starts = np.maximum(
            np.append(0, triggers + 1)[:-1], offsets[doc_indices]
        )
        suffix_counts = np.minimum(triggers, limits - depth) - phrase_starts + 1
        candidates = np.flatnonzero(suffix_counts > 0)
        for batch_slice in iter_batch_slices(
            lengths_to_offsets(suffix_counts[candidates]), _SUFFIX_BATCH_SIZE
        ):
            selected = candidates[batch_slice]
            is_hot = doc_counts[selected] >= min(self.hot_documents, 0xFFFF)
            num_splits = np.where(is_hot, suffix_counts[selected], 1)
            starts = concat_ranges(phrase_starts[selected], num_splits)
            selected = selected.repeat(num_splits)
            is_hot = is_hot.repeat(num_splits)
            counts = np.where(is_hot, 1, suffix_counts[selected])
            keys = fingerprints[selected] >> 32
            keys[is_hot] = (
                _hash_substrings(block.texts.data, starts[is_hot], depth) >> 32
            )
            text = spans_to_padded_matrix(
                block.texts.data, starts, counts + depth - 1, depth + self.parser.gap
            )
            # The last byte is never text, so store the count there to distinguish padding from actual zero bytes.
            text[:, -1] = counts
            header = (
                block.ids[doc_indices[selected]],
                block_id,
                starts,
                keys,
                self._shard_of(keys),
            )
            yield _to_structured_array(
                self.network.kinds["phrase"],
                *header,
                counts,
                triggers[selected] - starts,
                text,
            )

    def _repeated(self, phrases: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes whose run in sorted order includes a suffix from an earlier document."""
        first_indices, inverse = np.unique(
            _find_first_occurrences(phrases), return_inverse=True
        )
        unique_phrases = phrases[first_indices]
        counts = unique_phrases["count"].astype(np.int64)
        order, is_run_start = self.parser.corpus_order(
            unique_phrases["text"], unique_phrases["lead"].astype(np.int64), counts
        )
        bounds = np.append(np.flatnonzero(is_run_start), len(order))
        min_doc_ids = np.repeat(unique_phrases["doc_id"], counts)
        min_doc_ids[order] = np.repeat(
            reduce_segments(np.minimum, min_doc_ids[order], bounds), np.diff(bounds)
        )
        return min_doc_ids[
            concat_ranges(lengths_to_offsets(counts)[inverse], counts[inverse])
        ] < np.repeat(phrases["doc_id"], counts[inverse])

    def _spans(
        self, offsets: np.ndarray, matches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of the maximal byte ranges covered by repeated suffixes within each document."""
        is_repeat = np.zeros(offsets[-1], bool)
        direct = matches[matches["source"] == _NO_SOURCE]
        copied = matches[matches["source"] != _NO_SOURCE]
        is_repeat[concat_ranges(direct["start"], direct["count"].astype(np.int64))] = (
            True
        )
        counts = copied["count"].astype(np.int64)
        is_repeat[concat_ranges(copied["start"], counts)] = is_repeat[
            concat_ranges(copied["source"], counts)
        ]
        edges = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
        starts = edges[::2]
        stops = edges[1::2] - 1 + self.parser.depth
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (
            np.diff(np.searchsorted(offsets, starts, "right")) > 0
        )
        return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def _phrase_dtype(parser: PrefixFreeParser) -> np.dtype:
    """Return the phrase dtype: `count` suffixes from `start`, the offset `lead` to their trigger, and their `text`."""
    header_fields = [
        ("doc_id", "<i8"),
        ("block", "<i4"),
        ("start", "<i4"),
        ("key", "<u4"),
        ("target", "<i4"),
    ]
    return np.dtype(
        [
            *header_fields,
            ("count", "u1"),
            ("lead", "u1"),
            ("text", "u1", parser.depth + parser.gap),
        ]
    )


def _hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes at each start offset."""
    windows = sliding_uint64_view(data)
    hashes = windows[starts + max(length - 8, 0)] << 8 * max(8 - length, 0)
    for offset in range(0, length - 8, 8):
        hashes = mix64(hashes + GOLDEN_RATIO_64) ^ windows[starts + offset]
    return mix64(hashes)


def _find_first_occurrences(phrases: np.ndarray) -> np.ndarray:
    """For each phrase, return the index of a phrase with the same text and the smallest `doc_id`."""
    order = np.argsort(phrases["doc_id"], kind="stable")
    text = phrases["text"][order]
    codes = (
        Texts(text.ravel(), np.arange(len(text) + 1) * text.shape[1])
        .to_arrow()
        .dictionary_encode()
        .indices
    )
    _, unique_indices, codes = np.unique(
        codes.to_numpy(), return_index=True, return_inverse=True
    )
    first_indices = np.empty(len(order), np.int64)
    first_indices[order] = order[unique_indices[codes]]
    return first_indices


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records
