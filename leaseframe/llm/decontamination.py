"""Detect benchmark contamination in training documents using BM25 passage retrieval and an n-gram overlap check.

Items are indexed in pieces of at most `piece_words` terms. Passages are twice as long and overlap by half, so a copied
piece always falls within a single passage. Terms are lowercased alphanumeric runs, so matching ignores case,
punctuation and whitespace. The index is built in bounded-size shards that executors memory-map from files. All shards
are searched in one pass over the texts, without a shuffle. Term statistics are computed over the whole benchmark, so
sharding does not affect the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, find_runs
from leaseframe.llm.rows import document_key, split_by_keys
from leaseframe.llm.shared import Shared, serialize
from leaseframe.llm.tasks import (
    MB,
    Batches,
    Columns,
    annotate,
    iter_text_chunks,
    to_list_array,
    map_batches,
    text_column,
)
from leaseframe.llm.texts import Spans, Texts
from leaseframe.llm.wand import BlockMaxIndex

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75
_SCORE_SCALE = 1 << 20
_MATCH_SCHEMA = "struct<item_id: string, score: double, question_overlap: double, answer_overlap: double>"


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents against benchmark `items` with columns `item_id`, `text` (the question) and optional `answer`.

    Without an answer column, each item is treated as a completion task whose last third is the answer. A passage
    retrieves every piece for which it scores at least `min_score` of the maximum possible BM25 score. The *overlap* of
    a question or answer is the fraction of its terms covered by n-grams of length `run_words` that also occur near that
    passage. A question or answer counts as leaked once its overlap reaches `min_overlap`. The item counts as leaked
    when those overlaps cover at least `min_words` terms and a third of the item, or all of an item shorter than
    `min_words`. A short answer alone therefore never flags a document. Neither does a short item that is `too_common`:
    its terms must be rare enough in the documents to co-occur by chance less than once in 2^`min_bits` positions.

    Items without terms match nothing, duplicate items count once, and a null `item_id` is reported as null. A document
    is clean if there are no items or its text is null or empty. Duplicate rows, empty input and extra columns follow
    the package conventions.
    """

    items: DataFrame
    min_score: float = 0.4
    min_overlap: float = 0.5
    run_words: int = 4
    min_words: int = 10
    min_bits: float = 36
    piece_words: int = 64
    shard_words: int = 1_000_000

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return a row per document-item match: `doc_id`, `item_id`, `score`, `question_overlap`, `answer_overlap`."""
        return self._leaks(docs).select(
            "key.doc_id", "item_id", "score", "question_overlap", "answer_overlap"
        )

    def flag(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `contaminated` flag, `n_items` and the columns of its best match.

        The best match has the highest score, with ties broken by the smallest `item_id`.
        """
        best_match = F.expr(
            "min_by(struct(item_id, score, question_overlap, answer_overlap), struct(-score, item_id))"
        )
        match_summary = (
            self._leaks(docs)
            .groupBy("key")
            .agg(F.count("*").alias("n_items"), best_match.alias("best"))
        )
        flagged = (
            docs.select(document_key())
            .join(match_summary, "key", "left")
            .fillna({"n_items": 0})
        )
        return flagged.selectExpr(
            "key.doc_id", "n_items > 0 AS contaminated", "n_items", "best.*"
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents, preserving all columns."""
        contaminated_keys = self._leaks(docs).select("key")
        candidates, clean = split_by_keys(docs, contaminated_keys)
        return clean.unionByName(
            candidates.join(contaminated_keys, "key", "anti")
        ).select("document.*")

    def too_common(self, docs: DataFrame) -> DataFrame:
        """Return the `item_id` and `bits` of short items that are skipped because they could occur in ordinary text."""
        return self._with_given_ids(
            self._common(self._split_items().distinct(), docs).select("item_id", "bits")
        )

    def _leaks(self, docs: DataFrame) -> DataFrame:
        items = materialize(self._split_items().distinct(), "items")
        if not items.filter(F.col("words") < self.min_words).isEmpty():
            items = materialize(
                items.join(self._common(items, docs), "item", "anti"), "items"
            )
        total_words, total_pieces = items.select(
            F.sum("words"), F.sum("pieces")
        ).first()
        postings = materialize(
            _build_postings(items, (total_words or 1) / (total_pieces or 1)), "postings"
        )
        num_shards = math.ceil((total_words or 1) / self.shard_words)
        config = _MatchConfig(
            self.min_score,
            self.min_overlap,
            self.run_words,
            self.min_words,
            self.piece_words,
        )
        return self._with_given_ids(
            _search(docs, _index(items, postings, num_shards, config)).distinct()
        )

    def _with_given_ids(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "item_id", F.col("item_id").cast(self.items.schema["item_id"].dataType)
        )

    def _common(self, items: DataFrame, docs: DataFrame) -> DataFrame:
        """Return short items whose total term surprisal (`bits`), based on corpus frequencies, is below `min_bits`."""
        partial_counts = map_batches(
            docs.select(text_column()), "term long, count long", _count_terms
        )
        counts = materialize(
            partial_counts.groupBy("term").agg(F.sum("count").alias("count")),
            "term-counts",
        )
        total = counts.select(F.sum("count")).first()[0] or 1
        terms = items.filter(F.col("words") < self.min_words).select(
            "item", "item_id", F.explode("terms").alias("term")
        )
        surprisal = F.coalesce(F.log2(total / F.col("count")), F.lit(math.inf))
        scored = (
            terms.join(counts, "term", "left")
            .groupBy("item", "item_id")
            .agg(F.sum(surprisal).alias("bits"))
        )
        return scored.filter(F.col("bits") < self.min_bits)

    def _split_items(self) -> DataFrame:
        """Tokenize each item, returning its term hashes, question length and number of pieces."""
        has_answer = "answer" in self.items.columns
        normalized = self.items.selectExpr(
            "string(item_id) AS item_id",
            "make_valid_utf8(string(text)) AS question",
            (
                "make_valid_utf8(string(answer)) AS answer"
                if has_answer
                else "'' AS answer"
            ),
        )
        items = map_batches(
            normalized,
            "item_id string, question array<long>, answer array<long>",
            _extract_item_terms,
        ).selectExpr(
            "xxhash64(item_id, question, size(question), answer) AS item",
            "item_id",
            "concat(question, answer) AS terms",
            "size(question) + size(answer) AS words",
            f"size(question) - {'0' if has_answer else 'size(question) div 3'} AS question_words",
        )
        return items.filter("words > 0").withColumn(
            "pieces", F.ceil(F.col("words") / self.piece_words)
        )


def _extract_item_terms(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        tokenized = [Texts.of(batch[name]).terms() for name in ("question", "answer")]
        yield batch["item_id"], *(
            to_list_array(terms.hashes().view(np.int64), terms.counts)
            for terms in tokenized
        )


def _count_terms(batches: Batches) -> Iterator[Columns]:
    for _, texts in iter_text_chunks(batches, 4 * MB):
        yield np.unique(texts.terms().hashes().view(np.int64), return_counts=True)


def _build_postings(items: DataFrame, mean_length: float) -> DataFrame:
    """Compute the BM25 weight of each term in each piece, normalized so a piece's weights sum to `_SCORE_SCALE`."""
    exploded = items.select(
        "item", "words", "pieces", F.posexplode("terms").alias("position", "term")
    )
    piece = F.expr("position * pieces div words").alias("piece")
    term_freqs = exploded.groupBy(
        "item", piece, (F.col("words") / F.col("pieces")).alias("length"), "term"
    ).count()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log((items.select(F.sum("pieces")).scalar() + 1) / (F.col("holders") + 0.5))
    saturated_tf = (
        F.col("count")
        * (K1 + 1)
        / (F.col("count") + K1 * (1 - B + B * F.col("length") / mean_length))
    )
    weighted = term_freqs.join(doc_freqs, "term").withColumn(
        "raw", F.ceil(idf * saturated_tf * _SCORE_SCALE)
    )
    normalized_weight = F.col("raw") / F.sum("raw").over(
        Window.partitionBy("item", "piece")
    )
    return weighted.select(
        "item",
        "piece",
        "term",
        F.ceil(normalized_weight * _SCORE_SCALE).alias("weight"),
    )


@dataclass(frozen=True)
class _MatchConfig:
    min_score: float
    min_overlap: float
    run_words: int
    min_words: int
    piece_words: int


class _IndexShard:
    """A subset of the benchmark items and their inverted index."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: _MatchConfig):
        items, postings = items.sort_by("item"), postings.sort_by(
            [("item", "ascending"), ("piece", "ascending")]
        )
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        self._terms = pc.list_flatten(items["terms"]).to_numpy()
        self._offsets = lengths_to_offsets(items["words"].to_numpy())
        self._question_words = items["question_words"].to_numpy()
        item, piece, term, weight = (
            postings[name].to_numpy() for name in ("item", "piece", "term", "weight")
        )
        run_starts, run_lengths = find_runs(item, piece)
        self._piece_items = np.searchsorted(items["item"].to_numpy(), item[run_starts])
        self._index = BlockMaxIndex(term, lengths_to_segment_ids(run_lengths), weight)

    def leaks(self, spans: Spans, term_hashes: np.ndarray) -> list[list[tuple]]:
        """Return the matches for each text, given the spans and hashes of its terms."""
        stride = self._rules.piece_words
        text_ids = spans.owners()
        term_ids = self._index.numbers(term_hashes)
        passage_offsets = lengths_to_offsets(
            np.maximum((spans.counts - 1) // stride, 1)
        )
        in_vocab = np.flatnonzero(term_ids >= 0)
        text_ids = text_ids[in_vocab]
        term_ids = term_ids[in_vocab]
        # Each term belongs to the passage starting in its stride and the previous one, clamped to its text's passages.
        passage_ids = (
            passage_offsets[text_ids] + (in_vocab - spans.offsets[text_ids]) // stride
        )
        queries = np.append(
            np.minimum(passage_ids, passage_offsets[1:][text_ids] - 1),
            np.maximum(passage_ids - 1, passage_offsets[text_ids]),
        )
        hits = self._index.search(
            queries,
            np.tile(term_ids, 2),
            max(math.ceil(self._rules.min_score * _SCORE_SCALE), 1),
        )

        best: list[dict[int, tuple]] = [{} for _ in spans.counts]
        for (passage, piece, score), text in zip(
            hits.tolist(), np.searchsorted(passage_offsets, hits[:, 0], "right") - 1
        ):
            item, start = (
                self._piece_items[piece],
                (passage - passage_offsets[text]) * stride,
            )
            item_terms = self._terms[self._offsets[item] : self._offsets[item + 1]]
            context = term_hashes[spans.offsets[text] : spans.offsets[text + 1]]
            context = context[
                max(start - len(item_terms), 0) : start + 2 * stride + len(item_terms)
            ]
            if overlaps := self._overlaps(
                item_terms.tolist(), self._question_words[item], context.tolist()
            ):
                best[text][item] = max(
                    best[text].get(item, ()),
                    (min(score / _SCORE_SCALE, 1.0), *overlaps),
                )
        return [
            [(self._ids[item].as_py(), *metrics) for item, metrics in matches.items()]
            for matches in best
        ]

    def _overlaps(
        self, item: list[int], question_words: int, context: list[int]
    ) -> tuple[float, float] | None:
        """Return the question and answer overlaps, or None if they do not meet the leak thresholds."""
        rules = self._rules
        ngram_size = min(rules.run_words, len(item))
        context_ngrams = set(zip(*(context[offset:] for offset in range(ngram_size))))
        matched = [
            ngram in context_ngrams
            for ngram in zip(*(item[offset:] for offset in range(ngram_size)))
        ]
        if not any(matched):
            return None
        coverage_masks = np.split(
            np.convolve(matched, np.ones(ngram_size)) > 0, [question_words]
        )
        overlaps = [mask.sum() / max(len(mask), 1) for mask in coverage_masks]
        num_leaked = sum(
            mask.sum()
            for mask, overlap in zip(coverage_masks, overlaps)
            if overlap >= rules.min_overlap
        )
        return (
            tuple(overlaps)
            if num_leaked >= min(max(rules.min_words, len(item) / 3), len(item))
            else None
        )


def _index(
    items: DataFrame, postings: DataFrame, count: int, rules: _MatchConfig
) -> list[Shared]:
    """Build the non-empty index shards on the executors, then collect and share them one at a time."""

    def build_shard(
        key: tuple, shard_items: pa.Table, shard_postings: pa.Table
    ) -> pa.Table:
        return pa.table(
            {
                "shard": [key[0]],
                "content": [serialize(_IndexShard(shard_items, shard_postings, rules))],
            }
        )

    shard_col = F.pmod("item", count)
    item_groups, posting_groups = (
        df.withColumn("shard", shard_col).groupBy("shard") for df in (items, postings)
    )
    shards_df = materialize(
        item_groups.cogroup(posting_groups).applyInArrow(
            build_shard, "shard long, content binary"
        ),
        "index",
    )
    shards = (
        row
        for shard_id in range(count)
        for row in shards_df.filter(F.col("shard") == shard_id).collect()
    )
    return [
        Shared.of_packed(items.sparkSession, "index", shard.content) for shard in shards
    ]


def _search(docs: DataFrame, shards: list[Shared]) -> DataFrame:
    def find_leaks(texts: Texts) -> Columns:
        spans = texts.terms()
        term_hashes = spans.hashes().view(np.int64)
        by_shard = [shard.value.leaks(spans, term_hashes) for shard in shards]
        return [
            [
                [leak for shard_leaks in by_shard for leak in shard_leaks[text]]
                for text in range(len(texts))
            ]
        ]

    annotated = annotate(
        docs, [document_key()], f"leaks array<{_MATCH_SCHEMA}>", find_leaks
    )
    return materialize(annotated.select("key", F.inline("leaks")), "leaks")
