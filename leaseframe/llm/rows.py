"""Row-level helpers for document keys, fold assignment and key lookups that avoid shuffling all texts."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FILTER_WORDS = 1 << 20


def document_key() -> Column:
    """Return a composite `key` of id and text hash that identifies a document even if ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def assign_fold(num_folds: int) -> Column:
    """Return the document's fold: the CRC-32 of its id as a string, modulo `num_folds`. Null ids get a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def positive_label_rates(labels: DataFrame) -> DataFrame:
    """Return the fraction of non-null labels that are nonzero per `doc_id`, so each document counts only once."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(F.expr("avg(int(label <> 0)) AS label"))


def split_by_keys(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for `keys` and definite non-matches, both as (`key`, `document`) rows.

    Only the possible matches need to be joined afterwards. The split uses a 2^26-bit Bloom filter, so at most 2^20
    integer pairs are broadcast. With very many keys the filter saturates and every document becomes a possible match,
    which is still correct.
    """
    word_index = F.pmod(F.xxhash64("key"), F.lit(_FILTER_WORDS)).alias("word")
    bit_mask = F.expr(
        "shiftleft(1L, hash(key)) | shiftleft(1L, shiftright(hash(key), 6))"
    )
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("marked"))
    keyed_docs = docs.select(document_key(), F.struct("*").alias("document")).select(
        "*", word_index, bit_mask.alias("bits")
    )
    joined = keyed_docs.join(F.broadcast(bloom_filter), "word", "left")
    might_match = F.expr("marked & bits <=> bits")
    return joined.filter(might_match).select("key", "document"), joined.filter(
        ~might_match
    ).select("key", "document")


def top_by_count(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`. Tied rows are either all included or all excluded.

    The cutoff is computed from a histogram of the counts, so the rows only need a filter rather than a global sort.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("rows"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .collect()
    )
    running_totals = accumulate(num_rows for _, num_rows in histogram)
    top_counts = [
        count for (count, _), total in zip(histogram, running_totals) if total <= limit
    ]
    return counts.filter(
        F.col("count") >= top_counts[-1] if top_counts else F.lit(False)
    )
