"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, with a padding symbol at word boundaries. Each
document is assigned the language whose profile has the smallest out-of-place distance from its own top n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.llm.arrays import (
    find,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    find_runs,
)
from leaseframe.llm.shared import Shared
from leaseframe.llm.tasks import (
    MB,
    Batches,
    Columns,
    annotate,
    iter_text_chunks,
    document_id_columns,
    map_batches,
    text_column,
)
from leaseframe.llm.texts import Texts, decode_code_points

UNDETERMINED = "und"
MAX_PROFILE_ROWS = 4_000_000
_LETTER_PATTERN = regex.compile(r"\p{L}")
_LETTER_OR_MARK_PATTERN = regex.compile(r"[\p{L}\p{M}]")
# An n-gram is packed as three 21-bit code points. Code 0 pads unused positions and 1 marks a word boundary.
_CODE_POINT_BITS = 21
_BOUNDARY_SYMBOL = 1
# Ranking allocates several arrays with one entry per character. At this chunk size they fit in the CPU cache.
_RANKING_CHUNK_BYTES = MB // 8


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks by language in CSR layout: the entries for `grams[i]` span `offsets[i]` to `offsets[i + 1]`."""

    languages: list[str]
    size: int
    grams: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_ranks: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, size: int = 1000) -> "LanguageProfiles":
        """Build a profile of the top `size` n-grams per language from the rows of `docs` with a non-null `lang`.

        Frequency ties are broken by code point order. Raises `ValueError` if the profiles exceed `MAX_PROFILE_ROWS`
        rows in total, since they are sent to every executor.
        """
        labeled_df = docs.select(F.col("lang").cast("string"), text_column()).filter(
            "lang IS NOT NULL"
        )
        counts_df = map_batches(
            labeled_df, "lang string, gram long, count long", _count_ngrams_by_language
        )
        totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
        )
        top_ngrams_df = totals_df.select("lang", "gram", rank.alias("rank")).filter(
            F.col("rank") <= size
        )
        table = top_ngrams_df.limit(MAX_PROFILE_ROWS + 1).toArrow().sort_by("gram")
        if len(table) > MAX_PROFILE_ROWS:
            raise ValueError(
                f"the profiles exceed {MAX_PROFILE_ROWS} rows: use fewer languages or a smaller size"
            )
        languages, entry_languages = np.unique(
            table["lang"].to_numpy(), return_inverse=True
        )
        ngrams = table["gram"].to_numpy()
        starts, lengths = find_runs(ngrams)
        ranks = table["rank"].to_numpy() - 1
        return cls(
            languages.tolist(),
            size,
            ngrams[starts],
            lengths_to_offsets(lengths),
            entry_languages,
            ranks,
        )

    def identify(
        self, docs: DataFrame, document_size: int = 300, keep_rows: bool = False
    ) -> DataFrame:
        """Return each document's `doc_id`, `lang_pred`, `score` and `distance`, using its top `document_size` n-grams.

        `distance` is the mean rank displacement of those n-grams, normalized by the maximum penalty, which applies to
        unknown n-grams. `score` is the relative margin over the runner-up's distance. Ties go to the first language in
        code point order, with score 0. Null texts and texts without letters get `und` with score 0 and distance 1, as
        do all texts if no language was fitted. Duplicate rows, empty input and extra columns follow the package's
        conventions.
        """
        shared_profiles = Shared.of(docs.sparkSession, "languages", self)
        schema = "lang_pred string, score double, distance double"
        return annotate(
            docs,
            document_id_columns(keep_rows),
            schema,
            lambda texts: shared_profiles.value._nearest(texts, document_size),
            _RANKING_CHUNK_BYTES,
        )

    def distances(
        self, texts: Texts, document_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text-by-language distance matrix and a mask of the texts that contain a letter."""
        num_texts = len(texts)
        num_languages = len(self.languages)
        text_ids, ngrams, counts, has_letter = _count_ngrams(
            texts, np.arange(num_texts)
        )
        # Each text's n-grams arrive in code point order, which the stable sort preserves among equal counts.
        order = np.argsort(text_ids << 32 | (1 << 31) - counts, kind="stable")
        distinct_counts = np.bincount(text_ids, minlength=num_texts)
        profile_sizes = np.minimum(distinct_counts, min(document_size, self.size))
        top_indices = order[
            concat_ranges(lengths_to_offsets(distinct_counts)[:-1], profile_sizes)
        ]
        ngram_indices = find(self.grams, ngrams[top_indices])
        is_known = ngram_indices >= 0
        ngram_indices = ngram_indices[is_known]
        text_ids = text_ids[top_indices][is_known]
        ranks = concat_ranges(0, profile_sizes)[is_known]
        entry_counts = np.diff(self.offsets)[ngram_indices]
        entries = concat_ranges(self.offsets[ngram_indices], entry_counts)
        similarities = self.size - np.abs(
            self.entry_ranks[entries] - np.repeat(ranks, entry_counts)
        )
        flat_indices = (
            np.repeat(text_ids, entry_counts) * num_languages
            + self.entry_languages[entries]
        )
        similarity_sums = np.bincount(
            flat_indices, similarities, num_texts * num_languages
        ).reshape(num_texts, num_languages)
        return (
            1 - similarity_sums / (self.size * np.maximum(profile_sizes, 1)[:, None]),
            has_letter,
        )

    def _nearest(self, texts: Texts, document_size: int) -> Columns:
        distances, has_letter = self.distances(texts, document_size)
        distances = np.pad(distances, ((0, 0), (0, 2)), constant_values=1)
        distances[~has_letter] = 1
        predictions = np.where(
            has_letter, distances.argmin(axis=1), len(self.languages)
        )
        best, second_best = np.sort(distances, axis=1)[:, :2].T
        labels = np.array([*self.languages, UNDETERMINED], object)
        return (
            labels[predictions],
            (second_best - best) / np.maximum(second_best, 1e-12),
            best,
        )


def _count_ngrams_by_language(batches: Batches) -> Iterator[Columns]:
    for batch, texts in iter_text_chunks(batches):
        languages = batch["lang"].dictionary_encode()
        group_ids, ngrams, counts, _ = _count_ngrams(
            texts, languages.indices.to_numpy().astype(np.int64)
        )
        yield languages.dictionary.take(group_ids), ngrams, counts


def _count_ngrams(
    texts: Texts, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return per-group n-gram counts as sorted (group, n-gram, count) columns, and a mask of texts containing a letter.

    Characters are dictionary-encoded within the chunk. All Unicode letters fit in 18 bits, so three of them and one of
    512 group IDs pack into one integer key, and a single sort is enough to count all n-grams.
    """
    delimited = np.insert(texts.data, texts.offsets, 0)
    lengths = (
        reduce_segments(
            np.add, (texts.data & 0xC0 != 0x80).astype(np.int32), texts.offsets
        )
        + 1
    )
    code_points = decode_code_points(delimited).astype(np.int64)
    alphabet, codes, is_letter = _build_alphabet(code_points)
    bits = len(alphabet).bit_length()
    key_dtype = (
        np.int32 if 3 * bits + int(group_ids.max()).bit_length() < 32 else np.int64
    )
    encoded = codes.astype(key_dtype)[code_points]
    prev_codes = encoded[:-1]
    current_codes = encoded[1:]
    next_codes = np.append(encoded[2:], key_dtype(_BOUNDARY_SYMBOL))
    unigrams = (
        np.repeat(group_ids.astype(key_dtype) << 3 * bits, lengths)
        | current_codes << bits
    )
    bigrams = unigrams | prev_codes << 2 * bits
    in_word = current_codes > _BOUNDARY_SYMBOL
    keys = np.concatenate(
        [
            unigrams[in_word],
            bigrams[in_word | (prev_codes > _BOUNDARY_SYMBOL)],
            (bigrams | next_codes)[in_word],
        ]
    )
    keys.sort()
    starts, counts = find_runs(keys)
    keys = keys[starts].astype(np.int64)
    ngrams = sum(
        alphabet[keys >> position * bits & (1 << bits) - 1]
        << position * _CODE_POINT_BITS
        for position in range(3)
    )
    has_letter = reduce_segments(
        np.logical_or, is_letter[code_points[1:]], lengths_to_offsets(lengths)
    )
    return keys >> 3 * bits, ngrams, counts, has_letter


def _build_alphabet(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sorted alphabet of lowercase letters and marks in `code_points`.

    Also returns two lookup tables indexed by code point: its index in the alphabet, and whether it is a letter.
    """
    distinct_chars = [
        chr(code_point)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist()
    ]
    lowercase_map = {
        ord(char): ord(char.lower()[0])
        for char in distinct_chars
        if _LETTER_OR_MARK_PATTERN.match(char)
    }
    alphabet = np.array([0, _BOUNDARY_SYMBOL, *sorted(set(lowercase_map.values()))])
    codes = np.full(ord(distinct_chars[-1]) + 1, _BOUNDARY_SYMBOL)
    codes[list(lowercase_map)] = np.searchsorted(alphabet, list(lowercase_map.values()))
    is_letter = np.zeros(len(codes), bool)
    is_letter[[ord(char) for char in distinct_chars if _LETTER_PATTERN.match(char)]] = (
        True
    )
    return alphabet, codes, is_letter
