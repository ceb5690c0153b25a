"""BPE encoding and decoding, accelerated by a precomputed lexicon of the corpus's frequent words.

Frequent words are BPE-encoded once and compiled, with their token ids, into a minimal finite-state transducer that each
executor memory-maps. All other words fall back to exact BPE merging, so the lexicon affects speed but never results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leaseframe.folders import materialize
from leaseframe.llm.arrays import lengths_to_offsets, concat_ranges, iter_batch_slices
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
    distribute_file,
    text_column,
)
from leaseframe.llm.texts import Texts
from leaseframe.llm.transducer import Lexicon, compile_lexicon
from leaseframe.llm.vocabulary import Vocabulary

_CHUNK_BYTES = 2 * MB
_MAX_LEXICON_WORD_LENGTH = 48


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer that references its vocabulary and lexicon by their `SparkFiles` names."""

    vocabulary_file: str
    lexicon_file: str

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, vocabulary_path: str, lexicon_words: int = 100_000
    ) -> "Tokenizer":
        """Build a tokenizer whose lexicon holds up to `lexicon_words` of the most frequent words of at most 48 bytes.

        The file at `vocabulary_path` only needs to exist on the machine that submits the job.
        """
        vocabulary_file = distribute_file(
            docs.sparkSession, "vocabulary", Path(vocabulary_path).read_bytes()
        )
        word_counts = _count_words(docs, vocabulary_file).filter(
            f"count > 1 AND length(word) <= {_MAX_LEXICON_WORD_LENGTH}"
        )
        frequent_words = top_by_count(
            materialize(word_counts, "word-counts"), lexicon_words
        )

        def build_lexicon(batches: Batches) -> Iterator[Columns]:
            words = Texts.of(
                pa.chunked_array([batch["word"] for batch in batches], pa.binary())
            )
            ids, lengths = _vocabulary(vocabulary_file).merge(words)
            ids_per_word = (
                tuple(ids[start:stop].tolist())
                for start, stop in pairwise(lengths_to_offsets(lengths).tolist())
            )
            yield [[compile_lexicon(dict(zip(words, ids_per_word)))]]

        lexicon_rows = map_batches(
            frequent_words.repartition(1), "lexicon binary", build_lexicon
        ).collect()
        lexicon = lexicon_rows[0].lexicon if lexicon_rows else compile_lexicon({})
        return cls(
            vocabulary_file, distribute_file(docs.sparkSession, "lexicon", lexicon)
        )

    def encode(self, docs: DataFrame, keep_rows: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `n_tokens` and `token_ids`, matching `tokenizers` with no special tokens added.

        Special tokens that appear in the text are encoded as their ids. Null and blank texts produce no ids. Duplicate
        rows, empty input and extra columns follow the package conventions.
        """

        def encode_chunk(texts: Texts) -> Columns:
            ids, counts = self._encode(texts)
            return counts, to_list_array(ids, counts)

        return annotate(
            docs,
            document_id_columns(keep_rows),
            "n_tokens long, token_ids array<int>",
            encode_chunk,
            _CHUNK_BYTES,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `token_ids` into a `decoded` text column, replacing any existing column of that name.

        Special tokens are kept, null and unknown ids are skipped, and a null list decodes to an empty string.
        """
        input_df = encoded_df.drop("decoded").select(F.struct("*").alias("carried"))

        def decode_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                token_ids = batch["carried"].field("token_ids")
                counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
                for chunk in iter_batch_slices(lengths_to_offsets(counts), MB):
                    ids = token_ids[chunk].flatten().fill_null(-1).to_numpy()
                    yield batch["carried"][chunk], self._decode(ids, counts[chunk])

        schema = StructType([*input_df.schema, StructField("decoded", StringType())])
        return map_batches(input_df, schema, decode_batches).select(
            "carried.*", "decoded"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in the same worker, returning the ids as little-endian 32-bit integers in `packed_ids`."""

        def round_trip_chunk(texts: Texts) -> Columns:
            ids, counts = self._encode(texts)
            packed_ids = Texts(
                ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(counts)
            )
            return counts, packed_ids.to_arrow(), self._decode(ids, counts)

        return annotate(
            docs,
            document_id_columns(),
            "n_tokens long, packed_ids binary, decoded string",
            round_trip_chunk,
            _CHUNK_BYTES,
        )

    def _encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return encode_texts(
            texts, _vocabulary(self.vocabulary_file), _load_lexicon(self.lexicon_file)
        )

    def _decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        return _vocabulary(self.vocabulary_file).decode(ids, lengths_to_offsets(counts))


def encode_texts(
    texts: Texts, vocabulary: Vocabulary, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each text. Each distinct word is encoded only once."""
    spans = texts.words()
    unique_spans, span_indices = spans.distinct()
    words, word_indices, word_starts, word_counts = vocabulary.split(unique_spans)
    ids, counts = lexicon.look_up(Texts.of(words))
    starts = lengths_to_offsets(counts)[:-1]
    is_miss = counts == 0
    fallback_ids, counts[is_miss] = vocabulary.merge(Texts.of(words.filter(is_miss)))
    starts[is_miss] = len(ids) + lengths_to_offsets(counts[is_miss])[:-1]
    ids = np.append(ids, fallback_ids)[
        concat_ranges(starts[word_indices], counts[word_indices])
    ]
    offsets = lengths_to_offsets(counts[word_indices])
    lengths = (offsets[word_starts + word_counts] - offsets[word_starts])[span_indices]
    return ids[concat_ranges(offsets[word_starts][span_indices], lengths)], np.diff(
        lengths_to_offsets(lengths)[spans.offsets]
    )


def _count_words(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    def count_per_chunk(batches: Batches) -> Iterator[Columns]:
        for _, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            unique_spans, span_indices = texts.words().distinct()
            words, word_indices, starts, counts = _vocabulary(vocabulary_file).split(
                unique_spans
            )
            yield words, np.bincount(
                word_indices[concat_ranges(starts, counts)],
                np.repeat(np.bincount(span_indices), counts),
            )

    partial_counts = map_batches(
        docs.select(text_column()), "word binary, count long", count_per_chunk
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


@lru_cache(maxsize=1)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(name)).read_bytes())


@lru_cache(maxsize=1)
def _load_lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))
