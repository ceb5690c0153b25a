"""Test encoding and decoding against the `tokenizers` library, and the lexicon in isolation."""

import hashlib
import os
import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from leaseframe.llm import queries
from leaseframe.llm.texts import Texts
from leaseframe.llm.tokenization import Tokenizer, encode_texts
from leaseframe.llm.transducer import Lexicon, compile_lexicon
from leaseframe.llm.vocabulary import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(queries.get_vocabulary_path())


def build_lexicon(directory: Path, entries: dict) -> Lexicon:
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "lexicon"))


def split_ids_by_text(ids: np.ndarray, counts: np.ndarray) -> list[list[int]]:
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])]


def round_trip(
    tokenizer: tokenizers.Tokenizer, text: str | None
) -> tuple[tuple[int, ...], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)


def test_lexicon_lookup_returns_ids_only_for_known_words(tmp_path):
    rng = random.Random(0)
    words = [bytes(rng.choices(b"ab\0\xff", k=rng.randint(1, 6))) for _ in range(900)]
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 4))) for word in words[:400]
    }
    actual = split_ids_by_text(
        *build_lexicon(tmp_path, entries).look_up(Texts.of(words))
    )
    assert actual == [list(entries.get(word, ())) for word in words]


def test_lexicon_shares_arcs_for_common_suffixes(tmp_path):
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alked": 8, b"alking": 9}
    entries = {
        prefix + suffix: (prefix_id, suffix_id)
        for prefix, prefix_id in prefixes.items()
        for suffix, suffix_id in suffixes.items()
    }
    assert (
        build_lexicon(tmp_path, entries).arcs
        == len("wtb") + len("alk") + len("ed") + len("ing") + 1
    )


def test_edge_case_text_encoding_matches_reference_tokenizer(tmp_path, library):
    rng = random.Random(1)
    fragments = [*"aaeEn'sStTrl 1²½.!\n\x1c\x85\xa0 İΣßǅ̣́漢🙂"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "가"]
    code_points = [
        *range(0x300),
        *rng.sample(range(0x300, 0xD800), 1500),
        *rng.sample(range(0xE000, 0x20000), 1500),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        f"a{chr(code_point)}b {chr(code_point)}. {chr(code_point) * 2}"
        for code_point in code_points
    ]
    for letters in ("a", "ha", "therin"):
        texts += [
            "".join(rng.choices(letters, k=size)) for size in (0, 63, 64, 65, 900)
        ]
    vocabulary = Vocabulary(Path(queries.get_vocabulary_path()).read_bytes())
    encoded = encode_texts(Texts.of(texts), vocabulary, build_lexicon(tmp_path, {}))
    assert split_ids_by_text(*encoded) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_query_digests_match_reference_tokenizer(spark, corpus, sample_texts, library):
    expected = Counter()
    for doc_id, text in sample_texts.items():
        ids, decoded = round_trip(library, text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected[doc_id, len(ids), *digests] += 1
    assert to_multiset(queries.token_digests(spark, corpus)) == expected


def test_edge_case_documents_with_small_lexicon(odd_docs, library):
    tokenizer = Tokenizer.for_corpus(
        odd_docs, queries.get_vocabulary_path(), lexicon_words=50
    )
    rows = tokenizer.decode(tokenizer.encode(odd_docs)).collect()
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    expected = Counter(
        (doc_id, *round_trip(library, text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids), row.decoded) for row in rows)
        == expected
    )


def test_empty_corpus_and_invalid_token_ids(spark, no_docs):
    tokenizer = Tokenizer.for_corpus(no_docs, queries.get_vocabulary_path())
    assert tokenizer.encode(no_docs).collect() == []
    invalid_df = spark.createDataFrame(
        [(None, 1), ([-1, 0, None, 99_999, 49_407], 1)],
        "token_ids array<int>, decoded int",
    )
    assert to_multiset(tokenizer.decode(invalid_df), "decoded") == {
        ("",): 1,
        ("! <|endoftext|>",): 1,
    }


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes())
