"""Test the shared text and task helpers against plain Python equivalents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from leaseframe.llm.arrays import lengths_to_offsets, iter_batch_slices
from leaseframe.llm.rows import document_key, split_by_keys
from leaseframe.llm.tasks import annotate, document_id_columns
from leaseframe.llm.texts import Texts
from tests.llm.corpora import to_multiset, documents


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.none() | st.text("aB \t\n\x0b\x1c\x00é漢", max_size=30)))
def test_words_match_builtin_split(values):
    expected = [(value or "").encode().lower().split() for value in values]
    all_words = [word for words in expected for word in words]
    words = Texts.of(values).ascii_lower().words()
    distinct_words, indices = words.distinct()
    assert list(words.spaced()) == [
        b"".join(word + b" " for word in doc_words) for doc_words in expected
    ]
    assert distinct_words.take(indices).to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(words.hashes()))
        == len(set(all_words))
    )


def test_terms_ignore_case_and_punctuation_in_any_script():
    terms = Texts.of(["«ÉTÉ»—l’an 2024!", None, "Да漢字ok"]).terms().spaced()
    assert [text.decode() for text in terms] == ["été l an 2024 ", "", "да 漢 字 ok "]


def test_batch_slices_respect_limits_without_splitting_items():
    batches = iter_batch_slices(
        lengths_to_offsets(np.array([3, 3, 20, 0, 0, 0, 1])), size=6, most_pieces=3
    )
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert to_multiset(
        annotate(
            docs, document_id_columns(), "seen binary", lambda texts: [list(texts)]
        ).selectExpr("string(seen)")
    ) == {("a�b",): 1}


def test_split_by_keys_retains_all_matching_rows(spark):
    docs = documents(
        spark, [(None, None), *((doc_id, str(doc_id)) for doc_id in range(500))]
    )
    candidates, unmatched = split_by_keys(
        docs, docs.filter("doc_id % 50 = 0 OR doc_id IS NULL").select(document_key())
    )
    assert set(to_multiset(candidates, "document.doc_id")) == {
        (None,),
        *((doc_id,) for doc_id in range(0, 500, 50)),
    }
    assert unmatched.count() == 490
