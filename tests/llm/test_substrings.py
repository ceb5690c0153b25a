"""Test the wavelet tree, FM-index and repeated substring removal against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leaseframe.llm import queries
from leaseframe.llm.arrays import lengths_to_offsets
from leaseframe.llm.fm_index import FMIndex
from leaseframe.llm.substrings import RepeatedSubstrings
from leaseframe.llm.wavelet import WaveletTree
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    run_reference_query,
)

INDEXED_TEXTS = st.lists(
    st.tuples(st.integers(-2, 3), st.text("abc", max_size=20)), min_size=1, max_size=6
)
QUERY_TEXTS = st.lists(
    st.tuples(st.integers(-2, 4), st.text("abcd", max_size=20)), max_size=6
)


def brute_force(rows: list[tuple[int | None, str | None]], length: int) -> Counter:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram: dict[tuple, int] = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - length + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + length]), doc_id)
    results = Counter()
    for doc_id, words in tokenized:
        removed = [False] * len(words)
        for start in range(len(words) - length + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + length])] < doc_id:
                removed[start : start + length] = [True] * length
        removed_runs = [
            list(positions)
            for is_removed, positions in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        kept = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        ).decode()
        results[
            doc_id,
            len(words),
            sum(removed),
            tuple((run[0], run[-1] + 1) for run in removed_runs),
            kept,
        ] += 1
    return results


def run_operator(operator: RepeatedSubstrings, docs) -> Counter:
    rows = operator.find(docs, single_spaced=True).collect()
    return Counter((*row[:3], tuple(map(tuple, row.spans)), row.kept) for row in rows)


@pytest.mark.parametrize("size", [1, 64, 5000])
def test_wavelet_tree_ranks_are_exact_and_size_is_near_entropy(size):
    rng = np.random.default_rng(size)
    _, symbols, counts = np.unique(
        rng.zipf(1.5, size), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(symbols)
    query_symbols = rng.integers(0, len(counts), 300)
    positions = np.stack([rng.integers(0, size + 1, 300), np.full(300, size)])
    expected = [
        [
            (symbols[:position] == symbol).sum()
            for symbol, position in zip(query_symbols, row)
        ]
        for row in positions
    ]
    assert tree.ranks(query_symbols, positions).tolist() == expected
    assert tree.bits <= (counts * np.log2(size / counts)).sum() + size


@given(INDEXED_TEXTS, QUERY_TEXTS)
@settings(max_examples=300, deadline=None)
def test_matching_statistics_equal_longest_matches_in_earlier_texts(
    indexed_rows, query_rows
):
    alphabet = "".join(sorted({letter for _, text in indexed_rows for letter in text}))

    def encode_rows(rows: list[tuple[int, str]]) -> tuple[np.ndarray, ...]:
        symbols = np.array(
            [alphabet.find(letter) for _, text in rows for letter in text], np.int64
        )
        return (
            symbols,
            lengths_to_offsets(np.array([len(text) for _, text in rows], int)),
            np.array([doc_id for doc_id, _ in rows]),
        )

    expected = [
        sum(
            any(
                text[start:stop] in indexed_text
                for indexed_id, indexed_text in indexed_rows
                if indexed_id < query_id
            )
            for stop in stops
        )
        for query_id, text in query_rows
        for start in range(len(text))
        for stops in [range(start + 1, len(text) + 1)]
    ]
    assert (
        FMIndex(*encode_rows(indexed_rows))
        .matching_statistics(*encode_rows(query_rows))
        .tolist()
        == expected
    )


def test_query_matches_reference_sql(spark, corpus):
    rows = to_multiset(queries.repeated_substrings(spark, corpus))
    assert rows == run_reference_query(corpus, "repeated_substrings")
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in rows) > 10


@pytest.mark.parametrize("min_words", [1, 7])
def test_frequent_passages_match_brute_force_across_shards_and_rounds(spark, min_words):
    rng = random.Random(min_words)
    footer = generate_text(9, seed=1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 25))) for _ in range(40)]
    texts += [
        f"{generate_text(i % 5, i)}\n{footer} {generate_text(3, i % 7)}"
        for i in range(60)
    ]
    texts += [generate_text(20, seed=2)] * 50 + [
        "la " * 90,
        "la di " * 40,
        "di la\t" * 30,
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert run_operator(
        RepeatedSubstrings(min_words, 32), documents(spark, rows)
    ) == brute_force(rows, min_words)


def test_removes_only_repeats_of_at_least_fifty_words(spark):
    words = generate_text(120, seed=3).split()
    rows = [
        (1, " ".join(words)),
        (2, "Before.\n\n" + "\t".join(words[10:60]) + "\n\nAfter  all."),
        (3, " ".join(words[10:59])),
        (4, " ".join(words[:60]).upper()),
        (5, " ".join(words[70:]) + "\n"),
        (6, None),
    ]
    expected = [rows[0], (2, "Before.\n\nAfter  all."), rows[2], rows[3], rows[5]]
    assert to_multiset(
        RepeatedSubstrings().remove(documents(spark, rows))
    ) == to_multiset(documents(spark, expected))


def test_edge_case_documents(spark, no_docs):
    rows = [*EDGE_CASE_ROWS, (9, f"first {LONG_TEXT[7000:]} last")]
    assert run_operator(
        RepeatedSubstrings(min_words=20), documents(spark, rows)
    ) == brute_force(rows, 20)
    assert RepeatedSubstrings().find(no_docs).collect() == []
