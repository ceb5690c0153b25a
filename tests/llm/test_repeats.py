"""Test repeated passage detection against brute force, and prefix-free parsing's suffix order against a plain sort."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from leaseframe.llm import queries
from leaseframe.llm.arrays import concat_ranges
from leaseframe.llm.prefix_free import PrefixFreeParser, spans_to_padded_matrix
from leaseframe.llm.repeats import RepeatedPassageDetector
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
)


def generate_overlapping_text(rng: random.Random, source: str, alphabet: str) -> str:
    """Concatenate random substrings of the source, each followed by one random character."""
    starts = [rng.randrange(len(source)) for _ in range(rng.randrange(6))]
    return "".join(
        source[start : start + rng.randrange(130)] + rng.choice(alphabet)
        for start in starts
    )


def brute_force(rows: list[tuple], length: int) -> Counter:
    """Return the expected multiset of (doc_id, byte count, removed spans, kept bytes) rows."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    results = Counter(
        (None, len(text), (), text) for doc_id, text in encoded if doc_id is None
    )
    seen_windows: set[bytes] = set()
    for doc_id, group in groupby(
        sorted(row for row in encoded if row[0] is not None), lambda row: row[0]
    ):
        doc_windows = []
        for _, text in group:
            removed = bytearray(len(text))
            for start in range(len(text) - length + 1):
                doc_windows.append(text[start : start + length])
                if doc_windows[-1] in seen_windows:
                    removed[start : start + length] = b"x" * length
            kept = b"".join(
                text[slice(*run.span())] for run in re.finditer(b"\0+", removed)
            )
            results[
                doc_id,
                len(text),
                tuple(run.span() for run in re.finditer(b"x+", removed)),
                kept,
            ] += 1
        seen_windows.update(doc_windows)
    return results


def run_operator(operator: RepeatedPassageDetector, docs) -> Counter:
    rows = operator.find(docs).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("alphabet", ["a", "a\0", "ab", "abcdefgé "])
@pytest.mark.parametrize("depth", [8, 21, 50])
def test_prefix_free_parse_yields_sorted_suffix_order(alphabet, depth):
    rng = random.Random(depth)
    parser = PrefixFreeParser(depth)
    source = "".join(rng.choices(alphabet, k=400))
    text = (
        source
        + "".join(generate_overlapping_text(rng, source, alphabet) for _ in range(9))
    ).encode()
    data = np.frombuffer(text, np.uint8)
    triggers = parser.triggers(data)
    starts = np.append(0, triggers[:-1] + 1)
    counts = np.minimum(triggers, len(text) - depth) - starts + 1
    triggers, starts, counts = (
        column[counts > 0] for column in (triggers, starts, counts)
    )
    assert concat_ranges(starts, counts).tolist() == list(range(len(text) - depth + 1))

    order, is_group_start = parser.corpus_order(
        spans_to_padded_matrix(data, starts, counts + depth - 1, 2 * depth),
        triggers - starts,
        counts,
    )
    windows = [text[start : start + depth] for start in order]
    assert windows == sorted(windows)
    assert is_group_start.tolist() == [
        window != previous for window, previous in zip(windows, [None, *windows])
    ]


@pytest.mark.parametrize(
    ("alphabet", "length", "hot_documents", "fan_out"),
    [("abcdé ", 50, 3, 512), ("a\0", 13, 10_000, 512), ("ab\0", 50, 10_000, 2)],
)
def test_repetitive_texts_match_brute_force_across_blocks(
    spark, alphabet, length, hot_documents, fan_out
):
    rng = random.Random(length)
    source = "".join(rng.choices(alphabet, k=900))
    rows = [
        (rng.randrange(-60, 60), generate_overlapping_text(rng, source, alphabet))
        for _ in range(120)
    ]
    operator = RepeatedPassageDetector(
        length, block_bytes=3000, hot_documents=hot_documents, fan_out=fan_out
    )
    assert run_operator(operator, documents(spark, rows)) == brute_force(rows, length)


def test_preserves_duplicate_rows_spanning_many_blocks(spark):
    rows = [
        (1, generate_text(30, 1)),
        *[(2, f"{generate_text(20, 2)} {generate_text(30, 1)}")] * 500,
        *[(None, None)] * 300,
        (3, generate_text(20, 2)),
    ]
    assert run_operator(
        RepeatedPassageDetector(block_bytes=3000), documents(spark, rows)
    ) == brute_force(rows, 50)


def test_message_count_and_size_per_block_stay_bounded_as_corpus_grows():
    texts = [generate_text(600, seed) for seed in range(1000)]
    block = pa.table(
        {
            "block": [0] * 1000,
            "carried": [{"doc_id": seed} for seed in range(1000)],
            "text": texts,
        }
    )
    block_size = sum(map(len, texts))
    operator = RepeatedPassageDetector()
    small_corpus_messages, large_corpus_messages = (
        operator._job(num_blocks * block_size).report_triggers(block)
        for num_blocks in (128, 250_000)
    )
    assert len(
        large_corpus_messages
    ) <= operator.fan_out and large_corpus_messages.nbytes < min(
        2.5 * small_corpus_messages.nbytes, block_size / 2
    )


def test_edge_case_documents(spark, no_docs):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "x" * 300_000),
        (1 << 41, f"new {LONG_TEXT[-50:]}|{LONG_TEXT[:49]}"),
    ]
    assert run_operator(
        RepeatedPassageDetector(), documents(spark, rows)
    ) == brute_force(rows, 50)
    assert run_operator(RepeatedPassageDetector(), no_docs) == {}


def test_query_digests_match_brute_force(spark, corpus, sample_texts):
    expected = Counter(
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, size, spans, kept in brute_force(list(sample_texts.items()), 50)
    )
    assert to_multiset(queries.repeated_passages(spark, corpus)) == expected


def test_remove_preserves_utf8_boundaries_and_other_columns(spark):
    passage = generate_text(20, seed=1)
    # In UTF-8, the leading characters share their last byte and the trailing characters share their first byte.
    rows = [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, passage), (4, None), (5, "")]
    expected = [rows[0], (2, "©è"), (4, None), (5, "")]
    assert to_multiset(
        RepeatedPassageDetector().remove(documents(spark, rows))
    ) == to_multiset(documents(spark, expected))
