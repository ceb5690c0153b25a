"""Test WAND retrieval against exhaustive scoring, and decontamination on injected benchmark items."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from leaseframe.llm import decontamination, queries
from leaseframe.llm.decontamination import Decontaminator
from leaseframe.llm.tasks import annotate
from leaseframe.llm.wand import BlockMaxIndex
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ID_COUNTS,
    to_multiset,
    documents,
    count_doc_ids,
    generate_text,
)


@pytest.mark.parametrize("block_entries", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_wand_search_matches_exhaustive_scoring(block_entries, threshold):
    rng = np.random.default_rng(threshold)
    frequency = 2 / np.arange(2, 302)[:, None]
    weights = rng.integers(1, 60, (300, 90)) * (rng.random((300, 90)) < frequency)
    query_term_mask = rng.random((300, 70)) < 3 * frequency
    index = BlockMaxIndex(*np.nonzero(weights), weights[weights > 0], block_entries)
    terms, query_ids = np.tile(np.nonzero(query_term_mask), 2)
    scores = query_term_mask.T @ weights
    expected = [
        [query, entry, scores[query, entry]]
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert (
        expected
        and sorted(index.search(query_ids, index.numbers(terms), threshold).tolist())
        == expected
    )


def test_query_flags_documents_containing_benchmark_items(spark, corpus, sample_texts):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = [
        normalize(text)
        for text in pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = {
        (doc_id, any(map(normalize(text).__contains__, items))): 1
        for doc_id, text in sample_texts.items()
    }
    assert (
        to_multiset(
            queries.benchmark_contamination(spark, corpus), "doc_id", "contaminated"
        )
        == expected
    )
    assert sum(contaminated for _, contaminated in expected) > 10


def test_questions_and_answers_are_verified_across_index_shards(spark):
    question = generate_text(24, 1)
    answer = generate_text(6, 2)
    essay = generate_text(300, 3)
    items_df = spark.createDataFrame(
        [("quiz", question, answer), ("essay", essay, None), ("tiny", "Zig zag?", "B")],
        "item_id string, text string, answer string",
    )
    edited_words = question.split()
    edited_words[12] = "changed"
    rows = [
        (1, f"{question.upper().replace(' ', ',\n')}? {answer}"),
        (2, f"{generate_text(50, 4)} {question}"),
        (3, f"{' '.join(edited_words)} {answer}"),
        (4, f"{generate_text(500, 5)} {essay}"),
        (5, "zig zag b"),
        (6, " ".join(sorted(f"{question} {answer}".split()))),
        (7, f"{generate_text(50, 6)} {answer} zig zag a b"),
        *(
            (
                100 + offset,
                f"{generate_text(offset, 7)} {question} {answer} {generate_text(offset % 3 * 70, 8)}",
            )
            for offset in range(140)
        ),
    ]
    leaks = (
        Decontaminator(items_df, shard_words=120)
        .leaks(documents(spark, rows))
        .collect()
    )
    assert {
        row.doc_id: (row.item_id, row.question_overlap, row.answer_overlap)
        for row in leaks
    } == {
        1: ("quiz", 1, 1),
        2: ("quiz", 1, 0),
        3: ("quiz", approx(23 / 24), 1),
        4: ("essay", 1, 0),
        5: ("tiny", 1, 1),
        **{100 + offset: ("quiz", 1, 1) for offset in range(140)},
    }
    assert len(leaks) == 145 and all(
        row.score == 1 for row in leaks if row.doc_id >= 100
    )


def test_short_items_of_common_words_are_skipped_and_reported(
    spark, corpus, sample_texts
):
    rare_phrase = max(re.findall(r"\w+ \w+ \w+ \w+", sample_texts[1]), key=len)
    rows = [(1, "The?"), (2, "of the"), (3, rare_phrase), (4, "neverseenbefore")]
    decontaminator = Decontaminator(
        spark.createDataFrame(rows, "item_id long, text string")
    )
    docs_df = queries.read_table(spark, corpus, "documents")
    expected = {
        (doc_id, 3): 1
        for doc_id, text in sample_texts.items()
        if rare_phrase.lower() in text.lower()
    }
    assert to_multiset(decontaminator.leaks(docs_df), "doc_id", "item_id") == expected
    assert to_multiset(decontaminator.too_common(docs_df), "item_id") == {
        (1,): 1,
        (2,): 1,
    }


def test_documents_are_searched_once_regardless_of_shard_count(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        decontamination, "annotate", lambda *args: calls.append(args) or annotate(*args)
    )
    rows = [(item_id, generate_text(20, item_id)) for item_id in range(5)]
    decontaminator = Decontaminator(
        spark.createDataFrame(rows, "item_id long, text string"), shard_words=25
    )
    leaks_df = decontaminator.leaks(
        documents(spark, [(1, " ".join(text for _, text in rows))])
    )
    assert (
        sorted(row.item_id for row in leaks_df.collect()) == [0, 1, 2, 3, 4]
        and len(calls) == 1
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    suffix = LONG_TEXT[-209:]
    rows = [
        (1, suffix),
        (1, suffix),
        (2, suffix),
        (None, generate_text(30, seed=5)),
        (3, None),
        (4, "..."),
        (5, ""),
    ]
    decontaminator = Decontaminator(
        spark.createDataFrame(rows, "item_id long, text string")
    )
    flags = decontaminator.flag(odd_docs).collect()
    assert count_doc_ids(flags) == EDGE_CASE_ID_COUNTS
    matches = sorted(
        (row.doc_id, row.n_items, row.item_id) for row in flags if row.contaminated
    )
    assert matches == [(5, 1, None), (1 << 40, 2, 1)]
    contaminated_df = documents(
        spark, [(5, generate_text(30, seed=5)), (1 << 40, LONG_TEXT)]
    )
    assert to_multiset(decontaminator.remove(odd_docs)) == to_multiset(
        odd_docs
    ) - to_multiset(contaminated_df)


def test_handles_empty_items_and_documents(spark, no_docs):
    decontaminator = Decontaminator(
        spark.createDataFrame([], "item_id long, text string")
    )
    assert to_multiset(
        decontaminator.flag(documents(spark, [(1, "some words")])),
        "doc_id",
        "contaminated",
    ) == {(1, False): 1}
    assert decontaminator.flag(no_docs).collect() == []
