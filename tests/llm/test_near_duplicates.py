"""Test SetSketch properties, and near-duplicate grouping against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pytest import approx

from leaseframe.folders import materialize
from leaseframe.llm import queries, setsketch
from leaseframe.llm.arrays import mix64
from leaseframe.llm.components import find_connected_components
from leaseframe.llm.near_duplicates import NearDuplicateDetector
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    run_reference_query,
)


def sketches(start: int, stop: int, sets: int = 200) -> np.ndarray:
    """Build `sets` independent sketches of `range(start, stop)`, each in a disjoint key space."""
    elements = (np.arange(sets)[:, None] << 32 | np.arange(start, stop)).ravel()
    return setsketch.build_sketches(
        mix64(elements.view(np.uint64)), elements >> 32, sets, 128
    )


def brute_force(texts: dict[int, str], shingle_size: int) -> Counter:
    tokenized = {
        doc_id: text.encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(zip(*(tokens[offset:] for offset in range(shingle_size))))
        or {tuple(tokens)}
        for doc_id, tokens in tokenized.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(shingles, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in groups.items()
    )


def test_merged_sketches_equal_sketch_of_union():
    assert (
        setsketch.merge(sketches(0, 3, sets=5), sketches(2, 900, sets=5))
        == sketches(0, 900, sets=5)
    ).all()


def test_register_agreement_estimates_jaccard_and_likelihood_has_lower_error():
    left, right = sketches(0, 80), sketches(0, 100)
    likelihood = setsketch.JointLikelihood(
        left, right, np.full(200, 80), np.full(200, 100)
    )
    agreement = (left == right).mean(axis=1)
    assert agreement.mean() == approx(0.8, abs=0.01)
    assert ((likelihood.estimate() - 0.8) ** 2).mean() < (
        (agreement - 0.8) ** 2
    ).mean() / 2
    assert likelihood.may_reach(0.8, 1e-7).all()


def test_likelihood_filter_accepts_near_duplicates_and_rejects_dissimilar_pairs():
    sizes = np.full(200, 90)
    assert (
        setsketch.JointLikelihood(sketches(0, 90), sketches(10, 100), sizes, sizes)
        .may_reach(0.8, 1e-7)
        .all()
    )
    assert (
        not setsketch.JointLikelihood(sketches(0, 90), sketches(45, 135), sizes, sizes)
        .may_reach(0.8, 1e-7)
        .any()
    )


def test_connected_components_are_transitive_regardless_of_node_order(spark):
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [*zip(path, path[1:]), *((50, leaf) for leaf in range(40, 60))]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert to_multiset(components_df) == Counter(
        [
            *((node, 100) for node in range(101, 140)),
            *((node, 40) for node in range(41, 60)),
        ]
    )


def test_query_matches_reference_sql(spark, corpus):
    assert to_multiset(
        queries.near_duplicate_groups(spark, corpus)
    ) == run_reference_query(corpus, "near_duplicate_groups")


def test_groups_match_brute_force_with_oversized_buckets(spark):
    rng = random.Random(1)
    base_words = generate_text(120, 1).split()
    passage = generate_text(100, 2)
    sliding_words = generate_text(200, 3).split()

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"edit{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    # A cluster with no central document and pairwise similarities near the threshold,
    # followed by near-duplicate pairs among documents that otherwise only share a passage.
    texts = [
        " ".join(replace_random_words(base_words, rng.randint(1, 4)))
        for _ in range(150)
    ]
    texts += [
        f"{passage} {generate_text(14 + i % 2 * 28, 100 + i // 2)}" for i in range(120)
    ]
    texts += [
        " ".join(sliding_words[start : start + 93]) for start in (0, 10, 20, 30, 41)
    ]
    texts += [
        "Two words",
        "two\tWORDS",
        "two words more",
        "É é",
        "é é",
        *[passage] * 40,
    ]
    texts_by_id = dict(zip(rng.sample(range(1000), len(texts)), texts))
    assert to_multiset(
        NearDuplicateDetector(4, crowded_bucket=4).groups(
            documents(spark, texts_by_id.items())
        )
    ) == brute_force(texts_by_id, 4)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    template = generate_text(200, 4).split()
    num_pages = 4000
    edits = [set(rng.sample(range(200), 4)) for _ in range(num_pages)]
    texts = [
        " ".join(
            f"x{page}" if position in edits[page] else template[position]
            for position in range(200)
        )
        for page in range(num_pages)
    ]
    pair_counts = []
    original_confirmed = NearDuplicateDetector._confirmed

    def spy_confirmed(detector, pairs_df, *args):
        pairs_df = materialize(pairs_df.distinct(), "pairs")
        pair_counts.append(pairs_df.count())
        return original_confirmed(detector, pairs_df, *args)

    monkeypatch.setattr(NearDuplicateDetector, "_confirmed", spy_confirmed)
    groups = dict(
        to_multiset(
            NearDuplicateDetector(4).groups(documents(spark, enumerate(texts))),
            "doc_id",
            "component_id",
        ).keys()
    )

    unedited_shingles = np.float32(
        [
            [positions.isdisjoint(range(start, start + 4)) for start in range(197)]
            for positions in edits
        ]
    )
    edges = np.argwhere(9 * (unedited_shingles @ unedited_shingles.T) >= 4 * 2 * 197)
    component_ids = np.arange(num_pages)
    while (component_ids[edges[:, 0]] != component_ids[edges[:, 1]]).any():
        np.minimum.at(component_ids, edges[:, 0], component_ids[edges[:, 1]])
    assert groups == dict(enumerate(component_ids.tolist()))
    assert sum(pair_counts) < 0.02 * num_pages * (num_pages - 1) / 2, pair_counts


def test_groups_edge_case_documents(odd_docs):
    duplicates = [
        (4, 36, 4, True),
        (4, 36, 4, True),
        (5, 36, 4, False),
        (None, 36, 4, False),
    ]
    shingle_counts = {
        1: 0,
        2: 0,
        3: 0,
        None: 0,
        5: 26,
        6: 1,
        7: 1,
        -8: 1,
        1 << 40: 169_996,
    }
    singletons = [
        (doc_id, count, doc_id, True) for doc_id, count in shingle_counts.items()
    ]
    assert to_multiset(NearDuplicateDetector().groups(odd_docs)) == Counter(
        duplicates + singletons
    )


def test_deduplicate_keeps_one_full_row_per_group(spark, odd_docs):
    expected_rows = set(EDGE_CASE_ROWS) - {
        (5, generate_text(40, seed=4)),
        (None, generate_text(40, seed=4)),
    }
    assert to_multiset(NearDuplicateDetector().deduplicate(odd_docs)) == to_multiset(
        documents(spark, expected_rows)
    )


def test_deduplicate_breaks_id_and_text_ties_by_json_sort_order(spark):
    rows = [(1, "the same words", source) for source in ("web", "books", "news")]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)
    assert NearDuplicateDetector().deduplicate(docs_df).collect() == [rows[1]]


def test_empty_input_produces_no_groups(no_docs):
    assert NearDuplicateDetector().groups(no_docs).collect() == []
