"""Test top-k inner product search against brute force."""

import math

import numpy as np
import pytest

from leaseframe.llm import queries
from leaseframe.llm.ball_tree import NO_SCORE, Ball, Search
from leaseframe.llm.search import top_inner_products
from leaseframe.llm.vectors import quantize
from tests.llm.corpora import to_multiset, run_reference_query


@pytest.mark.parametrize("largest", [2, 1000, 2**29])
def test_ball_tree_matches_brute_force(largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest, (700, 5))
    ids = rng.permutation(700)
    search = Search(vectors[:40], ids[:40], np.full(40, NO_SCORE), k=7).run(
        Ball.around(ids, vectors, leaf_size=8)
    )
    for query in range(40):
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip(vectors @ vectors[query], ids)
            if vec_id != ids[query]
        )
        assert list(zip(-search.scores[query], search.ids[query])) == ranked[:7]


def test_bounds_and_shared_score_thresholds_prune_search():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.integers(-1000, 1000, (32, 16)), 128, axis=0
    ) + rng.integers(-20, 20, (4096, 16))
    tree = Ball.around(np.arange(4096), vectors, leaf_size=32)
    baseline = Search(vectors[::100], None, np.full(41, NO_SCORE), k=5).run(tree)
    thresholded = Search(vectors[::100], None, baseline.scores[:, 0] * 2, k=5).run(tree)
    assert thresholded.products < baseline.products < 41 * 4096 / 2
    assert (thresholded.scores == NO_SCORE).all()


def test_query_matches_reference_sql(spark, corpus):
    assert to_multiset(
        queries.nearest_embeddings(spark, corpus)
    ) == run_reference_query(corpus, "nearest_embeddings")


def test_heavily_duplicated_vector_across_shards_and_blocks(spark):
    matrix = np.random.default_rng(1).integers(-4, 5, (300, 3))
    matrix[::3] = 4
    vectors = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "vec_id long, vector array<long>"
    )
    query_vectors = vectors.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    expected = {
        (query, rank, vec_id, -neg_score): 1
        for query in range(0, 300, 20)
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-score, vec_id)
                for vec_id, score in enumerate(matrix @ matrix[query])
                if vec_id != query
            )[:4],
            1,
        )
    }
    assert (
        to_multiset(
            top_inner_products(
                vectors, query_vectors, k=4, shard_rows=20, block_rows=6, leaf_size=4
            )
        )
        == expected
    )


def test_large_norm_vector_ranks_first(spark):
    embeddings = spark.createDataFrame(
        enumerate([[1.0, 0.0], [3e6, 0.0], [0.5, 0.0]]), "vec_id long, x array<float>"
    )
    vectors = embeddings.select("vec_id", quantize("x").alias("vector"))
    top_hits = top_inner_products(
        vectors, vectors.filter("vec_id = 0").withColumnRenamed("vec_id", "query_id")
    )
    assert sorted(to_multiset(top_hits)) == [
        (0, 1, 1, 3_000_000 << 20),
        (0, 2, 2, 1 << 19),
    ]


def test_scores_overflowing_int64_are_ranked_exactly(spark):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(60, 3)) * 10.0 ** rng.choice([0, 3, 6, 12, 37], (60, 1))
    ).astype(np.float32)
    # These vectors produce scores that are indistinguishable in double precision.
    matrix[:6] = [[3e38, step / 1024, 0] for step in range(1, 7)]
    quantized = [[math.floor(1024 * value) for value in row] for row in matrix.tolist()]
    expected = {
        (query, rank, vec_id, -neg_score if -(2**63) <= -neg_score < 2**63 else None): 1
        for query in range(0, 60, 5)
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-math.sumprod(quantized[query], row), vec_id)
                for vec_id, row in enumerate(quantized)
                if vec_id != query
            ),
            1,
        )
        if rank <= 55
    }
    embeddings = spark.createDataFrame(
        enumerate(matrix.tolist()), "vec_id long, x array<float>"
    )
    vectors = embeddings.select("vec_id", quantize("x").alias("vector"))
    query_vectors = vectors.filter("vec_id % 5 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    assert (
        to_multiset(
            top_inner_products(vectors, query_vectors, k=55, shard_rows=10, leaf_size=4)
        )
        == expected
    )
    top_hits = to_multiset(
        top_inner_products(vectors, query_vectors, k=2, shard_rows=10, leaf_size=4)
    )
    assert top_hits == {hit: 1 for hit in expected if hit[1] <= 2}


def test_edge_case_vectors(spark):
    invalid_embeddings = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [(0, [1.0, -0.0001]), (1, [2.0])] * 2 + [
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [9.0]),
    ]
    embeddings = spark.createDataFrame(
        [*rows, *enumerate(invalid_embeddings, 10)],
        "vec_id long, embedding array<float>",
    )
    vectors = embeddings.withColumn("vector", quantize("embedding")).selectExpr(
        "*", "1 AS score", "2 AS shard"
    )
    query_vectors = vectors.filter("vec_id = 0 OR vec_id >= 10").withColumnRenamed(
        "vec_id", "query_id"
    )
    assert sorted(map(tuple, top_inner_products(vectors, query_vectors).collect())) == [
        (0, 1, 1, 2 << 20),
        (0, 2, 1, 2 << 20),
        (0, 3, 2, 0),
        (0, 4, 3, -1024),
    ]
    assert top_inner_products(vectors.limit(0), query_vectors).collect() == []
    assert top_inner_products(vectors, query_vectors.limit(0)).collect() == []
