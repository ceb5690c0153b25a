"""Exact top-k maximum inner product search, using one ball tree per shard of vectors.

Vectors are searched in descending order of L2 norm, in waves that grow by a factor of eight. After each wave, every
query's current kth-best score becomes a lower bound for later waves. A query skips any wave whose norms are too small
to reach that bound, and in the remaining waves each shard prunes against it from the start. Each vector is shuffled
once into a shard, each shard's tree is built once, and queries are streamed through the tree in blocks. No vectors are
broadcast or collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from leaseframe.folders import materialize
from leaseframe.llm.arrays import find_runs
from leaseframe.llm.ball_tree import NO_SCORE, Ball, Search
from leaseframe.llm.tasks import Batches, Columns, map_batches
from leaseframe.llm.vectors import is_finite, vector_sizes, to_matrix

_WAVE_GROWTH_FACTOR = 8
_INT64_MAX = np.iinfo(np.int64).max
# Scores that overflow a long are clamped, and `wide` stores the exact value in an order-preserving binary encoding.
_HITS_SCHEMA = "query_id long, variant long, vec_id long, score long, wide binary"
_WIDE_SCORE_BYTES = 272


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    shard_rows: int = 65_536,
    block_rows: int = 4_096,
    leaf_size: int = 128,
) -> DataFrame:
    """Find the top `k` `vectors` (`vec_id`, `vector`) by inner product for each of `queries` (`query_id`, `vector`).

    Elements must be whole numbers of any magnitude, stored as integers in both tables or as doubles. Returns
    `query_id`, a 1-based `rank`, `vec_id` and the exact `score`. A query gets fewer than `k` rows if there are too few
    candidates, and the result is empty if either table is empty. A score that overflows a long is ranked by its exact
    value and returned as null. Ties are broken by the smaller `vec_id`. If `exclude_own` is set, candidates with the
    same id as the query are skipped.

    Rows with a null id, a null vector, or a null or non-finite element are ignored. Shorter vectors are zero-padded.
    Duplicate candidates are ranked separately. Duplicate queries are deduplicated, while distinct query vectors that
    share an id are searched independently. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    vector_type = "array<long>" if is_integral else "array<double>"
    unique_queries = (
        _filter_valid_vectors(queries, "query_id", vector_type)
        .distinct()
        .withColumn("variant", F.xxhash64("vector"))
    )
    unique_queries = materialize(
        unique_queries.withColumn("length", _l2_norm()), "queries"
    )
    # Collapse duplicate rows into a count so they cannot skew a shard.
    candidates = (
        _filter_valid_vectors(vectors, "vec_id", vector_type)
        .groupBy("id", "vector")
        .agg(F.count("*").alias("copies"))
    )
    candidates = materialize(candidates.withColumn("length", _l2_norm()), "candidates")

    search = _ShardSearch(k, exclude_own, block_rows, leaf_size)
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), F.desc_nulls_first("wide"), "vec_id"
    )
    top_k = vectors.sparkSession.createDataFrame(
        [], f"{_HITS_SCHEMA}, rank int"
    ).filter("false")
    for wave, num_shards, max_norm in _iter_candidate_waves(candidates, shard_rows):
        lower_bounds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "variant", "score AS floor"
        )
        can_improve = F.isnull("floor") | (
            F.col("length") * max_norm * (1 + 1e-9) >= F.col("floor")
        )
        active_queries = unique_queries.join(
            lower_bounds, ["id", "variant"], "left"
        ).filter(can_improve)
        active_queries = active_queries.withColumn(
            "shard", F.expr(f"explode(sequence(0L, {num_shards - 1}))")
        )
        sharded_candidates = wave.withColumn(
            "shard", F.expr(f"pmod(xxhash64(id, vector), {num_shards})")
        )
        rows = sharded_candidates.unionByName(
            active_queries, allowMissingColumns=True
        ).repartition("shard")
        hits = map_batches(
            rows.sortWithinPartitions("shard", F.isnull("copies")), _HITS_SCHEMA, search
        )
        ranked = hits.unionByName(top_k.drop("rank")).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_k = materialize(ranked.filter(F.col("rank") <= k), "neighbors")
    return top_k.selectExpr(
        "query_id", "rank", "vec_id", "if(wide IS NULL, score, NULL) AS score"
    )


def _filter_valid_vectors(df: DataFrame, id_column: str, vector_type: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col("vector").cast(vector_type)
    )
    return typed_df.filter(F.col("id").isNotNull() & is_finite("vector"))


def _l2_norm() -> Column:
    return F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")


def _iter_candidate_waves(
    candidates: DataFrame, shard_rows: int
) -> Iterator[tuple[DataFrame, int, float]]:
    """Yield the candidates, shard count and maximum L2 norm of each wave."""
    total_shards = max(math.ceil(candidates.count() / shard_rows), _WAVE_GROWTH_FACTOR)
    quantiles = [
        1 - _WAVE_GROWTH_FACTOR**wave / total_shards
        for wave in range(total_shards.bit_length())
        if _WAVE_GROWTH_FACTOR**wave < total_shards
    ]
    cutoffs = (
        candidates.select(F.percentile_approx("length", quantiles)).first()[0] or []
    )
    wave = sum(((F.col("length") < cutoff).cast("int") for cutoff in cutoffs), F.lit(0))
    wave_stats = candidates.groupBy(wave.alias("wave")).agg(
        F.count("*"), F.max("length")
    )
    for wave_id, num_rows, max_norm in sorted(wave_stats.collect()):
        yield candidates.filter(wave == wave_id), math.ceil(
            num_rows / shard_rows
        ), max_norm


@dataclass(frozen=True)
class _ShardSearch:
    """Searches the shards of a partition. Rows must be sorted so that each shard's candidates precede its queries."""

    k: int
    exclude_own: bool
    block_rows: int
    leaf_size: int

    def __call__(self, batches: Batches) -> Iterator[Columns]:
        tree_shard = tree = None
        for (shard, is_query), chunks in groupby(
            _split_by_shard_and_kind(batches), lambda chunk: chunk[:2]
        ):
            if not is_query:
                tree_shard = shard
                tree = self._tree(pa.Table.from_batches(rows for _, _, rows in chunks))
            elif shard == tree_shard:
                for _, _, rows in chunks:
                    for start in range(0, len(rows), self.block_rows):
                        yield from self._hits(
                            tree, rows[start : start + self.block_rows]
                        )

    def _tree(self, shard: pa.Table) -> Ball:
        vectors = to_matrix(shard["vector"], vector_sizes(shard["vector"]).max())
        copies = np.minimum(shard["copies"].to_numpy(), self.k)
        return Ball.around(
            shard["id"].to_numpy().repeat(copies),
            vectors.repeat(copies, axis=0),
            self.leaf_size,
        )

    def _hits(self, tree: Ball, block: pa.RecordBatch) -> Iterator[Columns]:
        queries = to_matrix(block["vector"], len(tree.centre))
        may_overflow = tree.may_overflow(queries)
        # Arbitrary-precision Python integers are slow, so queries that need them traverse the tree separately.
        for mask in filter(np.any, (~may_overflow, may_overflow)):
            ids, variants = (block[name].to_numpy()[mask] for name in ("id", "variant"))
            lower_bounds = pc.fill_null(block["floor"], NO_SCORE).to_numpy()[mask]
            search = Search(
                queries[mask], ids if self.exclude_own else None, lower_bounds, self.k
            ).run(tree)
            hit_indices = np.nonzero(search.scores != search.no_score)
            scores = search.scores[hit_indices]
            clamped_scores = np.clip(scores, NO_SCORE, _INT64_MAX).astype(np.int64)
            wide_scores = [
                None if exact == clamped else _encode_sortable_score(exact)
                for exact, clamped in zip(scores.tolist(), clamped_scores.tolist())
            ]
            yield ids[hit_indices[0]], variants[hit_indices[0]], search.ids[
                hit_indices
            ], clamped_scores, wide_scores


def _split_by_shard_and_kind(
    batches: Batches,
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split batches into slices that belong to a single shard and contain only queries or only candidates."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = batch["copies"].is_null().to_numpy(zero_copy_only=False)
        for start, length in zip(*find_runs(shards, is_query)):
            yield shards[start], is_query[start], batch.slice(start, length)


def _encode_sortable_score(score: int) -> bytes:
    return (score + (1 << 8 * _WIDE_SCORE_BYTES - 1)).to_bytes(_WIDE_SCORE_BYTES, "big")
