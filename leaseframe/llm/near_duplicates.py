"""Near-duplicate detection by Jaccard similarity of word shingles, using locality-sensitive hashing on SetSketch.

1. Documents whose shingle sets share a 128-bit digest collapse into one node, so exact duplicates add no further work.
2. LSH banding of the registers assigns nodes to buckets. Each member is compared only with its bucket's most central
   member (the hub), which links a large near-duplicate group into a *star* cluster with one comparison per member.
3. If a bucket still contains several stars, members of different stars are compared. Oversized buckets are pooled, and
   their members are compared only if their differences from the majority allow a match (see `crowds`).

Each comparison applies a joint likelihood test to the two sketches and, if it passes, verifies the exact similarity on
the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.functions.columns import carried
from leaseframe.llm import setsketch
from leaseframe.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
)
from leaseframe.llm.components import find_connected_components
from leaseframe.llm.crowds import (
    alias_as_other,
    find_candidate_pairs,
    filter_multi_cluster_buckets,
    build_cross_cluster_pairs,
)
from leaseframe.llm.rows import document_key, split_by_keys
from leaseframe.llm.tasks import (
    Batches,
    Columns,
    annotate,
    to_list_array,
    map_batches,
    text_column,
)
from leaseframe.llm.texts import Texts
from leaseframe.operators.joins import splittable_join

_SHINGLES_PER_SKETCH = 1 << 18


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than `shingle_words` words forms a single
    shingle; null or blank text has no shingles and matches no other document. Every match is verified against the
    text. LSH banding and the likelihood test each miss a pair at the threshold with probability at most
    `miss_probability`, and more similar pairs far less often. `band_registers` and `crowded_bucket` only tune
    performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-7
    band_registers: int = 5
    crowded_bucket: int = 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands required to meet `miss_probability`."""
        band_miss_probability = max(
            1 - self.threshold**self.band_registers, self.miss_probability
        )
        return math.ceil(
            math.log(self.miss_probability) / math.log(band_miss_probability)
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

        `component_id` is the smallest ID in the connected component, and the document with that ID is kept. Null IDs
        sort last. Rows that share an ID are matched on their own text, and duplicate rows get the same result. Empty
        input and extra columns follow the package conventions.
        """
        return self._with_firsts(docs).selectExpr(
            "key.doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "key.doc_id <=> first.doc_id AS kept",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, the one with the smallest ID, with all columns. Duplicate rows are kept once.

        Ties on ID and text are broken by the sort order of the remaining columns serialized as JSON.
        """
        key_counts_df = (
            self._with_firsts(docs)
            .groupBy("key", "first")
            .agg(F.count("*").alias("copies"))
        )
        duplicate_keys_df = materialize(
            key_counts_df.filter("key <> first OR copies > 1"), "duplicates"
        )
        candidates_df, unaffected_df = split_by_keys(docs, duplicate_keys_df)
        first_row = F.min_by(
            "document", F.to_json(F.col("document").dropFields("text"))
        ).alias("document")
        deduplicated_df = (
            candidates_df.groupBy("key")
            .agg(first_row)
            .join(duplicate_keys_df.filter("key <> first"), "key", "anti")
        )
        return unaffected_df.unionByName(deduplicated_df).select("document.*")

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Return each document's `key`, `n_shingles`, `registers` and shingle set `digest` (null for an empty set)."""
        return annotate(
            docs,
            [document_key()],
            "n_shingles long, registers binary, digest binary",
            self._sketch,
        )

    def _with_firsts(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key` and `n_shingles`, plus the key of its group's canonical row as `first`."""
        sketches_df = materialize(
            self.sketches(docs).withColumn("node", F.monotonically_increasing_id()),
            "sketches",
        )
        # `place` is the sort key: it orders rows by ID, nulls last.
        min_sort_key = F.min(
            F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
        ).alias("place")
        by_digest = sketches_df.filter("n_shingles > 0").groupBy("digest")
        nodes_df = materialize(
            by_digest.agg(
                F.min("node").alias("node"),
                min_sort_key,
                *carried("n_shingles", "registers"),
            ),
            "nodes",
        )
        roots_df = find_connected_components(
            self._links(docs, nodes_df).selectExpr(
                "place AS node", "other_place AS other"
            )
        )
        canonical_df = nodes_df.join(
            roots_df.toDF("place", "root"), "place", "left"
        ).select("digest", "root", "place")
        assigned_df = splittable_join(
            sketches_df.select("digest", "key", "n_shingles"),
            canonical_df,
            ["digest"],
            "left",
        )
        return assigned_df.select(
            "key",
            "n_shingles",
            F.coalesce("root.key", "place.key", "key").alias("first"),
        )

    def _links(self, docs: DataFrame, nodes_df: DataFrame) -> DataFrame:
        """Return verified edges that produce the same connected components as the full similarity graph."""
        members_df = self._shared_buckets(nodes_df)
        candidates_df = materialize(
            nodes_df.join(members_df, "node", "semi").withColumn(
                "key", F.col("place.key")
            ),
            "suspects",
        )
        matched_df = split_by_keys(docs.select("doc_id", "text"), candidates_df)[
            0
        ].select("key", "document.text")
        texts_df = (
            matched_df.dropDuplicates(["key"])
            .join(candidates_df, "key")
            .select("node", "place", text_column())
        )
        texts_df = materialize(texts_df, "texts")

        hub_edges_df = self._confirmed(
            members_df.filter("node <> hub").selectExpr("node", "hub AS other"),
            candidates_df,
            texts_df,
        )
        unresolved_df = _get_unresolved_members(members_df, hub_edges_df)
        is_oversized = F.col("size") > self.crowded_bucket
        oversized_df = unresolved_df.filter(is_oversized)
        small_df = unresolved_df.filter(~is_oversized)
        pairs_df = build_cross_cluster_pairs(small_df, small_df, "bucket").select(
            "node", "other"
        )
        if not oversized_df.isEmpty():
            pairs_df = pairs_df.union(self._pairs_in_crowds(oversized_df, texts_df))
        return hub_edges_df.union(self._confirmed(pairs_df, candidates_df, texts_df))

    def _shared_buckets(self, nodes_df: DataFrame) -> DataFrame:
        """Return one row per `node` and LSH `bucket` of `size` two or more, along with the bucket's `hub`.

        The hub is the member with the highest centrality (`company`), the total size of its shared buckets.
        """
        band_bytes = self.band_registers * setsketch.REGISTER_DTYPE.itemsize
        banded_df = nodes_df.withColumn(
            "band", F.expr(f"explode(sequence(0, {self.bands - 1}))")
        )
        bucketed_df = banded_df.selectExpr(
            "node",
            f"xxhash64(band, substr(registers, 1 + band * {band_bytes}, {band_bytes})) AS bucket",
        )
        sizes_df = (
            bucketed_df.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        centrality = F.sum("size").over(Window.partitionBy("node"))
        members_df = splittable_join(bucketed_df, sizes_df, ["bucket"])
        most_central = F.max(F.struct("company", F.col("node").alias("hub"))).alias(
            "central"
        )
        hubs_df = (
            members_df.withColumn("company", centrality)
            .groupBy("bucket")
            .agg(most_central)
            .select("bucket", "central.*")
        )
        return materialize(splittable_join(members_df, hubs_df, ["bucket"]), "buckets")

    def _pairs_in_crowds(
        self, oversized_df: DataFrame, texts_df: DataFrame
    ) -> DataFrame:
        """Return candidate pairs from oversized buckets.

        Each bucket is assigned to the pool (`crowd`) of the most central star that shares a bucket with its members.
        """
        max_star_df = oversized_df.withColumn(
            "met", F.max("main_star").over(Window.partitionBy("node"))
        )
        pools_df = max_star_df.groupBy("bucket").agg(F.max("met")["hub"].alias("crowd"))
        by_node = splittable_join(oversized_df, pools_df, ["bucket"]).groupBy("node")
        members_df = by_node.agg(
            F.max("star").alias("star"), F.collect_set("crowd").alias("crowd")
        ).join(texts_df, "node")
        passthrough_columns = [F.col(name) for name in ("crowd", "node", "star")]
        shingles_df = annotate(
            members_df, passthrough_columns, "shingles array<long>", self._shingle_lists
        )
        return find_candidate_pairs(
            materialize(shingles_df, "shingles").withColumn(
                "crowd", F.explode("crowd")
            ),
            self._ratio,
        )

    def _confirmed(
        self, pairs_df: DataFrame, sketches_df: DataFrame, texts_df: DataFrame
    ) -> DataFrame:
        """Return the (`node`, `other`) pairs that pass the likelihood test and the exact check, with sort keys."""
        pair_sketches_df = _join_pair_details(
            pairs_df.distinct(), sketches_df.select("node", "n_shingles", "registers")
        )
        likely_df = _join_pair_details(
            map_batches(pair_sketches_df, "node long, other long", self._likely),
            texts_df,
        )
        return materialize(
            map_batches(
                likely_df, likely_df.drop("text", "other_text").schema, self._linked
            ),
            "links",
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _similar(self, intersection_size: int, size: int, other_size: int) -> bool:
        ratio = self._ratio
        return (
            intersection_size * (ratio.denominator + ratio.numerator)
            >= (size + other_size) * ratio.numerator
        )

    def _shingle_hashes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the text index of each hash."""
        words = texts.ascii_lower().words()
        hashes = words.hashes()
        text_indices = words.owners()
        remaining_words = words.offsets[1:][text_indices] - np.arange(len(text_indices))
        shingles = hashes.copy()
        for step in range(1, self.shingle_words):
            shingles *= GOLDEN_RATIO_64
            shingles[:-step] += hashes[step:] * (remaining_words[:-step] > step)
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        shingles = mix64(
            shingles[remaining_words > (words.counts - counts)[text_indices]]
        )
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            shingles[start:stop].sort()
        text_indices = lengths_to_segment_ids(counts)
        run_starts, _ = find_runs(shingles, text_indices)
        return shingles[run_starts], text_indices[run_starts]

    def _shingle_lists(self, texts: Texts) -> Columns:
        shingles, text_indices = self._shingle_hashes(texts)
        return [
            to_list_array(
                shingles.view(np.int64), np.bincount(text_indices, minlength=len(texts))
            )
        ]

    def _sketch(self, texts: Texts) -> Columns:
        shingles, text_indices = self._shingle_hashes(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        registers = np.zeros(
            (len(texts), self.bands * self.band_registers), setsketch.REGISTER_DTYPE
        )
        for start in range(0, len(shingles), _SHINGLES_PER_SKETCH):
            chunk = slice(start, start + _SHINGLES_PER_SKETCH)
            registers = setsketch.merge(
                registers,
                setsketch.build_sketches(
                    shingles[chunk], text_indices[chunk], *registers.shape
                ),
            )
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        digests = [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in shingle_sets
        ]
        return sizes, [row.tobytes() for row in registers], digests

    def _likely(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            registers = [
                Texts.of(batch[name]).data for name in ("registers", "other_registers")
            ]
            likelihood = setsketch.JointLikelihood(
                *(
                    data.view(setsketch.REGISTER_DTYPE).reshape(len(batch), -1)
                    for data in registers
                ),
                *(
                    batch[name].to_numpy()
                    for name in ("n_shingles", "other_n_shingles")
                ),
            )
            is_candidate = likelihood.may_reach(self.threshold, self.miss_probability)
            yield batch.select(["node", "other"]).filter(is_candidate).columns

    def _linked(self, batches: Batches) -> Iterator[Columns]:
        @lru_cache(maxsize=2)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(zip(*(words[step:] for step in range(self.shingle_words)))) or {
                tuple(words)
            }

        for batch in batches:
            pairs = zip(
                map(get_shingles, Texts.of(batch["text"])),
                map(get_shingles, Texts.of(batch["other_text"])),
            )
            is_match = [
                self._similar(len(left & right), len(left), len(right))
                for left, right in pairs
            ]
            yield batch.drop_columns(["text", "other_text"]).filter(is_match).columns


def _get_unresolved_members(
    members_df: DataFrame, hub_edges_df: DataFrame
) -> DataFrame:
    """Return the members of buckets with multiple stars. A node's `star` is its most central linked hub, or itself.

    Buckets of size two are skipped because their members have already been compared.
    """
    combined_df = members_df.unionByName(
        hub_edges_df.select("node", "other"), allowMissingColumns=True
    )
    node_window = Window.partitionBy("node")
    is_linked = F.array_contains(
        F.collect_list("other").over(node_window), F.col("hub")
    ) | (F.col("hub") == F.col("node"))
    star = F.when(F.col("linked"), F.struct("company", "hub")).otherwise(
        F.expr("struct(0L AS company, node AS hub)")
    )
    clustered_df = combined_df.withColumn("linked", is_linked).withColumn(
        "star", F.max(star).over(node_window)
    )
    candidates_df = clustered_df.filter("size > 2").select(
        "bucket", "size", "node", "star"
    )
    return materialize(
        filter_multi_cluster_buckets(candidates_df, "bucket"), "unsettled"
    )


def _join_pair_details(pairs_df: DataFrame, details_df: DataFrame) -> DataFrame:
    return splittable_join(
        splittable_join(pairs_df, details_df, ["node"]),
        alias_as_other(details_df),
        ["other"],
    )
