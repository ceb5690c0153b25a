"""Lossless candidate pair generation for very large groups of similar sets, such as pages built from one template.

These sets have no rare elements to filter on, so each is encoded as its *differences*: the shingles that it adds to or
omits from the consensus of its group (`crowd`). The encoding preserves the symmetric difference between any two sets,
whatever the consensus is. A similar pair then either has so few differences that both sets also match the group's most
typical member, or shares one of its rarest differences (prefix filtering; Xiao et al., 2008). The join on those
differences applies a bitmap filter (Sandes et al., 2020) to prune pairs that cannot reach the threshold, which keeps
the number of candidates close to the number of true matches.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.operators.joins import splittable_join

_CONSENSUS_SAMPLE_SIZE = 31
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(8)]


def find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs (`node`, `other`) whose Jaccard similarity may reach `threshold`.

    `members` has the columns `crowd`, `node`, `star` and `shingles`. Provided that the nodes of each cluster (`star`)
    are already connected, the matching candidates yield the same connected components as all matches within groups.
    """
    diff_coeff = threshold.denominator + threshold.numerator
    size_coeff = threshold.denominator - threshold.numerator
    # Two sets match if 2 * diff_coeff * (number of common differences) is at least the sum of their `need` values.
    encoded = splittable_join(
        members, _compute_consensus_shingles(members), ["crowd"], "left"
    ).selectExpr(
        "crowd",
        "node",
        "star",
        "bigint(size(shingles)) AS size",
        "coalesce(concat(array_except(shingles, usual), array_except(usual, shingles)), shingles) AS differences",
        f"{diff_coeff}L * size(differences) - {size_coeff} * size AS need",
        f"size(differences) - {size_coeff} * size div {threshold.numerator} AS fewest_common",
    )
    encoded = materialize(encoded, "differences")
    representatives = encoded.groupBy("crowd").agg(
        F.min(F.struct("need", "node", "star")).alias("typical")
    )
    with_representative = splittable_join(
        encoded.select("crowd", "node", "star", "need"), representatives, ["crowd"]
    )
    matches = with_representative.filter(
        "need + typical.need <= 0 AND star <> typical.star"
    ).select("node", "typical.node")

    prefixes = materialize(_select_prefix_differences(encoded), "rare-differences")
    hamming_distance = " + ".join(
        f"bit_count({word} ^ other_{word})" for word in _BITMAP_COLUMNS
    )
    twice_max_overlap = (
        f"least(2 * rest, 2 * other_rest, shared + other_shared - ({hamming_distance}))"
    )
    candidates = build_cross_cluster_pairs(
        filter_multi_cluster_buckets(prefixes, "difference"), prefixes, "difference"
    )
    return (
        candidates.filter(f"{diff_coeff}L * {twice_max_overlap} >= need + other_need")
        .select("node", "other")
        .union(matches)
    )


def filter_multi_cluster_buckets(members: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` bucket spans multiple clusters, adding its most central cluster as `main_star`."""
    cluster_ranges = members.groupBy(key).agg(
        F.min("star").alias("least"), F.max("star").alias("main_star")
    )
    return splittable_join(
        members, cluster_ranges.filter("least <> main_star").drop("least"), [key]
    )


def build_cross_cluster_pairs(
    multi_cluster_members: DataFrame, members: DataFrame, key: str
) -> DataFrame:
    """Pair members that share a `key` but are in different clusters. Pairs within `main_star` are never generated."""
    others = alias_as_other(members).withColumnRenamed(f"other_{key}", key)
    return splittable_join(
        multi_cluster_members.filter("star <> main_star"), others, [key]
    ).filter("star < other_star")


def alias_as_other(df: DataFrame) -> DataFrame:
    """Rename columns for the right side of a self-join: `node` becomes `other` and the rest get an `other_` prefix."""
    return df.toDF(
        *("other" if name == "node" else f"other_{name}" for name in df.columns)
    )


def _compute_consensus_shingles(members: DataFrame) -> DataFrame:
    """Return each group's majority shingles (`usual`) from a sample. Sampling affects performance, never matches."""
    sample_buckets = members.groupBy(
        "crowd", F.pmod(F.xxhash64("node"), _CONSENSUS_SAMPLE_SIZE)
    )
    sample = sample_buckets.agg(
        F.min_by("shingles", F.xxhash64("node")).alias("shingles")
    )
    with_sample_size = sample.withColumn(
        "voters", F.count("*").over(Window.partitionBy("crowd"))
    )
    exploded = with_sample_size.select(
        "crowd", "voters", F.explode("shingles").alias("shingle")
    )
    grouped = exploded.groupBy("crowd", "voters", "shingle")
    return (
        grouped.count()
        .filter("2 * count > voters")
        .groupBy("crowd")
        .agg(F.collect_list("shingle").alias("usual"))
    )


def _select_prefix_differences(encoded: DataFrame) -> DataFrame:
    """Return each member's prefix: every `difference` that could be the rarest one it shares with a matching member.

    `rest` counts this difference and the member's more frequent ones. `shared` counts the member's differences that
    also occur in another member, and the bitmap encodes those.
    """
    exploded = encoded.withColumn("difference", F.explode("differences")).select(
        "node",
        "star",
        "need",
        "fewest_common",
        "crowd",
        F.xxhash64("crowd", "difference").alias("difference"),
    )
    counts = (
        exploded.groupBy("difference")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    member_window = Window.partitionBy("crowd", "node")
    bitmap = {
        name: F.expr(
            f"bit_xor(if(pmod(difference, {len(_BITMAP_COLUMNS)}) = {word}, shiftleft(1L, hash(difference)), 0))"
        )
        for word, name in enumerate(_BITMAP_COLUMNS)
    }
    window_cols = {
        name: agg.over(member_window)
        for name, agg in (bitmap | {"shared": F.count("*")}).items()
    }
    window_cols["rest"] = F.row_number().over(
        member_window.orderBy(F.desc("holders"), "difference")
    )
    ranked = splittable_join(exploded, counts, ["difference"]).withColumns(window_cols)
    return ranked.filter("rest >= fewest_common").drop(
        "holders", "fewest_common", "crowd"
    )
