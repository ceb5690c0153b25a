"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join partition across several tasks, but only if both sides are
shuffled for that join alone, and never on the nullable side of an outer join. These helpers structure joins to meet
those conditions. Spark still broadcasts small sides automatically, based on their size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
_IS_CHILD = "_is_child"
_ROWS_PER_SALT = 100


def splittable_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that AQE can split skewed keys, even if a side was just grouped or joined on the same keys.

    Adding the hash of the keys as a join key does not change the result, but it stops Spark from sharing a
    partitioning with the steps before and after the join. The keys must have the same types on both sides.
    """
    key_hash = F.hash(*keys)
    joined = left.withColumn(_KEY_HASH, key_hash).join(
        right.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how
    )
    return joined.drop(_KEY_HASH)


def semi_join(
    left: DataFrame, right: DataFrame, keys: list[str], early: bool = False
) -> DataFrame:
    """Return the rows of `left` whose keys occur in `right`. Keys may be skewed on both sides.

    With `early`, the join is expressed as a filter, which Spark pushes below an upstream aggregation or `distinct`.
    This helps when that step removes few rows. The key hash keeps the join splittable, as in `splittable_join`.
    """
    right_keys = right.select(*keys).distinct()
    if early:
        return left.filter(
            F.struct(*keys, F.hash(*keys)).isin(right_keys.select(*keys, F.hash(*keys)))
        )
    return splittable_join(left, right_keys, keys, "semi")


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of `left` with no match in `right`, including null keys. Keys may be skewed on both sides."""
    return splittable_join(left, right.select(*keys).distinct(), keys, "anti")


def pad_missing_keys(
    children: DataFrame,
    keys: list[str],
    expected: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return `children` plus a null-padded row for each key of `expected` that has no child.

    An inner join to the result is equivalent to a left join to `children`, but can be split when one parent has very
    many children. Keys must be unique in `expected`. `existing` is an optional, cheaper source of the children's keys.
    """
    child_keys = (children if existing is None else existing).select(*keys).distinct()
    return children.unionByName(
        expected.select(*keys).join(child_keys, keys, "anti"), allowMissingColumns=True
    )


def join_children(
    parents: DataFrame,
    children: DataFrame,
    keys: list[str],
    childless: Column,
    all_keys: DataFrame,
) -> DataFrame:
    """Left-join parents to children. Cheaper than `pad_missing_keys` when a `childless` predicate is available.

    `all_keys` must list every parent key once. Each key gets a null-padded child, kept only for childless parents.
    """
    flagged = children.withColumn(_IS_CHILD, F.lit(True))
    padded = flagged.unionByName(all_keys.select(*keys), allowMissingColumns=True)
    return (
        splittable_join(padded, parents, keys)
        .filter(F.col(_IS_CHILD) | childless)
        .drop(_IS_CHILD)
    )


def salt_for_row(row_hash: Column, row_count: Column) -> Column:
    """Return the salt for a row whose key has `row_count` rows, for use in a join that fans out.

    Such a join can produce a huge output from a small input, which AQE cannot detect. One side is therefore salted by
    hash, the other is replicated with `explode_salts`, and the salt becomes part of the join key.
    """
    return F.pmod(row_hash, _max_salt(row_count) + 1)


def explode_salts(row_count: Column) -> Column:
    """Generate one row per salt of a key with `row_count` rows on the other side. Zero or null yields one salt."""
    return F.explode(F.sequence(F.lit(0), _max_salt(row_count)))


def _max_salt(row_count: Column) -> Column:
    return F.floor(F.coalesce(row_count, F.lit(0)) / _ROWS_PER_SALT)
