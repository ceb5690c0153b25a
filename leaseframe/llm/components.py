"""Connected components of linked documents, optimized for graphs that are already mostly star-shaped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.operators.joins import splittable_join


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component, given edges (`node`, `other`).

    Edges are directed from the larger node to the smaller. In each iteration, a node attaches its other parents to its
    smallest parent and then points to its grandparent (pointer jumping). Stars converge immediately and chains halve
    in length, so few iterations are needed; each one is materialized in the shared folder. To handle skew, high-degree
    nodes are pre-aggregated before the shuffle and split in the joins.
    """
    edges = links.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        lookups = parents.selectExpr(
            "parent AS node", "node AS asker", "true AS is_child"
        )
        lookups = lookups.union(edges.selectExpr("node", "root", "false"))
        resolved = splittable_join(lookups, parents, ["node"], "left").filter(
            "is_child OR asker <> parent"
        )
        edges = resolved.selectExpr(
            "asker AS node",
            "coalesce(parent, node) AS root",
            "parent IS NOT NULL AS moved",
        )
        edges = materialize(edges, "groups")
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
