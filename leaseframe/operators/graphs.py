"""Graph algorithms that converge in a logarithmic number of passes. Each pass is materialized to the shared folder."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseframe.folders import materialize
from leaseframe.operators.joins import splittable_join

_JUMPS_PER_PASS = 3


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Add each node's `root` and its `distance` in hops to acyclic edges (`node`, `parent`).

    Uses pointer jumping: each pass advances every node to its ancestor's known ancestor several times, which multiplies
    the distance covered.
    """
    paths = materialize(
        edges.selectExpr("*", "parent AS root", "1 AS distance", "true AS climbing"),
        "chains",
    )
    while not paths.filter("climbing").isEmpty():
        ancestors = paths.selectExpr(
            "node AS root", "root AS next_root", "distance AS further"
        )
        for _ in range(_JUMPS_PER_PASS):
            paths = paths.join(ancestors, "root", "left").selectExpr(
                "node",
                "parent",
                "coalesce(next_root, root) AS root",
                "distance + coalesce(further, 0) AS distance",
                "next_root IS NOT NULL AS climbing",
            )
        paths = materialize(paths, "chains")
    return paths.drop("climbing")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in undirected edges (`node`, `neighbor`) with its `component`, the ID of one of its members.

    Each pass contracts nodes into nearby ones, shrinking the graph by a constant factor. Labels are then propagated
    from the last, smallest pass back to the first.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        contracted = materialize(
            _contract_graph(edges, seed=len(mappings)), "components"
        )
        mappings.append(contracted.select("node", "component").distinct())
        edges = contracted.filter("component <> neighbor").selectExpr(
            "component AS node", "neighbor"
        )
    return reduce(_propagate_components, reversed(mappings))


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node with the `component` it merges into and the components of its neighbors.

    A node merges into its minimum neighbor or that node's minimum neighbor, whichever is smaller, so a star contracts in
    one pass. Nodes are ordered by a hash reseeded on each pass, because ordering by ID would barely shrink a long path.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node, neighbor), struct(neighbor AS node, node AS neighbor)))"
    )
    min_neighbors = symmetric_edges.groupBy("node").agg(
        F.expr(f"min_by(neighbor, xxhash64(neighbor, {seed})) AS first")
    )
    node_components = splittable_join(
        min_neighbors, min_neighbors.toDF("first", "second"), ["first"]
    ).selectExpr(
        "node",
        f"if(xxhash64(first, {seed}) < xxhash64(second, {seed}), first, second) AS component",
    )
    neighbor_components = splittable_join(
        symmetric_edges, node_components.toDF("neighbor", "beside"), ["neighbor"]
    )
    return splittable_join(
        neighbor_components.selectExpr("node", "beside AS neighbor").distinct(),
        node_components,
        ["node"],
    )


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    final_components = later.selectExpr("node AS component", "component AS final")
    joined = splittable_join(earlier, final_components, ["component"], "left")
    return joined.selectExpr("node", "coalesce(final, component) AS component")
