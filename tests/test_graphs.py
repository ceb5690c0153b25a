"""Test chain roots and connected components of arbitrary depth against brute-force results."""

from random import Random

from leaseframe.operators.graphs import find_chain_roots, connected_components
from tests.building import create_df
from tests.comparing import values

EDGE_SCHEMA = "node bigint, neighbor bigint"


def test_find_chain_roots_resolves_every_node_in_a_forest(spark):
    rng = Random(4)
    parents = {node: node - 1 for node in range(1, 150)}
    parents |= {node: rng.randrange(200, node) for node in range(205, 400)}

    def find_root_and_distance(node: int) -> tuple[int, int]:
        distance = 0
        while node in parents:
            node, distance = parents[node], distance + 1
        return node, distance

    roots_df = find_chain_roots(
        create_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert sorted(values(roots_df, "node", "root", "distance")) == [
        (node, *find_root_and_distance(node)) for node in parents
    ]


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    rng = Random(5)
    edges = [(node, node + 1) for node in range(120)] + [
        (500, node) for node in range(501, 700)
    ]
    edges += [
        (rng.randrange(1000, 1150), rng.randrange(1000, 1150)) for _ in range(110)
    ]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for node, neighbor in edges:
        merged = component_by_node[node] | component_by_node[neighbor]
        component_by_node.update(dict.fromkeys(merged, merged))

    labels = values(
        connected_components(create_df(spark, EDGE_SCHEMA, edges * 2)),
        "node",
        "component",
    )
    assert sorted(node for node, _ in labels) == sorted(component_by_node)
    assert all(component in component_by_node[node] for node, component in labels)
    assert len({component for _, component in labels}) == len(
        set(component_by_node.values())
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(create_df(spark, EDGE_SCHEMA, [])).isEmpty()
    assert find_chain_roots(
        create_df(spark, "node bigint, parent bigint", [])
    ).isEmpty()
