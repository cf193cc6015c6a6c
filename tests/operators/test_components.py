from collections import defaultdict
from random import Random

import pytest

from cdcmart.operators.components import connected_components


def compute_reference_components(edges):
    component_by_node = {}
    for graph, a, b in edges:
        merged = component_by_node.get(
            (graph, a), {(graph, a)}
        ) | component_by_node.get((graph, b), {(graph, b)})
        component_by_node |= dict.fromkeys(merged, merged)
    return {frozenset(nodes) for nodes in component_by_node.values()}


@pytest.mark.parametrize(
    "max_task_edges", [10_000, 20], ids=["within tasks", "by contraction"]
)
def test_connected_components_match_reference_implementation(spark, max_task_edges):
    rng = Random(1)
    edges = [("chain", str(i), str(i + 1)) for i in range(300)]
    edges += [("star", "hub", str(i)) for i in range(100)] * 2
    edges += [
        ("random", str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(140)
    ]
    edges += [("loop", "1", "1")]

    labels_df = connected_components(
        spark.createDataFrame(edges, "graph string, a string, b string"), max_task_edges
    )
    nodes_by_component = defaultdict(set)
    for graph, node, component in labels_df.collect():
        nodes_by_component[graph, component].add((graph, node))
    assert {
        frozenset(nodes) for nodes in nodes_by_component.values()
    } == compute_reference_components(edges)
