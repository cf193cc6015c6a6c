"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cdcmart.functions.columns import alias_columns
from cdcmart.session import ship_package
from cdcmart.sinks.scratch import materialize

# Maximum number of edges in a graph that a single task labels in memory.
MAX_TASK_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label every node in `edges` (`graph`, `a`, `b`) with its component's representative node.

    The result has the columns `graph`, `node` and `component`. Each iteration contracts neighbouring nodes
    using only aggregations and joins, which shrinks even a path graph by a constant fraction. Iteration continues
    until every graph has at most `max_task_edges` edges, whatever its initial size; each is then labelled in memory.
    """
    contractions = []
    edges = materialize(edges.distinct(), "edges")
    while (
        not edges.groupBy("graph")
        .count()
        .where(col("count") > max_task_edges)
        .isEmpty()
    ):
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions)), "leaders"
        )
        edges = materialize(_contract_edges(edges, representatives), "edges")
        contractions.append(representatives)

    labels = _label_small_graphs(edges)
    for representatives in reversed(contractions):
        joined = representatives.join(
            labels.withColumnRenamed("node", "leader"), ["graph", "leader"], "left"
        )
        component = coalesce("component", "leader").alias("component")
        labels = materialize(joined.select("graph", "node", component), "labels")
    return labels


def component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's component, for an in-memory graph with edges `(src[i], dst[i])`."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    endpoints = (
        struct(*alias_columns(rank=xxhash64(endpoint, lit(seed)), node=endpoint))
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        "graph", *alias_columns(offer=least(*endpoints), node=explode(array("a", "b")))
    )
    return candidates.groupBy("graph", "node").agg(
        F.min("offer")["node"].alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            representatives.withColumnsRenamed(
                {"node": endpoint, "leader": f"new_{endpoint}"}
            ),
            ["graph", endpoint],
        )
    contracted_edges = edges.select(
        "graph", *alias_columns(a=least("new_a", "new_b"), b=greatest("new_a", "new_b"))
    )
    return contracted_edges.where(col("a") != col("b")).distinct()


def _label_small_graphs(edges: DataFrame) -> DataFrame:
    def label_components(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(pd.concat([edges_pdf["a"], edges_pdf["b"]]))
        roots = component_roots(*np.split(codes, 2), len(nodes))
        return pd.DataFrame(
            {
                "graph": edges_pdf["graph"].iloc[0],
                "node": nodes,
                "component": nodes[roots],
            }
        )

    ship_package(edges.sparkSession.sparkContext)
    return edges.groupBy("graph").applyInPandas(
        label_components, "graph string, node string, component string"
    )
