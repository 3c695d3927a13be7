"""Connected components of many separate graphs, any of which may be too large for one task.

Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), whose iteration count grows with the logarithm of a component's size.
Before each iteration, every task also contracts its local edges in bounded batches. Graphs that fit
in one batch converge immediately and are excluded from later iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwell.operators.joins import lookup_large
from meterwell.session import checkpoint_dataframe

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, batch_edges: int = 500_000) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Args:
        edges: Non-null columns `graph`, `node` and `parent`. Node ids are integers.
        batch_edges: Approximate number of edges a task contracts at a time.

    Returns the same columns, with one row per non-root node.
    """
    edges = edges.where("node != parent").selectExpr(
        "graph", "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    converged_edges = []
    while True:
        edges = checkpoint_dataframe(
            _contract_local_components(edges.distinct(), batch_edges)
        )
        unconverged_graphs = _find_unconverged_graphs(edges)
        if unconverged_graphs.isEmpty():
            return reduce(DataFrame.unionByName, converged_edges, edges)
        converged_edges.append(
            lookup_large(edges, unconverged_graphs, ["graph"], "left_anti")
        )
        edges = _small_star(
            _large_star(lookup_large(edges, unconverged_graphs, ["graph"], "left_semi"))
        )


def _find_unconverged_graphs(edges: DataFrame) -> DataFrame:
    """Return the graphs in which a node has multiple parents or is both a child and a parent."""
    return (
        edges.selectExpr(
            "graph", "stack(2, node, true, parent, false) AS (node, is_child)"
        )
        .groupBy("graph", "node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .select("graph")
        .distinct()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("graph", "node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reparent each node's children to its smallest parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_large(edges, grandparents, ["graph", "parent"]).selectExpr(
        "graph", "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    return lookup_large(edges, _get_min_parents(edges), ["graph", "node"]).selectExpr(
        "graph", "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _contract_local_components(edges: DataFrame, batch_edges: int) -> DataFrame:
    """Partition edges by graph and node range, then contract each batch's components into stars."""
    return (
        edges.repartition("graph", F.expr(f"node div {batch_edges}"))
        .sortWithinPartitions("graph", "node")
        .mapInPandas(partial(_contract_batches, batch_edges=batch_edges), edges.schema)
    )


def _contract_batches(
    frames: Iterator[pd.DataFrame], batch_edges: int
) -> Iterator[pd.DataFrame]:
    buffer = []
    for frame in frames:
        buffer.append(frame)
        if sum(map(len, buffer)) >= batch_edges:
            yield _compute_star_edges(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _compute_star_edges(pd.concat(buffer))


def _compute_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints = pd.DataFrame(
        {
            "graph": np.tile(edges["graph"], 2),
            "node": np.append(edges["node"], edges["parent"]),
        }
    )
    vertices = endpoints.groupby(["graph", "node"], sort=True)
    child, parent = np.split(vertices.ngroup().to_numpy(), 2)

    root = np.arange(vertices.ngroups)
    while (root[child] != root[parent]).any():
        endpoint_roots = np.stack([root[child], root[parent]])
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]

    stars = vertices.size().index.to_frame(index=False)
    stars["parent"] = stars["node"].to_numpy()[root]
    return stars[stars["node"] != stars["parent"]]
