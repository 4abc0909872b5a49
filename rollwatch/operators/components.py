"""Connected components by iterative graph contraction.

In each step, every task finds the partial components in its partition of the edges and labels each with
its minimum-hash node. A node seen by several tasks links their partial components, and those links
form the next, smaller graph. Because the hash changes at every step, the graph shrinks at least as
fast as with randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): the expected number of
steps is logarithmic, even for a long path graph.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from rollwatch.settings import max_group_rows
from rollwatch.staging import stage_as_table


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(a, b)`` edge in both directions as ``(node, neighbour)``."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(a, b)`` edge list with the minimum node of its ``component``."""
    node_type = dict(edges.dtypes)["a"]
    edges_per_chunk = max_group_rows()
    labels_by_step = []

    def contract_partitions(partitioned_edges: DataFrame) -> DataFrame:
        merge = partial(
            _merge_partial_components,
            step=len(labels_by_step),
            edges_at_once=edges_per_chunk,
        )
        return stage_as_table(
            partitioned_edges.mapInPandas(merge, f"node {node_type}, piece {node_type}")
        )

    partitioned_edges = edges.select("a", "b")
    while True:
        partial_components = contract_partitions(partitioned_edges)
        representatives = partial_components.groupBy("node").agg(
            F.min("piece").alias("leader")
        )
        labels_by_step.append(representatives)

        cross_edges = partial_components.join(representatives, "node").where(
            col("piece") != col("leader")
        )
        edges = stage_as_table(
            cross_edges.select(
                col("leader").alias("a"), col("piece").alias("b")
            ).distinct()
        )
        if (edge_count := edges.count()) <= edges_per_chunk:
            break
        # Rebalancing co-locates a node's edges unless its degree is too high for one task.
        partitioned_edges = symmetrise_edges(edges).hint("rebalance", "node")

    labels = (
        contract_partitions(edges.coalesce(1)).withColumnRenamed("piece", "leader")
        if edge_count
        else labels_by_step.pop()
    )
    for step_labels in reversed(labels_by_step):
        final_labels = labels.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        labels = step_labels.join(final_labels, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    labels = stage_as_table(labels)
    component_ids = stage_as_table(
        labels.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return labels.join(component_ids, "leader").select("node", "component")


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the ``left`` and ``right`` node pairs and return each node's root, the minimum node in its component."""
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _merge_partial_components(
    batches: Iterable[pd.DataFrame], step: int, edges_at_once: int
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_at_once:
            yield _pieces(pd.concat(buffer), step)
            buffer = []
    if buffer:
        yield _pieces(pd.concat(buffer), step)


def _pieces(edges: pd.DataFrame, step: int) -> pd.DataFrame:
    """Label each node in ``edges`` with the minimum-hash node of its partial component."""
    endpoint_codes, nodes = pd.factorize(edges.to_numpy().ravel())
    hash_order = np.argsort(
        pd.util.hash_array(
            pd.util.hash_array(nodes, categorize=False) + np.uint64(step)
        )
    )
    left, right = np.argsort(hash_order)[endpoint_codes].reshape(-1, 2).T
    roots = union_roots(np.arange(len(nodes)), left, right)
    return pd.DataFrame({"node": nodes[hash_order], "piece": nodes[hash_order][roots]})
