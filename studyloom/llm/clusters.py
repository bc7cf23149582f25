"""Graph clustering: union-find within each task, then connected components across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.graph import find_connected_components
from studyloom.runtime.joins import lookup
from studyloom.runtime.lineage import pin_as_table


class UnionFind:
    """Disjoint-set forest over a task's `n_nodes` nodes. Its size is independent of edge count."""

    def __init__(self, n_nodes: int):
        self.roots = np.arange(n_nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each node pair, attaching the larger root to the smaller and compressing paths."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def connected_components(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each `node` that has an edge with its `component_id`, the component's smallest `id`.

    `edges` has columns `node` and `other`; `ids` maps `node` to `id`, with one row per node.
    """
    members = pin_as_table(find_connected_components(edges).frame.join(ids, "node"))
    component_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return lookup(members, component_ids, ["component"], spread_by=["node"]).select(
        "node", "component_id"
    )
