"""Find connected components by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.runtime.joins import Measured, lookup, measure
from studyloom.runtime.lineage import Scratch, pin_as_table

_EDGE_COLUMNS = ("node", "other")

# Two passes with the same node ordering contract any star graph, whichever node sorts first.
_PASSES_PER_ORDER = 2


def _build_star_edges(links: DataFrame, key: Sequence[str]) -> DataFrame:
    """Connect each node to the smallest node that shares its key, avoiding all-pairs edges."""
    node = F.col("node")
    node_ranges = links.groupBy(*key).agg(
        F.min(node).alias("other"), F.max(node).alias("largest")
    )
    hubs = node_ranges.where(F.col("other") != F.col("largest")).drop("largest")
    return lookup(links, hubs, key, spread_by=["node"]).select(*_EDGE_COLUMNS)


def _relabel(
    df: DataFrame, column: str, node_mapping: Measured, spread_by: str
) -> DataFrame:
    """Replace the nodes in `column` with the nodes they were merged into."""
    targets = node_mapping.select(
        F.col("node").alias(column), F.col("other").alias("target")
    )
    joined = lookup(df, targets, [column], spread_by=[spread_by], how="left")
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def _node_sort_key(endpoint: str, n_passes: int) -> Column:
    """Return the node sort key for a pass: natural order at first, then a reseeded hash."""
    seed = n_passes // _PASSES_PER_ORDER
    node_hash = F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0)
    return F.struct(node_hash.alias("place"), F.col(endpoint).alias("end"))


def _contract_graph(edges: DataFrame, n_passes: int) -> tuple[Measured, Measured]:
    """Merge each node into the node with the lowest sort key among itself and its neighbours.

    A new random ordering shrinks any graph, even a chain, by a constant factor in expectation
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    min_sort_key = F.least(
        *(_node_sort_key(endpoint, n_passes) for endpoint in _EDGE_COLUMNS)
    )
    candidates = edges.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), min_sort_key.alias("offer")
    )
    node_mapping = measure(
        candidates.groupBy("node").agg(F.min("offer")["end"].alias("other")),
        pin_as_table,
    )
    relabelled = _relabel(
        _relabel(edges, "node", node_mapping, "other"), "other", node_mapping, "node"
    )
    remaining_edges = relabelled.where("node != other").select(
        F.greatest(*_EDGE_COLUMNS).alias("node"), F.least(*_EDGE_COLUMNS).alias("other")
    )
    return node_mapping, measure(remaining_edges.distinct(), pin_as_table)


def find_connected_components(edges: DataFrame) -> Measured:
    """Return `node` and `component` for every node that is connected to another.

    Edges are undirected pairs of `node` and `other`; self-loops and edges with a null endpoint are
    ignored. A component's ID is one of its nodes, not necessarily the smallest.
    """
    with Scratch(edges.sparkSession) as scratch:
        remaining_edges = measure(
            edges.select(*_EDGE_COLUMNS).where("node != other"), pin_as_table
        )
        history = []
        while remaining_edges.n_rows:
            node_mapping, remaining_edges = _contract_graph(
                remaining_edges.frame, len(history)
            )
            history.append(node_mapping)
            scratch.keep_only(
                remaining_edges.frame, *(node_mapping.frame for node_mapping in history)
            )
        labels = history.pop() if history else remaining_edges
        for node_mapping in reversed(history):
            labels = measure(
                _relabel(node_mapping.frame, "other", labels, "node"), pin_as_table
            )
        scratch.keep_only(labels.frame)
    return labels.select("node", F.col("other").alias("component"))


def with_component(links: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `component` to rows of `node` and `key`. Nodes that share a key share a component."""
    labels = find_connected_components(_build_star_edges(links, key))
    labelled = lookup(links, labels, ["node"], spread_by=key, how="left")
    return labelled.select(
        *links.columns, F.coalesce("component", "node").alias("component")
    )
