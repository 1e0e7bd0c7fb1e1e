"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
On average this removes a constant fraction of the nodes, regardless of graph diameter. Once the
edge count fits in one task, the rest is solved locally to avoid the last, nearly empty iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from riskloom.operators.joins import lookup_join
from riskloom.sizing import TASK_ROWS
from riskloom.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by an edge ``(a, b)``.

    Nodes are integers. Each component is identified by an arbitrary one of its nodes.
    """
    edges = _deduplicate_edges(edges)
    merge_history = []
    while not merge_history or edges.count() > TASK_ROWS.of(edges.sparkSession):
        merges = materialize(_compute_node_merges(edges, seed=len(merge_history)))
        edges = _deduplicate_edges(_relabel(_relabel(edges, "a", merges), "b", merges))
        merge_history.append(merges)
    components = edges.coalesce(1).mapInArrow(
        _compute_local_components, "node bigint, component bigint"
    )
    for merges in reversed(merge_history):
        components = _relabel(merges, "component", materialize(components))
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    a = col("a").cast("bigint")
    b = col("b").cast("bigint")
    canonical_edges = edges.filter(a != b).select(
        least(a, b).alias("a"), greatest(a, b).alias("b")
    )
    return materialize(canonical_edges.distinct())


def _compute_node_merges(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    joined = lookup_join(df, mapping, [column])
    return joined.withColumn(column, coalesce("_merged", column)).select(*df.columns)


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find components in memory using vectorised union-find with path compression."""
    chunks = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not chunks:
        return
    nodes, index = np.unique(np.hstack(chunks), return_inverse=True)
    endpoints = index.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
