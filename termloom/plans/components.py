"""Connected components in a logarithmic number of passes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import LookupTable, join_lookup
from termloom.plans.scratch import stage

EDGE_SCHEMA = "node long, parent long"

_MAX_EDGES_IN_MEMORY = 1 << 20


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    max_edges_in_memory: int = _MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Return ``(node, component)`` per edge endpoint, labelling components by minimum node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Edges always point from a node to a parent with a lower id. Each
    task contracts its partition to stars, then every edge is redirected to its parent's minimum
    parent. Edges are partitioned by their higher endpoint to avoid skew at a giant component's root.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        return contract_to_stars(edge_batches, max_edges_in_memory)

    edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        stars = stage(partitioned.mapInArrow(reduce_partition, EDGE_SCHEMA))
        edges_by_node = stars.unionByName(
            stars.selectExpr("parent AS node", "parent")
        ).groupBy("node")
        nodes = edges_by_node.agg(
            F.min("parent").alias("component"), F.max("parent").alias("highest")
        )
        if nodes.filter("component != highest").isEmpty():
            return nodes.drop("highest")
        min_parents = LookupTable(
            nodes.selectExpr("node AS parent", "component"), fits_broadcast=False
        )
        edges = join_lookup(stars, min_parents, "parent").selectExpr(
            "node", "component AS parent"
        )


def contract_to_stars(
    edge_batches: Iterable[np.ndarray], max_edges_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of 2 x n edge arrays to ``(node, parent)`` edges, preserving connectivity.

    Each buffer starts with the last edge of the previous one. If edges are sorted by their first
    endpoint, all parents of a node are therefore connected to each other, even across buffers.
    """
    buffer, n_buffered = [], 0
    for batch in edge_batches:
        if n_buffered >= max_edges_in_memory:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [buffer[-1][:, -1:]], 0
        buffer.append(batch)
        n_buffered += batch.shape[1]
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the minimum node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots][is_leaf]})
