"""Burkhard-Keller trees (BK-trees) of 64-bit fingerprints, built and searched level by level.

A tree is stored as two arrays. ``nodes`` holds the fingerprints in breadth-first order.
``edges[i]`` points to node ``i + 1`` and is encoded as the parent's index times 65 plus the node's
Hamming distance from that parent. The edges are therefore sorted, and the children within a range
of distances are contiguous.
"""

from collections.abc import Iterator

import numpy as np

from termloom.llm.ragged import concat_ranges

_DISTANCES = 65
_PROBES_AT_ONCE = 256


def hamming(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of fingerprints."""
    return np.bitwise_count((first ^ second).view(np.uint64)).astype(np.int64)


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build ``(nodes, edges)`` as if inserting the distinct ``fingerprints`` one by one."""
    nodes = fingerprints[:1]
    pending = fingerprints[1:]
    edges = np.empty(0, np.int64)
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        edge_keys = parents * _DISTANCES + hamming(pending, nodes[parents])
        level_edges, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + inverse_idx, first_idx)
        nodes = np.append(nodes, pending[first_idx])
        edges = np.append(edges, level_edges)
        pending = np.delete(pending, first_idx)
    return nodes, edges


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield 2 x n arrays pairing each probe with every other fingerprint within ``radius`` bits.

    By the triangle inequality, a probe at distance ``d`` from a node can only match in the subtrees
    at distances ``d - radius`` to ``d + radius``, so all other subtrees are pruned.
    """
    for start in range(0, len(probes), _PROBES_AT_ONCE):
        active_probes = probes[start : start + _PROBES_AT_ONCE]
        node_idx = np.zeros(len(active_probes), np.int64)
        while len(active_probes):
            distance = hamming(active_probes, nodes[node_idx])
            is_match = (distance > 0) & (distance <= radius)
            if is_match.any():
                yield np.stack([active_probes[is_match], nodes[node_idx[is_match]]])
            min_edge = node_idx * _DISTANCES + np.maximum(distance - radius, 0)
            max_edge = node_idx * _DISTANCES + np.minimum(
                distance + radius, _DISTANCES - 1
            )
            first = np.searchsorted(edges, min_edge)
            n_children = np.searchsorted(edges, max_edge, side="right") - first
            active_probes = np.repeat(active_probes, n_children)
            node_idx = concat_ranges(first + 1, n_children)
