"""Batched construction and search of the proximity graph for one shard of vectors.

Construction follows Subramanya et al. (2019): a greedy search finds candidate neighbours for a new
point, and robust pruning keeps those that lie in different directions. To support inner product
search, the graph is built on the vectors inverted in the unit sphere (Zhou et al., 2019), which has
no effect if they have equal norms.

``edges`` has a row of neighbours for each point, padded with -1.
"""

from dataclasses import dataclass

import numpy as np

from termloom.llm.ragged import lengths_to_parent_indices, concat_ranges

_NUM_ENTRY_POINTS = 32
_BATCH_SIZE = 256
_CACHE_BATCH_SIZE = 16
_STRIDE = 4

# A beam entry packs the cost, point id and expanded flag into one integer that sorts by cost.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Pruning keeps at most ``degree`` edges per point; up to 50% more may accumulate afterwards.
    An edge is dropped if a selected neighbour is ``alpha`` times closer to its destination than
    the source is. Candidate edges come from a beam search of width ``build_beam``.
    """

    degree: int = 32
    alpha: float = 1.2
    build_beam: int = 64


def build_graph(
    vectors: np.ndarray, config: GraphConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct, non-zero ``vectors``.

    Return its ``edges`` and a set of entry points from which every point is reachable.
    """
    directions, norms = _directions_and_norms(vectors)
    points = directions / norms[:, np.newaxis]
    # Inner products with a target augmented by -1 rank the points by distance from the target.
    augmented = np.column_stack([points, (points**2).sum(axis=1) / 2])
    by_norm_desc = np.argsort(-norms, kind="stable")
    entry_ids = by_norm_desc[:_NUM_ENTRY_POINTS]
    other_ids = by_norm_desc[_NUM_ENTRY_POINTS:]
    order = np.append(entry_ids, np.random.default_rng(0).permutation(other_ids))

    edges = np.full((len(points), config.degree * 3 // 2), -1, np.int32)
    num_added = 1
    while num_added < len(order):
        new_ids = order[num_added : num_added + min(num_added // 2 + 1, _BATCH_SIZE)]
        targets = np.column_stack(
            [points[new_ids], np.full(len(new_ids), -1, np.float32)]
        )
        nearest = _beam_search(
            augmented, edges, entry_ids[:num_added], targets, config.build_beam
        )
        edges[new_ids, : config.degree] = robust_prune(points, new_ids, nearest, config)
        _add_reverse_edges(points, edges, new_ids, config)
        num_added += len(new_ids)
    return edges, np.append(entry_ids, _find_unreachable(edges, entry_ids))


def search_graph(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_ids: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the top ``width`` points found for each query, by descending inner product."""
    directions, norms = _directions_and_norms(vectors)
    points = directions * norms[:, np.newaxis]
    targets = _directions_and_norms(queries)[0]
    batches = (
        targets[i : i + _BATCH_SIZE] for i in range(0, len(targets), _BATCH_SIZE)
    )
    return np.vstack(
        [_beam_search(points, edges, entry_ids, batch, width) for batch in batches]
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select up to ``degree`` of each node's ``candidates``, nearest first, in diverse directions.

    Candidates closer to the node than to any selected neighbour take priority. Those that pass
    only with the ``alpha`` relaxation fill the remaining slots, so a tight cluster cannot displace
    the edges that lead out of it.
    """
    rows = np.arange(len(nodes))
    deltas = points[candidates] - points[nodes, np.newaxis]
    products = deltas @ deltas.transpose(0, 2, 1)
    node_dist = np.where(candidates < 0, np.inf, products.diagonal(axis1=1, axis2=2))
    rank = node_dist.argsort(axis=1).argsort(axis=1)
    min_dist = np.where(candidates < 0, -np.inf, np.inf).astype(np.float32)

    selected = np.full((len(nodes), config.degree), -1, np.int32)
    for slot in selected.T:
        eligible = config.alpha**2 * min_dist > node_dist
        best = (
            rank + rank.shape[1] * ((min_dist <= node_dist) + 2 * ~eligible)
        ).argmin(axis=1)
        slot[:] = np.where(eligible[rows, best], candidates[rows, best], -1)
        dist_to_best = (
            node_dist + node_dist[rows, best, np.newaxis] - 2 * products[rows, best]
        )
        np.minimum(
            min_dist,
            dist_to_best,
            out=min_dist,
            where=rank > rank[rows, best, np.newaxis],
        )
        min_dist[rows, best] = -np.inf
    return selected


def _directions_and_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and norms relative to the median, clipped so squares fit in float32."""
    scales = np.abs(vectors).max(axis=1)
    scaled = vectors / scales[:, np.newaxis]
    norms = np.linalg.norm(scaled, axis=1)
    log_norms = np.log(scales) + np.log(norms)
    relative_norms = np.exp((log_norms - np.median(log_norms)).clip(-30, 30))
    return (scaled / norms[:, np.newaxis]).astype(np.float32), relative_norms.astype(
        np.float32
    )


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_ids: np.ndarray,
    targets: np.ndarray,
    width: int,
) -> np.ndarray:
    """Expand each target's best points, a few at a time, until its top ``width`` are expanded."""
    visited = np.zeros((len(targets), len(points) + 1), bool)
    visited[:, entry_ids] = visited[:, -1] = True
    seeds = np.sort(
        _encode_beam_entries(targets @ points[entry_ids].T, entry_ids), axis=1
    )[:, :width]
    beam = np.full((len(targets), width), _EMPTY_SLOT)
    beam[:, : seeds.shape[1]] = seeds

    while len(rows := np.flatnonzero(~(beam & 1).all(axis=1))):
        active, offsets = beam[rows], rows * visited.shape[1]
        neighbours = [
            _expand_best(active, edges, visited.ravel(), offsets)
            for _ in range(_STRIDE)
        ]
        # Sorting moves unvisited points to the end, so only those columns need to be scored.
        neighbours = np.sort(np.hstack(neighbours), axis=1)
        neighbours = neighbours[:, np.count_nonzero(neighbours.max(axis=0) < 0) :]
        scored = _encode_beam_entries(
            _inner_products(points, neighbours, targets[rows]), neighbours
        )
        scored[neighbours < 0] = _EMPTY_SLOT
        beam[rows] = np.sort(np.hstack([active, scored]), axis=1)[:, :width]
    return np.where(beam == _EMPTY_SLOT, -1, _decode_point_ids(beam))


def _expand_best(
    beam: np.ndarray, edges: np.ndarray, visited: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Expand each row's best unexpanded point and return its neighbours, -1 where ``visited``."""
    best = np.arange(len(beam)), (beam & 1).argmin(axis=1)
    beam[best] |= 1
    neighbours = edges.take(_decode_point_ids(beam[best]), axis=0)
    flat_indices = neighbours + offsets[:, np.newaxis]
    already_visited = visited.take(flat_indices)
    visited[flat_indices] = True
    return neighbours | -already_visited.view(np.int8)


def _inner_products(
    points: np.ndarray, ids: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Score each target against its points in ``ids``, in small batches for cache locality."""
    batches = (
        slice(i, i + _CACHE_BATCH_SIZE)
        for i in range(0, len(targets), _CACHE_BATCH_SIZE)
    )
    products = [
        points.take(ids[batch], axis=0) @ targets[batch, :, np.newaxis]
        for batch in batches
    ]
    return np.vstack(products)[:, :, 0]


def _encode_beam_entries(products: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    bits = (-products).view(np.int32)
    sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | point_ids << 1


def _decode_point_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFFFFFF) >> 1


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_ids: np.ndarray, config: GraphConfig
) -> None:
    """Add the reverse of each edge from ``new_ids``, pruning neighbour lists that overflow."""
    rows, slots = np.nonzero(edges[new_ids] >= 0)
    dst = edges[new_ids[rows], slots]
    nodes, counts = np.unique(dst, return_counts=True)
    degrees = (edges[nodes] >= 0).sum(axis=1)
    max_degree = edges.shape[1]
    padded = np.pad(
        edges[nodes], [(0, 0), (0, counts.max(initial=0))], constant_values=-1
    )
    padded[lengths_to_parent_indices(counts), concat_ranges(degrees, counts)] = new_ids[
        rows[dst.argsort()]
    ]

    totals = degrees + counts
    overflow_rows = np.flatnonzero(totals > max_degree)
    overflow_rows = overflow_rows[totals[overflow_rows].argsort()]
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        batch = overflow_rows[start : start + _BATCH_SIZE]
        selected = robust_prune(
            points, nodes[batch], padded[batch, : totals[batch].max()], config
        )
        padded[batch] = -1
        padded[batch, : config.degree] = selected
    edges[nodes] = padded[:, :max_degree]


def _find_unreachable(edges: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(edges) + 1, bool)
    visited[-1], frontier = True, entry_ids
    while len(frontier):
        visited[frontier] = True
        neighbours = edges[frontier]
        frontier = np.unique(neighbours[~visited[neighbours]])
    return np.flatnonzero(~visited)
