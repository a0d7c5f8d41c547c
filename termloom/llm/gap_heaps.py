"""Per-cluster heaps that let k-means skip most distance computations (Hamerly and Drake, 2015).

A vector's gap is a lower bound on its distance to any other centroid minus an upper bound on the
distance to its assigned centroid. While the gap is positive, the vector cannot change clusters.
When centroids move, all gaps in a cluster shrink by the same amount, which is added to a cumulative
per-cluster ``drift`` instead of updating each gap. A heap entry stores the drift at which its
vector's gap expires.

Distances use fixed-point ticks. Gaps are rounded down and drifts up, so the bounds always hold.
"""

import heapq
import math

import numpy as np

MAX_BLOCK_SIZE = 1 << 14

_TICKS_PER_UNIT = 64
_INFINITE_GAP = 1 << 47
_MAX_EXACT_DOUBLE_INT = 1 << 53


def centroid_drift(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return each centroid's shift plus the largest shift of any other centroid, in ticks."""
    squared_shifts = [
        int(square) * _TICKS_PER_UNIT**2
        for square in ((after - before) ** 2).sum(axis=1)
    ]
    shifts = np.array(
        [math.isqrt(square - 1) + 1 if square else 0 for square in squared_shifts]
    )
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)


class GapHeaps:
    """Per-cluster min-heaps for one block of integer ``points``.

    Entries are encoded as ``expiry * MAX_BLOCK_SIZE + point_index``. Row ``c`` of ``totals`` holds
    the componentwise sum of the block's points in cluster ``c``, followed by their count.
    """

    def __init__(self, points: np.ndarray, heaps: list[list[int]], totals: np.ndarray):
        self.points = points
        self.heaps = heaps
        self.totals = totals

    @classmethod
    def scanned(cls, points: np.ndarray, centroids: np.ndarray) -> "GapHeaps":
        """Build the heaps by comparing every point with all initial ``centroids``."""
        k, dimension = centroids.shape
        block = cls(
            points, [[] for _ in range(k)], np.zeros((k, dimension + 1), np.int64)
        )
        block._rescan(np.arange(len(points)), centroids, np.zeros(k, np.int64))
        return block

    def advance(self, centroids: np.ndarray, drifts: np.ndarray) -> int:
        """Reassign points whose gaps expired under the cumulative ``drifts``; return their count."""
        expired = []
        for heap, total, limit in zip(
            self.heaps, self.totals, (drifts * MAX_BLOCK_SIZE).tolist()
        ):
            popped = []
            while heap and heap[0] < limit:
                popped.append(heapq.heappop(heap) % MAX_BLOCK_SIZE)
            total -= self._total(popped)
            expired += popped
        self._rescan(np.array(expired, np.int64), centroids, drifts)
        return len(expired)

    def clusters(self) -> np.ndarray:
        """Return each point's cluster assignment, given by the heap that contains it."""
        clusters = np.empty(len(self.points), np.int32)
        for cluster, heap in enumerate(self.heaps):
            clusters[np.array(heap, np.int64) % MAX_BLOCK_SIZE] = cluster
        return clusters

    def _rescan(
        self, indices: np.ndarray, centroids: np.ndarray, drifts: np.ndarray
    ) -> None:
        sq_distances = _squared_distances(
            self.points[indices].astype(np.int64), centroids
        )
        nearest = sq_distances.argmin(axis=1)
        gaps = _INFINITE_GAP
        if len(centroids) > 1:
            upper, lower = np.sqrt(np.partition(sq_distances, 1, axis=1)[:, :2]).T
            # Subtract one tick to absorb rounding error and ensure ties are always rescanned.
            gaps = ((lower - upper) * _TICKS_PER_UNIT).astype(np.int64) - 1
        entries = (gaps + drifts[nearest]) * MAX_BLOCK_SIZE + indices
        for cluster in np.unique(nearest):
            in_cluster = nearest == cluster
            self.totals[cluster] += self._total(indices[in_cluster])
            for entry in entries[in_cluster].tolist():
                heapq.heappush(self.heaps[cluster], entry)

    def _total(self, indices: np.ndarray | list[int]) -> np.ndarray:
        return np.append(self.points[indices].sum(axis=0, dtype=np.int64), len(indices))


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute exact squared distances, using the much faster float matmul when it is lossless."""
    point_sq_norms = (points**2).sum(axis=1)
    centroid_sq_norms = (centroids**2).sum(axis=1)
    dtype = (
        np.float64
        if max(point_sq_norms.max(initial=0), centroid_sq_norms.max())
        < _MAX_EXACT_DOUBLE_INT
        else np.int64
    )
    products = (points.astype(dtype) @ centroids.astype(dtype).T).astype(np.int64)
    return point_sq_norms[:, np.newaxis] + centroid_sq_norms - 2 * products
