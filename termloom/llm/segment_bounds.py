"""Bounds on inner products from the mean and standard deviation of each vector segment.

Over a segment of length n, an inner product is n times the product of the two means, plus the inner
product of the mean-centred residuals. By the Cauchy-Schwarz inequality, the absolute value of the
residual term is at most n times the product of the standard deviations. Shorter segments give
tighter bounds but cost more, so pairs are pruned level by level and only the remaining ones are
scored exactly.
"""

from typing import NamedTuple

import numpy as np

from termloom.llm.vectors import paired_inner_products

_MIN_SEGMENT_LENGTH = 2
_PARTS_PER_SEGMENT = 4

# Above this fraction of remaining pairs, one matrix product is cheaper than gathering the pairs.
_DENSE_THRESHOLD = 1 / 32


def segment_lengths(dimension: int) -> list[np.ndarray]:
    """Return segment lengths per level, coarsest first. Each level subdivides the previous one."""
    levels, length = [], _MIN_SEGMENT_LENGTH
    while length < dimension or not levels:
        levels.append(np.diff(np.arange(0, dimension, length), append=dimension))
        length *= _PARTS_PER_SEGMENT
    return levels[::-1]


def compute_segment_stats(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's segment means and standard deviations, concatenated across levels."""
    means, stds = [], []
    for lengths in segment_lengths(points.shape[1]):
        starts = np.cumsum(lengths) - lengths
        means.append(np.add.reduceat(points, starts, axis=1) / lengths)
        residuals = points - np.repeat(means[-1], lengths, axis=1)
        stds.append(np.sqrt(np.add.reduceat(residuals**2, starts, axis=1) / lengths))
    return np.hstack(means).astype(np.float32), np.hstack(stds).astype(np.float32)


class Summarised(NamedTuple):
    """Integer ``points`` with per-level factors for computing a bound's centre and radius."""

    points: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, points: np.ndarray, means: np.ndarray, stds: np.ndarray
    ) -> "Summarised":
        """Build an instance from the output of :func:`compute_segment_stats`."""
        # An extra factor widens every radius by more than the float32 rounding error.
        error = (points.shape[1] + 16) * np.finfo(np.float32).eps
        slack = np.sqrt(error) * np.linalg.norm(
            points.astype(float), axis=1, keepdims=True
        )
        levels, offset = [], 0
        for lengths in segment_lengths(points.shape[1]):
            level = slice(offset, offset + len(lengths))
            weights = np.sqrt(lengths)
            factors = means[:, level] * weights, np.hstack(
                [stds[:, level] * weights, slack]
            )
            levels.append(tuple(factor.astype(np.float32) for factor in factors))
            offset = level.stop
        return cls(points.astype(np.int64), levels)

    def part(self, rows: slice) -> "Summarised":
        """Return the points and factors for the slice ``rows``."""
        return Summarised(
            self.points[rows], [(a[rows], b[rows]) for a, b in self.levels]
        )


def score_pairs_within_bounds(
    anchors: Summarised,
    rows: Summarised,
    mask: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, row and exact score of each pair in ``mask`` that the bounds cannot prune.

    This includes every such pair that scores within its anchor's ``[lower, upper]`` range.
    """
    # Rounding is monotonic, so a float32 bound that reaches a limit still does after the cast.
    lower = lower.astype(np.float32)
    upper = upper.astype(np.float32)
    levels = list(zip(anchors.levels, rows.levels))
    while levels and np.count_nonzero(mask) > _DENSE_THRESHOLD * mask.size:
        centre, radius = (left @ right.T for left, right in zip(*levels.pop(0)))
        mask = mask & _bounds_overlap(
            centre, radius, lower[:, np.newaxis], upper[:, np.newaxis]
        )

    pairs = np.divmod(np.flatnonzero(mask), mask.shape[1])
    for level in levels:
        centre, radius = (
            paired_inner_products(*factors, pairs) for factors in zip(*level)
        )
        overlaps = _bounds_overlap(centre, radius, lower[pairs[0]], upper[pairs[0]])
        pairs = pairs[0][overlaps], pairs[1][overlaps]
    return *pairs, paired_inner_products(anchors.points, rows.points, pairs)


def _bounds_overlap(
    centre: np.ndarray, radius: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    return (centre + radius >= lower) & (centre - radius <= upper)
