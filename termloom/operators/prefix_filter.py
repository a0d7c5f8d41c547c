"""Per-task prefix filtering: find similar vectors that share one of the task's prefix terms."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

# Tolerance that protects the bounds below against floating-point error.
BOUND_SLACK = 1e-6

_PLACES_AT_ONCE = 1 << 17

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def min_shared_mass(min_cosine: float) -> float:
    """Return the squared weight a vector needs in its shared terms to reach ``min_cosine``."""
    return max(min_cosine**2 - BOUND_SLACK, 0.0)


class Tile:
    """A batch of unit vectors ``(doc_id, term_ids, weights, firsts, wide, tile)`` to search.

    Terms are ordered rarest first, and ``firsts`` holds the indices of the prefix terms assigned
    to this task. If the rows come from two tiles, only cross-tile pairs are considered. Candidates
    are generated and verified in bounded batches.
    """

    def __init__(self, rows: pa.RecordBatch, min_cosine: float):
        self._rows = rows
        self._least = min_cosine - BOUND_SLACK
        self._needed = min_shared_mass(min_cosine)
        self._sizes = rows["weights"].value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._owners = np.repeat(np.arange(len(rows)), self._sizes)
        terms = rows["term_ids"].flatten().dictionary_encode()
        self._terms = terms.indices.to_numpy().astype(np.int64)
        self._n_terms = len(terms)
        self._weights = rows["weights"].flatten().fill_null(0).to_numpy()
        self._firsts = np.repeat(
            self._starts, rows["firsts"].value_lengths().to_numpy()
        )
        self._firsts += rows["firsts"].flatten().to_numpy()
        self._wide = rows["wide"].to_numpy(zero_copy_only=False)[
            self._owners[self._firsts]
        ]

    def close_pairs(self) -> Iterator[pa.RecordBatch]:
        """Yield ``(a, b, cosine, n_shared)`` for similar pairs, possibly with duplicates.

        Only pairs whose first shared term is in ``firsts`` are included.
        """
        tiles = self._rows["tile"].to_numpy()
        cell_keys = self._owners * self._n_terms + self._terms
        single_tile = tiles.min() == tiles.max()
        order = np.argsort(cell_keys)
        cell_keys = cell_keys[order]
        cell_weights = self._weights[order]
        is_assigned = np.bincount(self._firsts, minlength=len(cell_keys)) > 0
        for a, b in chain(self._narrow_matches(), self._wide_matches()):
            valid = (a != b) & (single_tile | (tiles[a] != tiles[b]))
            a, b = np.divmod(np.unique(a[valid] * len(tiles) + b[valid]), len(tiles))
            a, b = np.where(self._sizes[a] <= self._sizes[b], (a, b), (b, a))
            for pair, entry in _expand_spans(self._starts[a], self._sizes[a]):
                probe_keys = b[pair] * self._n_terms + self._terms[entry]
                pos = np.searchsorted(cell_keys, probe_keys).clip(
                    max=len(cell_keys) - 1
                )
                shared = cell_keys[pos] == probe_keys
                pair, entry, pos = pair[shared], entry[shared], pos[shared]
                starts = np.flatnonzero(np.diff(pair, prepend=-1))
                cosines = np.add.reduceat(
                    self._weights[entry] * cell_weights[pos], starts
                )
                similar = (cosines >= self._least) & is_assigned[entry[starts]]
                ids = [
                    self._rows["doc_id"].take(side[pair[starts[similar]]])
                    for side in (a, b)
                ]
                metrics = [cosines[similar], np.diff(starts, append=len(pair))[similar]]
                yield pa.record_batch(ids + metrics, ["a", "b", "cosine", "n_shared"])

    def _narrow_matches(self) -> PairBatches:
        """Yield candidates matching on terms p and q that could be a similar pair's first two.

        p and q are the first two shared terms; q = p means that only p is shared.
        """
        squares = self._weights**2
        prefix = self._firsts[~self._wide]
        if not len(prefix):
            return
        cum_mass = np.cumsum(squares)
        ends = (self._starts + self._sizes)[self._owners]
        limits = cum_mass[ends[prefix] - 1] + squares[prefix] - self._needed
        stops = np.minimum(np.searchsorted(cum_mass, limits, "right") + 1, ends[prefix])
        starts = prefix + (squares[prefix] < self._needed)
        span_ids, q = map(
            np.concatenate, zip(*_expand_spans(starts, (stops - starts).clip(0)))
        )
        keys = self._terms[prefix[span_ids]] * self._n_terms + self._terms[q]
        order = np.argsort(keys, kind="stable")
        p, q = prefix[span_ids[order]], q[order]
        # The terms after q contribute at most the product of the two suffix norms.
        suffix_norms = np.sqrt(cum_mass[ends[q] - 1] - cum_mass[q])
        parts = [self._weights[p], self._weights[q] * (q > p), suffix_norms * (q > p)]
        row_ids = self._owners[p]
        for left, right in _pair_equal_keys(keys[order], True):
            is_candidate = (
                sum(part[left] * part[right] for part in parts) >= self._least
            )
            yield row_ids[left[is_candidate]], row_ids[right[is_candidate]]

    def _wide_matches(self) -> PairBatches:
        """Yield candidates pairing each wide vector with the vectors that share a prefix term."""
        order = np.lexsort((~self._wide, self._terms[self._firsts]))
        p = self._firsts[order]
        row_ids = self._owners[self._firsts[order]]
        preceding_mass = np.cumsum(self._weights**2) - self._weights**2
        suffix_mass = 1 - (preceding_mass[p] - preceding_mass[self._starts[row_ids]])
        maxima = np.maximum.reduceat(self._weights, self._starts)[row_ids]
        sums = np.add.reduceat(self._weights, self._starts)[row_ids]
        for left, right in _pair_equal_keys(self._terms[p], self._wide[order]):
            # The cosine is at most one vector's max weight times the sum of the other's weights.
            # This rules out most candidates that pair a long document with a short one.
            bound = np.minimum(maxima[left] * sums[right], maxima[right] * sums[left])
            is_candidate = (bound >= self._least) & (
                suffix_mass[left] * suffix_mass[right] >= self._needed
            )
            yield row_ids[left[is_candidate]], row_ids[right[is_candidate]]


def _pair_equal_keys(keys: np.ndarray, probe_mask: np.ndarray | bool) -> PairBatches:
    """Pair each index selected by ``probe_mask`` with all later equal keys in sorted ``keys``."""
    starts = np.arange(len(keys)) + 1
    return _expand_spans(
        starts, (np.searchsorted(keys, keys, "right") - starts) * probe_mask
    )


def _expand_spans(starts: np.ndarray, lengths: np.ndarray) -> PairBatches:
    """Yield (span index, element index) arrays in bounded batches, without splitting a span."""
    offsets = np.cumsum(lengths) - lengths
    batch_starts = np.flatnonzero(np.diff(offsets // _PLACES_AT_ONCE, prepend=-1))
    for first, last in pairwise([*batch_starts, len(starts)]):
        span_ids = np.repeat(np.arange(first, last), lengths[first:last])
        shifts = np.repeat(
            starts[first:last] - offsets[first:last], lengths[first:last]
        )
        yield span_ids, shifts + offsets[first] + np.arange(len(span_ids))
