"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash needs only two: the first
permutes the set once, and the second is circularly shifted by one position per coordinate. A
shingle's values for all coordinates are therefore contiguous and can be read as a single slice.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from termloom.llm.batches import as_list, extend_hashes
from termloom.llm.ragged import lengths_to_offsets, concat_ranges

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings for near-duplicate detection.

    Two texts match if their shingle sets have a Jaccard similarity of at least ``percent`` percent.
    A signature has enough bands of ``band_rows`` coordinates that a pair exactly at this threshold
    shares no band with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError("percent must be in (0, 100] and miss_rate in (0, 1)")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")

    @property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def links(self, intersection_size, total_size):
        """Check the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words produces one
    shingle, and a text with no words produces none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(words.dictionary)), np.uint64
    )
    n_words = word_lists.value_lengths().to_numpy()

    # Zero-pad each text so that shingles never cross into the next and short texts fill a shingle.
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[words.indices.to_numpy()]
    hashes = _hash_parts(
        padded[offset : starts[-1] + offset] for offset in range(shingle_words)
    )

    counts = np.maximum(n_words - shingle_words + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    return [
        _sorted_unique(hashes[start : start + n])
        for start, n in zip(starts.tolist(), counts.tolist())
    ]


class CirculantMinHash:
    """Computes signatures of ``length`` coordinates from two permutations of ``2 ** slot_bits`` slots.

    Slot collisions inflate the estimated similarity of very large sets, which causes extra
    comparisons but no missed matches.
    """

    def __init__(self, length: int, slot_bits: int = 20, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.slots = 1 << slot_bits
        self.scatter, self.shifted = (
            rng.permutation(self.slots).astype("i4") for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.resize(self.shifted, self.slots + length - 1), length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Coordinate ``k`` is the minimum ``shifted[(scatter[slot] + k) % slots]`` over all shingles.
        """
        positions = self.scatter[shingles & (self.slots - 1)]
        min_hashes = np.full(self._shifts.shape[1], self.slots, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            values = self._shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes


def band_buckets(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Return an LSH bucket per signature and band by hashing the band's index and coordinates."""
    bands = signatures.astype(np.uint64).reshape(len(signatures), -1, band_rows)
    return _hash_parts(
        [np.arange(bands.shape[1], dtype=np.uint64), *bands.transpose(2, 0, 1)]
    )


def _hash_parts(parts) -> np.ndarray:
    hashes = 0
    for part in parts:
        hashes = extend_hashes(hashes, part)
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
