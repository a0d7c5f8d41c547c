"""A gap-weighted subsequence kernel (Lodhi et al., 2002) that matches across word boundaries.

The kernel compares windows of one or more consecutive words. A window's features are its letter
subsequences, of any length, that start in its first word and end in its last. A subsequence may
have up to two deviations, each of which lowers its weight:

* skipping a letter, as "idiot" does in "idxiot";
* spanning multiple words, regardless of how many, as in "idi ot" and "i.d.i.o.t";
* starting or ending mid-word, as in "youidiot" (single-word windows only).

For subsequences shorter than four letters, spanning words is the only deviation allowed. From four
to ten letters, each extra letter doubles the weight, since short subsequences match by chance. The
kernel value of two windows is the sum of the products of their weights over shared subsequences.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np

from termloom.llm.letters import LetterSequences
from termloom.llm.memo import Memoized
from termloom.llm.ragged import lengths_to_parent_indices

MAX_DEVIATIONS = 2
MIN_FUZZY_LENGTH = 4
FULL_LENGTH = 10
SKIP_DECAY, GAP_DECAY, EDGE_DECAY = 0.8, 0.7, 0.7

_START_BATCH_SIZE = 1 << 16


@Memoized
def subsequences(window: str) -> Counter[str]:
    """Return the weighted subsequence features of a window of words separated by single spaces."""
    letters = window.replace(" ", "")
    spans_words = " " in window
    features = Counter()
    for start, end in combinations(range(len(letters) + 1), 2):
        n_midword_edges = (start > 0) + (end < len(letters))
        for n_skipped in range(MAX_DEVIATIONS - n_midword_edges + 1):
            if weight := _occurrence_weight(
                end - start - n_skipped, n_skipped, n_midword_edges, spans_words
            ):
                for skipped in combinations(range(start + 1, end - 1), n_skipped):
                    segments = zip([start - 1, *skipped], [*skipped, end])
                    features[
                        "".join(
                            letters[prev_skip + 1 : stop]
                            for prev_skip, stop in segments
                        )
                    ] += weight
    return features


def _occurrence_weight(
    length: int,
    n_skipped: int,
    n_midword_edges: np.ndarray | int,
    spans_words: np.ndarray | bool,
):
    """Return the weight of one subsequence occurrence, or zero if it has too many deviations."""
    deviation_budget = (MAX_DEVIATIONS - spans_words) * (length >= MIN_FUZZY_LENGTH)
    is_allowed = (n_skipped + n_midword_edges <= deviation_budget) & (
        n_midword_edges * spans_words == 0
    )
    length_weight = 2 ** max(min(length, FULL_LENGTH) - MIN_FUZZY_LENGTH, 0)
    return (
        is_allowed
        * length_weight
        * SKIP_DECAY**n_skipped
        * EDGE_DECAY**n_midword_edges
        * GAP_DECAY**spans_words
    )


class SubsequenceKernel:
    """Subsequence kernel between arbitrary windows and a fixed set of landmark windows."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self._holders = defaultdict(list)
        for landmark_id, landmark in enumerate(landmarks):
            for subsequence, weight in subsequences(landmark).items():
                self._holders[subsequence].append((landmark_id, weight))

    def matrix(self, windows: list[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per window and one column per landmark."""
        values = np.zeros((len(windows), len(self.landmarks)))
        for row, window in zip(values, windows):
            for subsequence, weight in subsequences(window).items():
                for landmark_id, landmark_weight in self._holders.get(subsequence, ()):
                    row[landmark_id] += weight * landmark_weight
        return values

    def nystrom_map(self) -> np.ndarray:
        """Return the inverse square root of the landmarks' Gram matrix.

        It projects kernel values to features whose inner products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.matrix(self.landmarks))
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def expansion(self, weights: np.ndarray) -> "Expansion":
        """Return a callable that sums a window's kernel values, scaled by landmark ``weights``."""
        index_entries = self._holders.items()
        return Expansion(
            {
                key: sum(weights[i] * value for i, value in postings)
                for key, postings in index_entries
            }
        )


class Expansion:
    """A weighted sum of subsequence features, vectorized over all windows in a batch of texts.

    The subsequences are stored in a trie, which is traversed from every letter position. A node is
    identified by the offset of its row in ``_children``, and node 0 means no match.
    """

    def __init__(self, coefficients: dict[str, float]):
        alphabet = sorted(set(map(ord, "".join(coefficients))))
        self._codes = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._codes[alphabet] = np.arange(1, len(alphabet) + 1)
        self._root = len(alphabet) + 1
        prefixes = {
            key[:end] for key in ["", *coefficients] for end in range(len(key) + 1)
        }
        nodes = {
            prefix: row * self._root
            for row, prefix in enumerate(sorted(prefixes, key=len), 1)
        }
        self._children = np.zeros((len(nodes) + 1) * self._root, np.int32)
        self._coefficients = np.zeros(len(nodes) + 1)
        for prefix in prefixes - {""}:
            self._children[nodes[prefix[:-1]] + self._codes[ord(prefix[-1])]] = nodes[
                prefix
            ]
            self._coefficients[nodes[prefix] // self._root] = coefficients.get(
                prefix, 0
            )
        self._lengths = set(map(len, coefficients))

    def __call__(
        self, letters: LetterSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first and last word indices and weighted sum of each window with a match."""
        codes = np.pad(
            self._codes.take(letters.points, mode="clip"), (0, MAX_DEVIATIONS + 1)
        )
        word_ids = lengths_to_parent_indices(np.diff(letters.offsets))
        max_span = max(self._lengths, default=0) + MAX_DEVIATIONS
        window_keys = [np.empty(0, int)]
        contributions = [np.empty(0)]
        for batch_start in range(0, len(word_ids), _START_BATCH_SIZE):
            starts = np.arange(
                batch_start, min(batch_start + _START_BATCH_SIZE, len(word_ids))
            )
            is_word_start = letters.offsets[word_ids[starts]] == starts
            for starts_midword, positions in enumerate(
                [starts[is_word_start], starts[~is_word_start]]
            ):
                for match_starts, length, n_skipped, values in self._walk(
                    codes, positions, MAX_DEVIATIONS - starts_midword
                ):
                    match_ends = match_starts + length + n_skipped
                    first_word = word_ids[match_starts]
                    last_word = word_ids[match_ends - 1]
                    n_midword_edges = starts_midword + (
                        match_ends < letters.offsets[last_word + 1]
                    )
                    values *= _occurrence_weight(
                        length, n_skipped, n_midword_edges, first_word < last_word
                    )
                    is_valid = (values != 0) & (
                        letters.texts[first_word] == letters.texts[last_word]
                    )
                    window_keys.append(
                        (first_word * max_span + last_word - first_word)[is_valid]
                    )
                    contributions.append(values[is_valid])
        window_keys, window_ids = np.unique(
            np.concatenate(window_keys), return_inverse=True
        )
        first_word, last_word_offset = np.divmod(window_keys, max_span)
        return (
            first_word,
            first_word + last_word_offset,
            np.bincount(window_ids, np.concatenate(contributions)),
        )

    def _walk(
        self, codes: np.ndarray, starts: np.ndarray, max_skips: int
    ) -> Iterator[tuple]:
        """Yield the start positions, length, skip count and coefficients of trie matches."""
        frontiers = {0: self._step(codes, starts, self._root)}
        length = 1
        while frontiers:
            next_frontiers = defaultdict(list)
            for n_skipped, (starts, nodes) in frontiers.items():
                if length in self._lengths:
                    values = self._coefficients.take(nodes // self._root)
                    if len(matches := np.flatnonzero(values)):
                        yield starts[matches], length, n_skipped, values[matches]
                for skips in range(n_skipped, max_skips + 1) if len(starts) else ():
                    next_frontiers[skips].append(
                        self._step(codes[length + skips :], starts, nodes)
                    )
            frontiers = {
                n: tuple(map(np.concatenate, zip(*parts)))
                for n, parts in next_frontiers.items()
            }
            length += 1

    def _step(
        self, codes: np.ndarray, starts: np.ndarray, nodes: np.ndarray | int
    ) -> tuple:
        children = self._children.take(nodes + codes.take(starts))
        active_indices = np.flatnonzero(children != 0)
        return starts.take(active_indices), children.take(active_indices)
