"""Find the words and word stems that distinguish toxic texts from clean ones."""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.batches import text_slices
from termloom.llm.circulant import shingle_sets
from termloom.llm.letters import read_letters

_MIN_STEM_LENGTH = 4
_MIN_TEXTS = 3
_MIN_ODDS = 3
_DECISIVE_ODDS = 20
_EXPECTED_FALSE_POSITIVES = 0.05
_COPY_WORDS, _COPY_SHINGLES = 8, 4


class Stem(NamedTuple):
    """A stem whose ``forms`` map each word starting with ``letters`` to its toxic text count.

    A ``decisive`` stem rarely occurs in clean texts and has enough support in toxic ones, either in
    absolute terms or relative to the best-supported stem.
    """

    letters: str
    forms: Counter[str]
    decisive: bool


class _Candidate(NamedTuple):
    evidence: float
    letters: str
    is_pure: bool
    uses: np.ndarray


def find_toxic_stems(
    texts: pa.Array, is_toxic: np.ndarray, max_stems: int, max_length: int
) -> list[Stem]:
    """Return up to ``max_stems`` stems of at most ``max_length`` letters, most significant first.

    A stem is selected if it is significantly overrepresented in toxic texts after correcting for
    multiple comparisons, or if it covers several toxic texts that no higher-ranked stem covers.
    Near duplicates count as one text so that their incidental words do not appear significant.
    """
    if not is_toxic.any():
        return []
    vocabulary, group_ids, word_ids = _build_word_postings(
        texts, _group_near_duplicates(texts) * 2 + is_toxic
    )
    significance_threshold = math.log((len(vocabulary) + 1) / _EXPECTED_FALSE_POSITIVES)
    candidates = _generate_candidates(vocabulary, group_ids, word_ids, max_length)
    stems, covered_groups, max_support = [], set(), 0
    for score, prefix, is_pure, posting_indices in sorted(
        candidates, key=_candidate_sort_key
    ):
        if len(stems) == max_stems:
            break
        if any(
            prefix.startswith(stem.letters) or stem.letters.startswith(prefix)
            for stem in stems
        ):
            continue
        stem_groups = set(group_ids[posting_indices].tolist())
        supporting_groups = (
            stem_groups
            if score >= significance_threshold
            else stem_groups - covered_groups if is_pure else ()
        )
        if len(supporting_groups) >= _MIN_TEXTS:
            covered_groups = covered_groups | stem_groups
            max_support = max(max_support, len(stem_groups))
            is_decisive = is_pure and len(stem_groups) >= min(
                _DECISIVE_ODDS, max_support / 3
            )
            stems.append(
                Stem(
                    prefix,
                    Counter(vocabulary.take(word_ids[posting_indices]).to_pylist()),
                    is_decisive,
                )
            )
    return stems


def _candidate_sort_key(candidate: _Candidate) -> tuple[float, int]:
    return -candidate.evidence, -len(candidate.letters)


def _group_near_duplicates(texts: pa.Array) -> np.ndarray:
    """Assign each text a near-duplicate group id based on its most common sampled shingle."""
    all_shingles = (
        shingles
        for batch in text_slices(texts)
        for shingles in shingle_sets(batch, _COPY_WORDS)
    )
    samples = [shingles[:_COPY_SHINGLES].tolist() or [0] for shingles in all_shingles]
    counts = Counter(shingle for sample in samples for shingle in sample)
    return np.unique(
        [max(sample, key=counts.get) for sample in samples], return_inverse=True
    )[1]


def _build_word_postings(
    texts: pa.Array, text_groups: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the distinct (group id, word id) pairs as two parallel arrays."""
    postings, batch_start = [], 0
    for batch in text_slices(texts):
        letters = read_letters(batch)
        batch_words = pc.ascii_split_whitespace(
            [letters.words(0, len(letters.texts) - 1)]
        ).flatten()
        group_ids = text_groups[letters.texts + batch_start]
        postings.append(
            pa.table({"holder": group_ids, "word": batch_words[: len(group_ids)]})
        )
        batch_start += len(batch)
    group_ids, words = pa.concat_tables(postings).columns
    encoded_words = words.combine_chunks().dictionary_encode()
    pairs = np.sort(group_ids.to_numpy() << 32 | encoded_words.indices.to_numpy())
    return encoded_words.dictionary, *np.divmod(
        pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32
    )


def _generate_candidates(
    vocabulary: pa.Array, group_ids: np.ndarray, word_ids: np.ndarray, max_length: int
) -> Iterator[_Candidate]:
    """Yield the stems that are overrepresented in toxic texts, identified by odd ``group_ids``.

    A text counts once for each word form it contains. A stem's ``evidence`` is its log-likelihood
    ratio against the null hypothesis that it is independent of the label.
    """
    is_toxic = group_ids % 2 == 1
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    toxic_rate = (is_toxic.sum() + 1) / (len(group_ids) + 2)
    for length in range(_MIN_STEM_LENGTH, max_length + 1):
        posting_indices = np.flatnonzero(
            (lengths >= length) | (length == _MIN_STEM_LENGTH)
        )
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        stem_ids = stems.indices.to_numpy()[word_ids[posting_indices]]
        order = np.argsort(stem_ids)
        posting_indices = posting_indices[order]
        stem_ids = stem_ids[order]
        toxic_counts = np.bincount(stem_ids, is_toxic[posting_indices])
        clean_counts = np.bincount(stem_ids) - toxic_counts
        expected_toxic_counts = clean_counts * toxic_rate / (1 - toxic_rate)
        is_overrepresented = (toxic_counts >= _MIN_TEXTS) & (
            toxic_counts > _MIN_ODDS * expected_toxic_counts
        )
        for stem_id in np.flatnonzero(is_overrepresented):
            stem_postings = posting_indices[
                slice(*stem_ids.searchsorted([stem_id, stem_id + 1]))
            ]
            total = toxic_counts[stem_id] + clean_counts[stem_id]
            class_stats = (toxic_counts[stem_id], toxic_rate), (
                clean_counts[stem_id],
                1 - toxic_rate,
            )
            yield _Candidate(
                sum(
                    n * math.log(n / total / expected_rate)
                    for n, expected_rate in class_stats
                    if n
                ),
                stems.dictionary[stem_id].as_py(),
                toxic_counts[stem_id] >= _DECISIVE_ODDS * clean_counts[stem_id],
                stem_postings[is_toxic[stem_postings]],
            )
