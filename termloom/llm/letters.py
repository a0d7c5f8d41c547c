"""Convert texts to a flat array of lowercase letters with word and sentence boundaries."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termloom.llm.batches import as_list, lengths_of
from termloom.llm.memo import Memoized
from termloom.llm.ragged import lengths_to_offsets

_SENTENCE_ENDS = "\n.!?。！？"
_SEPARATOR, _SENTENCE_END = 0, 1


class LetterSequences(NamedTuple):
    """Word ``i`` is ``points[offsets[i]:offsets[i + 1]]``, in ``sentences[i]`` of ``texts[i]``."""

    points: np.ndarray
    offsets: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray

    def words(self, first: int, last: int) -> str:
        """Return the words from index ``first`` to ``last`` inclusive, joined by spaces."""
        offsets = self.offsets[first : last + 2]
        with_spaces = np.insert(
            self.points[offsets[0] : offsets[-1]], offsets[1:-1] - offsets[0], 32
        )
        return with_spaces.tobytes().decode("utf-32-le")


def read_letters(texts: pa.Array) -> LetterSequences:
    """Split texts into lowercase words of letters and marks, capping consecutive repeats at two."""
    texts = as_list(texts)
    code_points = np.frombuffer(("\n\n" + "\n".join(texts)).encode("utf-32-le"), "<u4")
    second_previous, previous, current = np.lib.stride_tricks.sliding_window_view(
        _case_folding_table().take(code_points), len(code_points) - 2
    )
    is_letter = current > _SENTENCE_END
    is_word_start = is_letter & (previous <= _SENTENCE_END)
    keep_mask = is_letter & ((current != previous) | (current != second_previous))
    word_starts = np.flatnonzero(is_word_start)
    return LetterSequences(
        current[keep_mask],
        np.append(
            np.flatnonzero(is_word_start[keep_mask]), np.count_nonzero(keep_mask)
        ),
        np.searchsorted(np.flatnonzero(current == _SENTENCE_END), word_starts),
        np.searchsorted(
            lengths_to_offsets(lengths_of(texts) + 1), word_starts, side="right"
        )
        - 1,
    )


@Memoized
def _case_folding_table() -> np.ndarray:
    """Map letters and marks to lowercase, and other code points to a word or sentence delimiter."""
    table = np.full(sys.maxunicode + 1, _SEPARATOR, "<u4")
    letters = [
        char
        for char in map(chr, range(len(table)))
        if unicodedata.category(char)[0] in "LM"
    ]
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    table[list(map(ord, _SENTENCE_ENDS))] = _SENTENCE_END
    return table
