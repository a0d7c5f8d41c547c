"""Utilities for running models on Arrow batches of text in bounded memory, once per distinct word.

Most words in a corpus are repeats, so the tokenizer and the language model process each word once,
cache the result, and assemble the result for a text from the results for its words.
"""

import gc
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from termloom.llm.ragged import (
    chunk_by_size,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

Model = TypeVar("Model")

_SLICE_BYTES = 4 << 20
_ROW_BYTES = 64
_MEMO_BYTES = 64 << 20
_MEMO_ENTRY_BYTES = 150
_CHARACTERS_AT_ONCE = 1 << 14
_SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": _SLICE_BYTES,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1024,
}


def cache_per_worker(
    spark: SparkSession, load: Callable[[], Model]
) -> Callable[[], Model]:
    """Return a getter that lazily loads a model and caches it in each Python worker.

    ``load`` is broadcast along with everything it references, so its closure must be bounded in
    size. Each worker calls it once and reuses the model across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"load": cloudpickle.dumps(load)})

    def get_model() -> Model:
        if "model" not in broadcast.value:
            # Free any model from a previous job, which may be large and have reference cycles.
            gc.collect()
            broadcast.value["model"] = pickle.loads(broadcast.value["load"])()
        return broadcast.value["model"]

    return get_model


def make_text_udf(
    spark: SparkSession,
    load: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies a :func:`cache_per_worker` model, treating null texts as empty."""
    get_model = cache_per_worker(spark, load)

    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(get_model(), text_slices(texts))

    return F.arrow_udf(apply_model, result_type)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python to the size of one text slice.

    By default a batch can be tens of megabytes, and several copies of it are held in JVM off-heap
    memory and in Python.
    """
    original_conf = {key: spark.conf.get(key) for key in _SMALL_BATCHES}
    try:
        for key, value in _SMALL_BATCHES.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of a few megabytes of whole texts, with nulls replaced by empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    for chunk in chunk_by_size(sizes, _SLICE_BYTES):
        yield texts[chunk].fill_null("")
    pa.default_memory_pool().release_unused()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words.

    ``codes[offsets[i]:offsets[i+1]]`` are the words of text ``i``, as indices into ``distinct``.
    """

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Leading or trailing whitespace produces an empty word."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return EncodedWords(
        as_list(encoded.dictionary), encoded.indices.to_numpy(), offsets
    )


def as_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy, which is much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_of(items: list) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


class WordCache:
    """Memoizes a function from words to byte strings. Stops adding entries once full."""

    def __init__(self, compute: Callable[[list[str]], list[bytes]]):
        self._compute = compute
        self._known: dict[str, bytes] = {}
        self._room = _MEMO_BYTES

    def __call__(self, words: list[str]) -> list[bytes]:
        results = list(map(self._known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        misses = [words[i] for i in miss_indices]
        for chunk in chunk_words(misses):
            computed = self._compute(misses[chunk])
            for i, result in zip(miss_indices[chunk], computed):
                results[i] = result
            if self._room > 0:
                self._known.update(zip(misses[chunk], computed))
                payload_size = sum(map(len, misses[chunk])) + sum(map(len, computed))
                self._room -= payload_size + len(computed) * _MEMO_ENTRY_BYTES
        return results


def chunk_words(words: list[str]) -> Iterator[slice]:
    """Split words into chunks small enough for their features to fit in the CPU cache."""
    return chunk_by_size(lengths_of(words) + 2, _CHARACTERS_AT_ONCE)


def extract_letters(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Return the lowercased letters of each word that has any, and the indices of those words."""
    lowercased = pc.utf8_lower(pa.array(words, pa.large_string()))
    letters = as_list(pc.replace_substring_regex(lowercased, r"[^\pL\pM]+", ""))
    return list(filter(None, letters)), np.flatnonzero(lengths_of(letters))


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides; return all code points and their word indices."""
    padded = f" {'  '.join(words)} " if words else ""
    points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    return points, lengths_to_parent_indices(lengths_of(words) + 2)


def extend_hashes(hashes: np.ndarray | int, points: np.ndarray) -> np.ndarray:
    """Extend each multiplicative string hash by one character. Callers should use the high bits."""
    return (points + hashes) * np.uint64(0x9E3779B97F4A7C15)
