"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library.

No special tokens are added, but any that appear literally in a text are encoded with their ids. The
file is read on the driver and shipped to the executors with the job.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from termloom.llm.batches import (
    WordCache,
    EncodedWords,
    as_list,
    lengths_of,
    cache_per_worker,
    split_words,
    make_text_udf,
)
from termloom.llm.ragged import reduce_lists

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Detects whitespace-sensitive tokenizers, which encode these words differently in isolation.
_PROBE_TEXT = " It's 12 o'clock ,\tdear\r\n\nŒuvre\x0b- ( naïve )\x0cΟΔΟΣ ́x  <b> "
_SEPARATOR = "`"


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def distribute_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], "Encoder"]:
    """Return a function that tasks call to get their worker's cached encoder for this tokenizer."""
    return cache_per_worker(
        spark, partial(Encoder, Path(tokenizer_path).read_text("utf-8"))
    )


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Return the number of tokens in ``text``, or 0 if it is null."""
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    return make_text_udf(spark, lambda: Encoder(tokenizer_json).counts, "long")(text)


class Encoder:
    """Caches encodings per word if the tokenizer discards whitespace, and per text otherwise."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._encode([_PROBE_TEXT]) == [
            b"".join(self._encode(_PROBE_TEXT.split()))
        ]
        self._memo = WordCache(self._encode_words if self._by_word else self._encode)

    def counts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        units = self._units(texts)
        lengths = lengths_of(self._memo(units.distinct)) // ID_TYPE.itemsize
        return pa.array(reduce_lists(np.add, lengths[units.codes], units.offsets))

    def ids(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the token ids of each text, packed as four-byte little-endian integers."""
        units = self._units(texts)
        encoded = pa.array(self._memo(units.distinct), pa.binary()).take(units.codes)
        joined = pc.binary_join(pa.ListArray.from_arrays(units.offsets, encoded), b"")
        return (ids.as_py() for ids in joined)

    def _units(self, texts: pa.Array) -> EncodedWords:
        if self._by_word:
            return split_words(texts)
        return EncodedWords(
            as_list(texts), np.arange(len(texts)), np.arange(len(texts) + 1)
        )

    def _encode(self, units: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(units, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode all words as one string, then split the ids on a separator token.

        This is much faster than encoding each word separately, which is the fallback if the
        separator is not a single token or its id also occurs in a word.
        """
        joined, separator = self._encode([f" {_SEPARATOR} ".join(words), _SEPARATOR])
        id_size = ID_TYPE.itemsize
        is_separator = np.isin(
            np.frombuffer(joined, ID_TYPE), np.frombuffer(separator, ID_TYPE)
        )
        split_offsets = (np.flatnonzero(is_separator) * id_size).tolist()
        if len(separator) != id_size or len(split_offsets) != len(words) - 1:
            return self._encode(words)
        return [
            joined[prev_split + id_size : end]
            for prev_split, end in pairwise([-id_size, *split_offsets, len(joined)])
        ]
