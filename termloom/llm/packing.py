"""Pack tokenised documents into training sequences using online, bounded-space bin packing.

Each task streams its documents through a fixed number of open windows (bins), so the corpus is never
shuffled. Only each task's last window is shuffled, to be merged with those of other tasks.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termloom.llm.batches import small_batches, text_slices
from termloom.llm.tokenizing import ID_TYPE, distribute_encoder
from termloom.plans.scratch import stage

_ID_BYTES = ID_TYPE.itemsize
_PIECES_PER_BATCH = 1024
_MAX_LEVELS = 32
_MAX_TASKS = 1 << 24
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Sequences hold at most ``capacity`` tokens, and each task keeps at most ``open_windows`` open.
    Before a window with more than ``max_padding`` free slots is evicted, it is filled with the start
    of the document that did not fit. Set ``max_padding`` to ``capacity`` to split only documents
    longer than a sequence. Each merge task handles the leftovers of about ``merge_fan_in`` tasks.
    """

    capacity: int = 4096
    open_windows: int = 256
    max_padding: int = 8
    merge_fan_in: int = 1024

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.merge_fan_in < 2:
            raise ValueError(f"cannot pack with {self}")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int = 2,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise each ``text`` in ``docs``, append ``eos_id`` and pack as in :func:`pack_ids`.

    A null or empty text produces only ``eos_id``. A text longer than a sequence spans several.
    Other columns are ignored regardless of name, and empty input produces an empty result.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def encode(texts: pa.Array) -> Iterator[bytes]:
        return (
            ids + eos_bytes
            for chunk in text_slices(texts)
            for ids in get_encoder().ids(chunk)
        )

    return _pack(docs, "text", encode, config)


def pack_ids(
    encoded_docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split ``(doc_id, ids)`` rows into pieces and assign each piece a position in a sequence.

    Each piece has its ``doc_id``, the document's token count ``doc_tokens``, its ``start`` offset in
    the document, its ``ids`` and their ``length``, and its ``sequence_id`` and sequence ``offset``.
    Every token is in exactly one piece, and offsets are contiguous from 0. Sequence ids are unique
    but not consecutive. Rows with a null or duplicate ``doc_id`` are packed normally, and rows
    without tokens produce no pieces. The result is materialised, so it is stable across reads.
    """
    return _pack(encoded_docs, "ids", lambda ids: ids.to_pylist(), config)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate ``pieces`` into sequences, returning ``(sequence_id, ids, n_tokens, boundaries)``.

    ``ids`` are padded to ``capacity``, unless ``n_tokens`` is a power of two. ``boundaries`` are
    the offsets of the pieces, for masking attention between them.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    n_pad_tokens = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.lit(np.full(capacity, pad_id, ID_TYPE).tobytes()).substr(
        F.lit(1), n_pad_tokens * _ID_BYTES
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    boundaries = F.col("pieces.offset").alias("boundaries")
    return sequences.select(
        "sequence_id", F.concat(ids, padding).alias("ids"), "n_tokens", boundaries
    )


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Build a validation manifest by replacing each piece's ``ids`` with their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _pack(
    docs: DataFrame,
    input_col: str,
    get_token_ids: Callable[[pa.Array], Iterable[bytes]],
    config: PackingConfig,
) -> DataFrame:
    input_docs = docs.select(F.col("doc_id").cast("long"), input_col)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), get_token_ids(batch[1]))
        )
        pieces = (
            _Piece(doc_id, len(ids) // _ID_BYTES, 0, ids) for doc_id, ids in rows if ids
        )
        return _to_record_batches(
            _packed(pieces, config), TaskContext.get().partitionId(), level=0
        )

    with small_batches(docs.sparkSession):
        level_pieces = stage(
            input_docs.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
        )
    finished = level_pieces.limit(0)
    for level in range(1, _MAX_LEVELS):
        leftovers = level_pieces.where("leftover")
        n_leftovers = leftovers.where("offset = 0").count()
        if n_leftovers <= 1:
            break
        finished = finished.unionByName(level_pieces.where("NOT leftover"))
        level_pieces = stage(_repack_leftovers(leftovers, n_leftovers, config, level))
    return finished.unionByName(level_pieces).drop("leftover")


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, offset: int, length: int) -> "_Piece":
        ids = self.ids[offset * _ID_BYTES : (offset + length) * _ID_BYTES]
        return self._replace(start=self.start + offset, ids=ids)


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)
    leftover: bool = False


def _packed(pieces: Iterable[_Piece], config: PackingConfig) -> Iterator[_Window]:
    """Pack ``pieces`` and yield the windows, marking the last as a leftover if it is not full."""
    windows: list[_Window] = []
    for piece in pieces:
        yield from _place_piece(piece, windows, config.open_windows, config)
    while len(windows) > 1:
        emptiest = windows.pop()
        max_windows = len(windows)
        for piece in emptiest.pieces:
            yield from _place_piece(piece, windows, max_windows, config)
    for window in windows:
        window.leftover = True
        yield window


def _place_piece(
    piece: _Piece, windows: list[_Window], max_windows: int, config: PackingConfig
) -> Iterator[_Window]:
    """Place ``piece`` by best fit, keeping ``windows`` sorted fullest first. Yield any that close."""
    get_free_slots, n_placed = attrgetter("room"), 0
    while n_remaining := piece.length - n_placed:
        best_fit = bisect_left(windows, n_remaining, key=get_free_slots)
        if best_fit < len(windows):
            window = windows.pop(best_fit)
        elif len(windows) < max_windows or n_remaining >= config.capacity:
            window = _Window(config.capacity)
        elif windows[0].room > config.max_padding:
            window = windows.pop(0)
        else:
            yield windows.pop(0)
            continue
        n_tokens = min(n_remaining, window.room)
        window.pieces.append(piece.part(n_placed, n_tokens))
        window.room -= n_tokens
        n_placed += n_tokens
        if window.room:
            insort(windows, window, key=get_free_slots)
        else:
            yield window


def _repack_leftovers(
    leftovers: DataFrame, n_leftovers: int, config: PackingConfig, level: int
) -> DataFrame:
    """Repack the pieces of leftover windows in groups of bounded size."""

    def repack_group(group_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        pieces = map(_Piece._make, _rows(sorted_table.select(_Piece._fields)))
        batches = _to_record_batches(
            _packed(pieces, config), group_key[0].as_py(), level
        )
        return pa.Table.from_batches(batches, _PIECE_SCHEMA)

    n_groups = math.ceil(n_leftovers / config.merge_fan_in)
    groups = leftovers.withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups))
    )
    return groups.groupBy("group").applyInArrow(
        repack_group, from_arrow_schema(_PIECE_SCHEMA)
    )


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    return (tuple(value.as_py() for value in row) for row in zip(*table.columns))


def _to_record_batches(
    windows: Iterator[_Window], task_id: int, level: int
) -> Iterator[pa.RecordBatch]:
    def iter_piece_rows() -> Iterator[tuple]:
        for window_index, window in enumerate(windows):
            sequence_id = (window_index * _MAX_TASKS + task_id) * _MAX_LEVELS + level
            offset = 0
            for piece in window.pieces:
                yield *piece, piece.length, sequence_id, offset, window.leftover
                offset += piece.length

    rows = iter_piece_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), schema=_PIECE_SCHEMA)
