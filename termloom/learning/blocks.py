"""A distributed sparse matrix for iterative algorithms.

Rows are packed into blocks once and checkpointed. Each iteration passes every block its slice of a
per-term model, multiplies with numpy, and sums the per-block results. The model is broadcast if it
fits within ``spark.termloom.modelBytes``, and joined to the blocks otherwise.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.learning.term_arrays import (
    PER_TERM,
    LocalTermArrays,
    ShardedTermArrays,
    TermArrays,
    list_column,
    from_term_rows,
    to_term_rows,
)
from termloom.plans.scratch import checkpoint, checkpoint_with_metrics
from termloom.plans.settings import overridden
from termloom.plans.sizes import compute_task_count

MODEL_SETTING = "spark.termloom.modelBytes"
DEFAULT_MODEL_BYTES = 32 * 1024 * 1024

_PACKED = "term_ids array<long>, row_ids binary, lengths binary, places binary, weights binary"
_PARTIAL = "part int, start long, numbers binary"
_ENTRIES_PER_BLOCK = 250_000
_ENTRIES_PER_TASK = 2_000_000
_MIN_ENTRIES_PER_TASK = 200_000
_MIN_TERMS_PER_SHARD = 2048

# By default a Python worker receives all of its task's blocks at once, up to tens of megabytes.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}

# Partial sums are sent in slices and tree-aggregated on executors until small enough to collect.
_NUMBERS_PER_SLICE = 1 << 18
_MERGE_FAN_IN = 32
_MAX_FETCHED_NUMBERS = 1 << 24


def max_model_elements(spark: SparkSession) -> int:
    """Return the maximum number of model values (doubles) to hold in a single process."""
    return int(spark.conf.get(MODEL_SETTING, str(DEFAULT_MODEL_BYTES))) // 8


@dataclass(frozen=True)
class Block:
    """A block of matrix rows in COO format, with indices into ``row_ids`` and ``term_ids``."""

    row_ids: np.ndarray
    term_ids: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each row's dot product with each vector: (k, terms) -> (k, rows)."""
        return self._multiply(vectors, self.columns, self.rows, len(self.row_ids))

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute k linear combinations of the rows: (k, rows) -> (k, terms)."""
        return self._multiply(coefficients, self.rows, self.columns, len(self.term_ids))

    def _multiply(
        self,
        dense: np.ndarray,
        source_indices: np.ndarray,
        target_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        product = np.empty((len(dense), size))
        for i, vector in enumerate(dense):
            product[i] = np.bincount(
                target_indices, vector[source_indices] * self.weights, size
            )
        return product


def append_scalar_row(sums: np.ndarray, scalar: float) -> np.ndarray:
    """Append a row to the per-term ``sums`` that totals ``scalar``, such as a block's loss."""
    extended = np.pad(sums, [(0, 1), (0, 0)])
    extended[-1, 0] = scalar
    return extended


class BlockMatrix:
    """A matrix of ``(<id_column>, term_ids, weights)`` rows with ``width`` model values per term.

    Use it as a context manager to cache the blocks across iterations. Each ``block_fn`` receives a
    block and the array ``array_name`` from :attr:`terms`, restricted to that block's terms.
    """

    terms: TermArrays

    def __init__(self, vectors: DataFrame, width: int, id_column: str = "doc_id"):
        self.spark = vectors.sparkSession
        blocks = vectors.select(id_column, "term_ids", "weights").mapInArrow(
            _pack_blocks, _PACKED
        )
        with overridden(self.spark, _SMALL_BATCHES):
            packed, metrics = checkpoint_with_metrics(
                blocks.withColumn("block", F.monotonically_increasing_id()),
                rows=F.expr("coalesce(sum(length(row_ids) DIV 8), 0)"),
                entries=F.expr("coalesce(sum(length(weights) DIV 8), 0)"),
                partitions=F.expr("count(*)"),
            )
        self.n_rows = metrics["rows"]
        self.n_entries = metrics["entries"]
        max_tasks = min(
            metrics["partitions"], metrics["entries"] // _MIN_ENTRIES_PER_TASK
        )
        self._n_tasks = max(
            1,
            min(
                max_tasks,
                compute_task_count(self.spark, metrics["entries"], _ENTRIES_PER_TASK),
            ),
        )
        self._packed = packed.coalesce(self._n_tasks)

        self._needs = packed.selectExpr(
            "block AS needed_by", "explode(term_ids) AS term_id"
        )
        ids, term_metrics = checkpoint_with_metrics(
            self._needs.select("term_id").distinct(), n=F.count("*")
        )
        self.n_terms, max_local_terms = term_metrics["n"], max_model_elements(
            self.spark
        ) // max(width, 1)
        if self.n_terms <= max_local_terms:
            self.terms = LocalTermArrays(
                self.spark, np.sort(ids.toArrow()["term_id"].to_numpy())
            )
        else:
            n_shards = math.ceil(
                self.n_terms / max(max_local_terms // 4, _MIN_TERMS_PER_SHARD)
            )
            self.terms, self._needs = ShardedTermArrays(ids, n_shards), checkpoint(
                self._needs
            )

    def __enter__(self) -> "BlockMatrix":
        self._packed.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._packed.unpersist()

    def total(
        self, block_fn: Callable[..., np.ndarray], array_name: str | None, width: int
    ) -> None:
        """Sum the (width, terms) arrays from ``block_fn`` across all blocks into ``sums``."""
        if isinstance(self.terms, LocalTermArrays):
            self.terms.whole.sums = self._fetched_total(block_fn, array_name, width)
            return
        partials = self.map(
            lambda block, model: to_term_rows(block.term_ids, block_fn(block, model)),
            array_name,
        )
        sums = F.array(*(F.sum(F.col("numbers")[i]) for i in range(width)))
        self.terms.store("sums", partials.groupBy("term_id").agg(sums.alias("numbers")))

    def gram(self, array_name: str, width: int) -> None:
        """Multiply the vectors in ``array_name`` by the Gram matrix (A^T A); store as ``sums``."""
        self.total(
            lambda block, vectors: block.combine(block.project(vectors)),
            array_name,
            width,
        )

    def map(
        self, block_fn: Callable, array_name: str | None, schema: str = PER_TERM
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return the resulting columns as a DataFrame."""
        if isinstance(self.terms, ShardedTermArrays) and array_name:
            models = self._needs.join(
                self.terms.table(array_name).hint("merge"), "term_id"
            )
            cogrouped = self._packed.groupBy("block").cogroup(
                models.groupBy("needed_by")
            )
            return cogrouped.applyInArrow(
                lambda packed, rows: pa.table(
                    block_fn(*_unpack_blocks([packed]), from_term_rows(rows))
                ),
                schema,
            )
        broadcast_model = self._broadcast(array_name)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, model = broadcast_model.value
            for block in _unpack_blocks(batches):
                block_model = (
                    model[:, np.searchsorted(ids, block.term_ids)]
                    if array_name
                    else None
                )
                yield from pa.table(block_fn(block, block_model)).to_batches()

        return self._packed.mapInArrow(map_partition, schema)

    def _broadcast(self, array_name: str | None) -> Broadcast:
        arrays = (
            vars(self.terms.whole) if isinstance(self.terms, LocalTermArrays) else {}
        )
        return self.spark.sparkContext.broadcast(
            (arrays.get("ids"), arrays.get(array_name))
        )

    def _fetched_total(
        self, block_fn: Callable, array_name: str | None, width: int
    ) -> np.ndarray:
        broadcast_model = self._broadcast(array_name)
        size = width * self.n_terms

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, model = broadcast_model.value
            partial = np.zeros((width, len(ids)))
            for block in _unpack_blocks(batches):
                indices = np.searchsorted(ids, block.term_ids)
                partial[:, indices] += block_fn(
                    block, model.take(indices, axis=1) if array_name else None
                )
            for start in range(0, size, _NUMBERS_PER_SLICE):
                slice_bytes = partial.ravel()[
                    start : start + _NUMBERS_PER_SLICE
                ].tobytes()
                yield pa.record_batch({"start": [start], "numbers": [slice_bytes]})

        partials = self._packed.mapInArrow(sum_partition, "start long, numbers binary")
        partials = partials.selectExpr("spark_partition_id() AS part", "*")
        n_parts = self._n_tasks
        while n_parts > 1 and n_parts * size > _MAX_FETCHED_NUMBERS:
            n_parts = math.ceil(n_parts / _MERGE_FAN_IN)
            grouped = partials.withColumn("part", F.col("part") % n_parts).groupBy(
                "part", "start"
            )
            partials = grouped.applyInArrow(_merge_slices, _PARTIAL)

        total = np.zeros(size)
        with overridden(self.spark, _SMALL_BATCHES):
            collected = partials.toArrow()
        for start, slice_bytes in zip(
            collected["start"].to_pylist(), collected["numbers"]
        ):
            total[start : start + _NUMBERS_PER_SLICE] += np.frombuffer(
                slice_bytes.as_buffer()
            )
        broadcast_model.destroy()
        return total.reshape(width, self.n_terms)


def _merge_slices(slices: pa.Table) -> pa.Table:
    merged = sum(
        np.frombuffer(slice_bytes.as_buffer()) for slice_bytes in slices["numbers"]
    )
    return slices.slice(0, 1).set_column(2, "numbers", pa.array([merged.tobytes()]))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack whole rows into blocks; each may exceed the target size by less than its last row."""
    pending, n_entries = [], 0
    for batch in batches:
        while len(batch):
            cumulative_entries = n_entries + np.cumsum(
                batch["term_ids"].value_lengths().to_numpy()
            )
            n_rows = min(
                int(np.searchsorted(cumulative_entries, _ENTRIES_PER_BLOCK)) + 1,
                len(batch),
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            n_entries = cumulative_entries[n_rows - 1]
            if n_entries >= _ENTRIES_PER_BLOCK:
                yield _serialize_block(pa.concat_batches(pending))
                pending, n_entries = [], 0
    if n_entries:
        yield _serialize_block(pa.concat_batches(pending))


def _serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    row_ids, term_lists, weight_lists = rows.columns
    term_ids, column_indices = np.unique(
        term_lists.flatten().to_numpy(), return_inverse=True
    )
    return pa.record_batch(
        {
            "term_ids": list_column(term_ids[np.newaxis]),
            "row_ids": [row_ids.to_numpy().astype(np.int64).tobytes()],
            "lengths": [
                term_lists.value_lengths().to_numpy().astype(np.int32).tobytes()
            ],
            "places": [column_indices.astype(np.int32).tobytes()],
            "weights": [weight_lists.flatten().to_numpy().astype(np.float64).tobytes()],
        }
    )


def _unpack_blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Block]:
    for batch in batches:
        for term_ids, row_ids, lengths, column_indices, weights, _ in zip(
            *batch.columns
        ):
            lengths = np.frombuffer(lengths.as_buffer(), np.int32)
            yield Block(
                row_ids=np.frombuffer(row_ids.as_buffer(), np.int64),
                term_ids=term_ids.values.to_numpy(),
                rows=np.repeat(np.arange(len(lengths)), lengths),
                columns=np.frombuffer(column_indices.as_buffer(), np.int32).astype(
                    np.intp
                ),
                weights=np.frombuffer(weights.as_buffer()),
            )
