"""Local and sharded storage for per-term model state, behind a common interface.

An algorithm stores its numpy arrays, with terms on the last axis, as attributes of a
:class:`TermState`, and accesses them only through steps that work on any subset of the terms. A
small model is a single such object in the client process. A large one is a DataFrame of shards,
and the same steps run as Spark tasks. Model size therefore affects only where the state is stored.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from termloom.plans.scratch import checkpoint, stage
from termloom.plans.sizes import estimated_bytes

PER_TERM = "term_id long, numbers array<double>"

_MERGE_FAN_IN = 32
_WILD_GUESS = 10**300


class TermState(SimpleNamespace):
    """The sorted ``ids`` of a subset of terms, plus an algorithm's arrays for those terms."""


Step = Callable[[TermState], np.ndarray | None]


def list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a dense matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def to_term_rows(ids: np.ndarray, model: np.ndarray) -> pa.Table:
    """Convert a (k, terms) array to a ``(term_id, numbers)`` table."""
    return pa.table({"term_id": ids, "numbers": list_column(model.T.astype(float))})


def from_term_rows(rows: pa.Table) -> np.ndarray:
    """Invert :func:`to_term_rows`, returning a (k, terms) array ordered by term id."""
    values = rows.sort_by("term_id")["numbers"].combine_chunks().flatten().to_numpy()
    return np.ascontiguousarray(values.reshape(len(rows), -1).T)


class LocalTermArrays:
    """Model state that fits in the memory of the client process."""

    def __init__(self, spark: SparkSession, ids: np.ndarray):
        self.spark = spark
        self.whole = TermState(ids=ids)

    def change(self, step: Step) -> None:
        """Apply ``step`` to update the state in place."""
        step(self.whole)

    def measure(self, step: Step, combine: np.ufunc = np.add) -> np.ndarray:
        """Apply ``step`` and return its small result array. ``combine`` only applies to shards."""
        return np.asarray(step(self.whole))

    def table(self, name: str) -> DataFrame:
        """Return the (k, terms) array ``name`` as a ``(term_id, numbers)`` DataFrame."""
        rows = to_term_rows(self.whole.ids, getattr(self.whole, name))
        return self.spark.createDataFrame(rows, PER_TERM)


class ShardedTermArrays:
    """Model state in a checkpointed DataFrame, hash-partitioned by term into ``n_shards``."""

    def __init__(self, ids: DataFrame, n_shards: int):
        self._n_shards = n_shards
        self._pending: list[bytes] = []

        def init_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            return _serialize_shard(
                key[0], TermState(ids=np.sort(rows["term_id"].to_numpy()))
            )

        self._shards = self._by_shard(ids).applyInArrow(
            init_shard, "shard long, state binary"
        )

    def change(self, step: Step) -> None:
        """Serialise ``step`` now and queue it for the next job, without triggering one."""
        self._pending.append(cloudpickle.dumps(step))

    def measure(self, step: Step, combine: np.ufunc = np.add) -> np.ndarray:
        """Run the pending steps and ``step``, then reduce the per-shard results with ``combine``.

        Results are tree-reduced on the executors until few enough remain to collect.
        """

        def measure_shard(shard: pa.Scalar, terms: TermState) -> pa.Table:
            result = pickle.dumps(np.asarray(step(terms)))
            return _serialize_shard(shard, terms).append_column("result", [[result]])

        def merge_results(rows: pa.Table) -> pa.Table:
            result = reduce(combine, map(pickle.loads, rows["result"].to_pylist()))
            return pa.table(
                {"shard": rows["shard"][:1], "result": [pickle.dumps(result)]}
            )

        results = self._each(measure_shard, "shard long, state binary, result binary")
        # A checkpoint retains the optimiser's size estimate, which is squared on every pass. Stage
        # the table to reset it to the true size before the number gets too large to compute with.
        results = (stage if estimated_bytes(results) > _WILD_GUESS else checkpoint)(
            results
        )
        self._shards, self._pending, n_results = (
            results.drop("result"),
            [],
            self._n_shards,
        )
        while n_results > _MERGE_FAN_IN:
            n_results = math.ceil(n_results / _MERGE_FAN_IN)
            bucketed = results.select(
                (F.col("shard") % n_results).alias("shard"), "result"
            )
            results = bucketed.groupBy("shard").applyInArrow(
                merge_results, bucketed.schema
            )
        collected = sorted(results.select("shard", "result").collect())
        return reduce(combine, (pickle.loads(row.result) for row in collected))

    def table(self, name: str) -> DataFrame:
        """Return the (k, terms) array ``name`` as a ``(term_id, numbers)`` DataFrame."""
        return self._each(
            lambda _, terms: to_term_rows(terms.ids, getattr(terms, name)), PER_TERM
        )

    def store(self, name: str, rows: DataFrame) -> None:
        """Store ``rows`` as the array ``name``. Every term needs a ``(term_id, numbers)`` row."""
        steps, self._pending = self._pending, []

        def update_shard(shard: pa.Table, term_rows: pa.Table) -> pa.Table:
            terms = _replay_steps(shard["state"][0], steps)
            setattr(terms, name, from_term_rows(term_rows))
            return _serialize_shard(shard["shard"][0], terms)

        cogrouped = (
            self._shards.toDF("shard", "state")
            .groupBy("shard")
            .cogroup(self._by_shard(rows))
        )
        self._shards = cogrouped.applyInArrow(update_shard, "shard long, state binary")

    def _by_shard(self, rows: DataFrame) -> GroupedData:
        shard = F.pmod(F.xxhash64("term_id"), F.lit(self._n_shards))
        return rows.withColumn("shard", shard).groupBy("shard")

    def _each(
        self, shard_fn: Callable[[pa.Scalar, TermState], pa.Table], schema: str
    ) -> DataFrame:
        steps = list(self._pending)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, state in zip(*batch.columns):
                    yield from shard_fn(shard, _replay_steps(state, steps)).to_batches()

        return self._shards.mapInArrow(map_partition, schema)


TermArrays = LocalTermArrays | ShardedTermArrays


def _serialize_shard(shard: pa.Scalar, terms: TermState) -> pa.Table:
    return pa.table({"shard": [shard], "state": [pickle.dumps(vars(terms))]})


def _replay_steps(state: pa.Scalar, steps: list[bytes]) -> TermState:
    terms = TermState(**pickle.loads(state.as_buffer()))
    for step in steps:
        pickle.loads(step)(terms)
    return terms
